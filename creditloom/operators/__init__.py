"""Generic DataFrame operators. They take column names as arguments and are not tied to any particular table."""
