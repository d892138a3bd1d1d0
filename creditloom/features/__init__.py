"""Feature engineering: aggregate and join applications and their histories into one row per application."""
