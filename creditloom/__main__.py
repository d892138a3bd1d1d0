"""Entry point for ``python -m creditloom`` and ``spark-submit``."""

from creditloom.cli import main

if __name__ == "__main__":
    main()
