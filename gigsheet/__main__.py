"""CLI entry point for ``python -m gigsheet`` and ``spark-submit``."""

from gigsheet.cli import main

if __name__ == "__main__":
    main()
