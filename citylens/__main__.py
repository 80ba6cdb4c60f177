"""CLI entry point for ``python -m citylens`` and ``spark-submit``."""

from citylens.cli import main

if __name__ == "__main__":
    main()
