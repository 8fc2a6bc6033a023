"""CLI entry point for ``python -m fieldtally`` and ``spark-submit``."""

from fieldtally.cli import main

if __name__ == "__main__":
    main()
