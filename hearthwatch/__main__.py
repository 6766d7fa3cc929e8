"""CLI entry point for ``python -m hearthwatch`` and ``spark-submit``."""

from hearthwatch.cli import main

if __name__ == "__main__":
    main()
