"""CLI entry point for ``python -m shelfwise`` and ``spark-submit``."""

from shelfwise.cli import main

if __name__ == "__main__":
    main()
