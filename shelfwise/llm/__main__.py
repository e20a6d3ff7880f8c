"""CLI entry point for the corpus jobs, e.g. ``python -m shelfwise.llm token_counts /data/tables``."""

from shelfwise.cli import main
from shelfwise.llm import jobs

if __name__ == "__main__":
    main(jobs=[getattr(jobs, name) for name in jobs.__all__])
