"""Command-line entry point for the corpus queries: ``python -m quadmart.llm --help``."""

from quadmart.cli import main
from quadmart.jobs import discover_jobs
from quadmart.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
