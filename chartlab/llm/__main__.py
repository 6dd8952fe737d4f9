"""CLI entry point for the corpus jobs: ``python -m chartlab.llm JOB``."""

from chartlab.catalog import find_jobs
from chartlab.cli import main

if __name__ == "__main__":
    main(jobs=find_jobs(["llm"]))
