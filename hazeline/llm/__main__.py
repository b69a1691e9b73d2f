"""CLI for the corpus jobs: ``python -m hazeline.llm JOB --data DIR [--save PATH] [--set NAME=VALUE ...]``."""

from hazeline.cli import discover_jobs, main
from hazeline.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs([queries]))
