"""Command-line entry point for the corpus jobs: ``python -m pixverdict.llm <job> --data-dir ...``."""

from pixverdict.cli import main
from pixverdict.llm.jobs import JOBS, verify_corpus

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in (*JOBS, verify_corpus)})
