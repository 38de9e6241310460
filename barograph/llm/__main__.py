"""CLI entry point for the corpus jobs: ``python -m barograph.llm JOB DATA_DIR [OUTPUT_DIR]``."""

from barograph.__main__ import main
from barograph.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
