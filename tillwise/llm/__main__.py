"""The command line of the corpus jobs: `python -m tillwise.llm JOB INPUT_FOLDER [--output-folder FOLDER]`."""

from tillwise.cli import main
from tillwise.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
