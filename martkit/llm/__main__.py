"""Run a corpus job from the command line: `python -m martkit.llm <job> --data-dir <folder>`."""

import sys

from martkit.cli import main
from martkit.llm import jobs

JOBS = {name: getattr(jobs, name) for name in jobs.__all__}

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
