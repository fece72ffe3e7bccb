"""Run a corpus job from the command line: `python -m caseload.llm <job> <folder> [options]`."""

import sys

from caseload.cli import main
from caseload.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
