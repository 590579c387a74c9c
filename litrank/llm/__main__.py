"""CLI entry point for the jobs: python -m litrank.llm find_near_duplicates --input-dir corpus --save groups"""

import sys

from litrank.cli import main
from litrank.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
