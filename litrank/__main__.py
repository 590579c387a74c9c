"""CLI entry point for `python -m litrank` and `spark-submit`."""

import sys

from litrank.cli import main

sys.exit(main())
