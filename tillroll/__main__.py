"""Run a job with ``python -m tillroll``, or by passing this file to ``spark-submit``."""

import sys

from tillroll.cli import main

if __name__ == "__main__":
    sys.exit(main())
