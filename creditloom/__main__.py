"""CLI entry point. Run ``python -m creditloom JOB ...`` or pass this file to ``spark-submit``."""

import sys

from creditloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
