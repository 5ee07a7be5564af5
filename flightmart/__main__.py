"""CLI entry point for ``python -m flightmart`` and ``spark-submit``."""

import sys

from flightmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
