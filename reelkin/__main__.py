"""CLI entry point for `python -m reelkin` and `spark-submit reelkin/__main__.py`."""

import sys

from reelkin.cli import main

if __name__ == "__main__":
    sys.exit(main())
