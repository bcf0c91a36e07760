"""Entry point for `python -m ordertide` and for spark-submit."""

import sys

from ordertide.cli import main

if __name__ == "__main__":
    sys.exit(main())
