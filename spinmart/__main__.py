"""Entry point for `python -m spinmart` and for spark-submit."""

import sys

from spinmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
