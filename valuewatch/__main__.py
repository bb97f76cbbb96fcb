"""Entry point for `python -m valuewatch` and for `spark-submit`."""

import sys

from valuewatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
