"""CLI entry point. Run with `python -m hooplake` or pass this file to `spark-submit`."""

import sys

from hooplake.cli import main

if __name__ == "__main__":
    sys.exit(main())
