"""CLI entry point for `python -m hooplake.llm`, also usable as the `spark-submit` application file."""

import sys

from hooplake.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
