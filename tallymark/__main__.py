"""CLI entry point for ``python -m tallymark`` and ``spark-submit``."""

import sys

from tallymark.cli import main

if __name__ == "__main__":
    sys.exit(main())
