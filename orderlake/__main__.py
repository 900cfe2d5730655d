"""CLI entry point for ``python -m orderlake`` and ``spark-submit orderlake/__main__.py``."""

import sys

from orderlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
