"""CLI entry point for ``python -m banklake`` and spark-submit."""

import sys

from banklake.cli import main

if __name__ == "__main__":
    sys.exit(main())
