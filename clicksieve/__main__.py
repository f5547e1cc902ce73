"""CLI entry point for ``python -m clicksieve`` and spark-submit."""

import sys

from clicksieve.cli import main

if __name__ == "__main__":
    sys.exit(main())
