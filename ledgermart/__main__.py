"""CLI entry point for ``python -m ledgermart`` and ``spark-submit ledgermart/__main__.py``."""

import sys

from ledgermart.cli import main

if __name__ == "__main__":
    sys.exit(main())
