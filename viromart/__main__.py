"""Entry point for ``python -m viromart`` and ``spark-submit viromart/__main__.py``."""

import sys

from viromart.cli import main

if __name__ == "__main__":
    sys.exit(main())
