"""Entry point for ``python -m vialmark`` and ``spark-submit``."""

import sys

from vialmark.cli import main

if __name__ == "__main__":
    sys.exit(main())
