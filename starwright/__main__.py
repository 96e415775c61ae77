"""Entry point for ``python -m starwright`` and ``spark-submit``."""

import sys

from starwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
