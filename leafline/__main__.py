"""CLI entry point for ``python -m leafline`` and ``spark-submit``."""

import sys

from leafline.cli import main

if __name__ == "__main__":
    sys.exit(main())
