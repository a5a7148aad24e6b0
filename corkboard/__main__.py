"""Entry point for ``python -m corkboard`` and ``spark-submit``."""

import sys

from corkboard.cli import main

if __name__ == "__main__":
    sys.exit(main())
