"""Entry point for ``python -m platework`` and ``spark-submit``."""

import sys

from platework.cli import main

if __name__ == "__main__":
    sys.exit(main())
