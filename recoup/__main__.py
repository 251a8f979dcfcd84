"""Entry point for ``python -m recoup`` and ``spark-submit``."""

import sys

from recoup.cli import main

if __name__ == "__main__":
    sys.exit(main())
