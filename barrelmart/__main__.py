"""Entry point for ``python -m barrelmart`` and for ``spark-submit``."""

import sys

from barrelmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
