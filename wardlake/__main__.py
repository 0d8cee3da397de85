"""Entry point for ``python -m wardlake`` and for ``spark-submit``."""

import sys

from wardlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
