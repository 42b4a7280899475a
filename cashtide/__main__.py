"""Entry point for ``python -m cashtide`` and ``spark-submit``."""

import sys

from cashtide.cli import main

if __name__ == "__main__":
    sys.exit(main())
