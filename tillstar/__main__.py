"""CLI entry point; also the application file to pass to ``spark-submit``."""

import sys

from tillstar.cli import main

if __name__ == "__main__":
    sys.exit(main())
