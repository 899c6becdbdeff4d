"""Entry point for ``python -m routecast``. This file can also be passed to ``spark-submit``."""

import sys

from routecast.cli import main

if __name__ == "__main__":
    sys.exit(main())
