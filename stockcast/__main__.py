"""CLI entry point. Run with ``python -m stockcast``, or pass this file to ``spark-submit``."""

import sys

from stockcast.cli import main

sys.exit(main())
