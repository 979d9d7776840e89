"""CLI entry point for ``python -m candleflow`` and ``spark-submit``."""

import sys

from candleflow.cli import main

sys.exit(main())
