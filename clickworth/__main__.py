"""CLI entry point for ``python -m clickworth`` and ``spark-submit``."""

import sys

from clickworth.cli import main

sys.exit(main())
