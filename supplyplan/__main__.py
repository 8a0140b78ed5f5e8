"""CLI entry point, also usable with ``spark-submit``."""

import sys

from supplyplan.cli import main

sys.exit(main())
