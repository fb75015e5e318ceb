"""CLI entry point. Run ``python -m reelmart`` or pass this file to ``spark-submit``."""

import sys

from reelmart.cli import main

sys.exit(main())
