"""Entry point for `python -m lendlens` and for `spark-submit`."""

import sys

from lendlens.cli import main

sys.exit(main())
