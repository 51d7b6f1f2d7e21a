"""CLI entry point for `python -m tiermart` and `spark-submit`."""

import sys

from tiermart.cli import main

sys.exit(main())
