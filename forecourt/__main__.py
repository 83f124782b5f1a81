"""CLI entry point for `python -m forecourt` and `spark-submit forecourt/__main__.py`."""

import sys

from forecourt.cli import main

sys.exit(main())
