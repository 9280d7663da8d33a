"""CLI entry point: ``python -m clippulse --help``."""

import sys

from clippulse.cli.main import main

sys.exit(main())
