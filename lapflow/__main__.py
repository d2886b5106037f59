"""Entry point for ``python -m lapflow``."""

import sys

from lapflow.cli import main

sys.exit(main())
