"""``python -m quayside <command>``: the same commands as ``quayside/cli.py``."""

import sys

from quayside.cli import main

sys.exit(main())
