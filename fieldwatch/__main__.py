"""``python -m fieldwatch``: the command line."""

import sys

from fieldwatch.cli import main

sys.exit(main())
