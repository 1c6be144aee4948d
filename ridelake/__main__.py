"""``python -m ridelake``: run jobs from the command line (see ``ridelake.cli``)."""

import sys

from ridelake.cli import main

sys.exit(main())
