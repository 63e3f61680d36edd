"""``python -m keyscout ...`` runs the command line (see :mod:`keyscout.cli`)."""

import sys

from keyscout.cli import main

sys.exit(main())
