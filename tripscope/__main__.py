"""``python -m tripscope <job> ...`` runs :mod:`tripscope.cli`."""

import sys

from tripscope.cli import main

sys.exit(main())
