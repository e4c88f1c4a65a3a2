"""``python -m tremor``: run one job over a folder of tables (see :mod:`tremor.cli`)."""

import sys

from tremor.cli import main

sys.exit(main())
