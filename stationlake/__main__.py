"""Entry point for ``python -m stationlake`` and spark-submit."""

import sys

from stationlake.cli import main

sys.exit(main())
