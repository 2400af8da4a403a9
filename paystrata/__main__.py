"""Entry point for ``python -m paystrata`` and spark-submit."""

import sys

from paystrata.cli import main

sys.exit(main())
