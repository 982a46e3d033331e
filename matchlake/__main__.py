"""Entry point for ``python -m matchlake`` and spark-submit."""

import sys

from matchlake.cli import main

sys.exit(main())
