"""Entry point for ``python -m watchtide``; this file can also be passed to ``spark-submit``."""

import sys

from watchtide.cli import main

sys.exit(main())
