"""Entry point for running jobs with ``python -m cohortlens`` or ``spark-submit``."""

import sys

from cohortlens.cli import main

sys.exit(main())
