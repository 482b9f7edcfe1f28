"""Entry point for `python -m bellsift` and `spark-submit`."""

import sys

from bellsift.cli import main

sys.exit(main())
