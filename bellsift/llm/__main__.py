"""Entry point for `python -m bellsift.llm` and `spark-submit`."""

import sys

from bellsift.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
