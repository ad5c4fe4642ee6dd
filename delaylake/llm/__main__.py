"""Run a corpus operator: ``python -m delaylake.llm --help``."""

import sys

from delaylake.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
