"""Entry point for ``python -m delaylake`` and spark-submit."""

import sys

from delaylake.cli import main

if __name__ == "__main__":
    sys.exit(main())
