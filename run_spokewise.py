"""CLI entry point for ``spark-submit``, which requires a script."""

import sys

from spokewise.cli import main

if __name__ == "__main__":
    sys.exit(main())
