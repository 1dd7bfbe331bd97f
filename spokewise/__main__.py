"""CLI entry point for ``python -m spokewise``."""

import sys

from spokewise.cli import main

if __name__ == "__main__":
    sys.exit(main())
