"""Entry point: ``python -m rackpulse.llm``, or ``spark-submit rackpulse/llm/__main__.py`` on a cluster."""

import sys

from rackpulse.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
