"""Entry point: ``python -m rackpulse``, or ``spark-submit rackpulse/__main__.py`` on a cluster."""

import sys

from rackpulse.cli import main

if __name__ == "__main__":
    sys.exit(main())
