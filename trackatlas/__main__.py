"""Entry point for ``python -m trackatlas`` and for spark-submit."""

import sys

from trackatlas.cli import main
from trackatlas.plans.build import InvalidLineError

if __name__ == "__main__":
    try:
        main()
    except InvalidLineError as error:
        sys.exit(f"nothing was loaded: {error}")
