"""Entry point for ``python -m spokeline.llm`` and ``spark-submit``."""

import sys

from spokeline.llm.commands import main

if __name__ == "__main__":
    sys.exit(main())
