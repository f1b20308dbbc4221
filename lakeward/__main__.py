"""Entry point for ``python -m lakeward`` and ``spark-submit``."""

from lakeward.cli import main

if __name__ == "__main__":
    main()
