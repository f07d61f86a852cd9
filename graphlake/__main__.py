"""Entry point for running the CLI with ``python -m graphlake`` or ``spark-submit``."""

from graphlake.cli import main

if __name__ == "__main__":
    main()
