"""CLI entry point for ``python -m reelkeep`` and spark-submit."""

from reelkeep.cli import main

if __name__ == "__main__":
    main()
