"""CLI entry point. Run with `python -m carryover` or pass this file to `spark-submit`."""

from carryover.cli import main

if __name__ == "__main__":
    main()
