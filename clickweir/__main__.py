"""CLI entry point for `python -m clickweir` and `spark-submit`."""

from clickweir.cli import main

if __name__ == "__main__":
    main()
