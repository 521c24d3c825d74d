"""Corpus CLI entry point for `python -m clickweir.llm` and `spark-submit`."""

from clickweir.llm.cli import main

if __name__ == "__main__":
    main()
