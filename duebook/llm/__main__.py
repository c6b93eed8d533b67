"""Corpus CLI entry point for ``python -m duebook.llm`` and ``spark-submit``."""

from duebook.llm.cli import main

if __name__ == "__main__":
    main()
