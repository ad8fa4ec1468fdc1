"""CLI entry point for ``python -m tickloom.llm`` and ``spark-submit``."""

from tickloom.llm.cli import main

main()
