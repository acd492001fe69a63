"""Entry point for ``python -m centavo.llm``."""

from centavo.llm.cli import main

main()
