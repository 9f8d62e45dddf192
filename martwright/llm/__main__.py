"""CLI entry point for ``python -m martwright.llm`` and ``spark-submit``."""

from martwright.llm.cli import main

if __name__ == "__main__":
    main()
