"""CLI entry point for ``python -m tillstream.llm``."""

from tillstream.llm.cli import main

if __name__ == "__main__":
    main()
