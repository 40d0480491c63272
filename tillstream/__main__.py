"""Entry point for ``python -m tillstream`` and ``spark-submit``."""

from tillstream.cli import main

if __name__ == "__main__":
    main()
