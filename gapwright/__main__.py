"""CLI entry point for ``python -m gapwright`` and ``spark-submit``."""

from gapwright.cli import main

if __name__ == "__main__":
    main()
