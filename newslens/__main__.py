"""CLI entry point for ``python -m newslens`` and ``spark-submit``."""

from newslens.cli import main

if __name__ == "__main__":
    main()
