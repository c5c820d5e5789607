"""CLI entry point for ``python -m starhouse`` and ``spark-submit``."""

from starhouse.cli import main

if __name__ == "__main__":
    main()
