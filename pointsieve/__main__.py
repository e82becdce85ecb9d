"""CLI entry point for ``python -m pointsieve`` and ``spark-submit``."""

from pointsieve.cli import main

if __name__ == "__main__":
    main()
