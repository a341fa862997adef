"""CLI entry point for ``python -m tallyvane`` and ``spark-submit``."""

from tallyvane.cli import main

if __name__ == "__main__":
    main()
