"""CLI entry point for ``python -m playlog`` and ``spark-submit``."""

from playlog.cli import main

if __name__ == "__main__":
    main()
