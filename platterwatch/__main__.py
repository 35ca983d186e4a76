"""Entry point for ``python -m platterwatch`` and ``spark-submit``."""

from platterwatch.cli import main

if __name__ == "__main__":
    main()
