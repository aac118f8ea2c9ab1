"""Entry point for ``python -m tickerloom`` and ``spark-submit``."""

from tickerloom.cli import main

if __name__ == "__main__":
    main()
