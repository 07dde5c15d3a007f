"""CLI entry point for ``python -m tollflow`` and ``spark-submit``."""

from tollflow.cli import main

if __name__ == "__main__":
    main()
