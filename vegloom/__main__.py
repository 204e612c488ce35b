"""CLI entry point for ``python -m vegloom`` and ``spark-submit``."""

from vegloom.cli import main

if __name__ == "__main__":
    main()
