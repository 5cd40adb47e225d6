"""CLI entry point for ``python -m termlens`` and ``spark-submit``."""

from termlens.cli import main

if __name__ == "__main__":
    main()
