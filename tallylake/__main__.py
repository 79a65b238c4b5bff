"""Entry point for ``python -m tallylake`` and for ``spark-submit``."""

from tallylake.cli import main

if __name__ == "__main__":
    main()
