"""Entry point for ``python -m ledgerhouse`` and ``spark-submit``."""

from ledgerhouse.cli import main

if __name__ == "__main__":
    main()
