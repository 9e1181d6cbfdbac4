"""Entry point for ``python -m receiptflow`` and for spark-submit."""

from receiptflow.cli import main

if __name__ == "__main__":
    main()
