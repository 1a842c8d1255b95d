"""Entry point for ``python -m slotcast`` and for ``spark-submit``."""

from slotcast.cli import main

if __name__ == "__main__":
    main()
