"""Entry point for ``python -m scentboard`` and ``spark-submit``."""

from scentboard.cli import main

if __name__ == "__main__":
    main()
