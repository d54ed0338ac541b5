"""Entry point for ``python -m reelkin``. This file can also be passed to ``spark-submit``."""

from reelkin.cli import main

if __name__ == "__main__":
    main()
