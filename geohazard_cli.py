"""Entry script for spark-submit; the commands are those of ``python -m geohazard``."""

from geohazard.__main__ import main

if __name__ == "__main__":
    main()
