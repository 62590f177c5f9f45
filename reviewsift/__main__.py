"""Run as ``python -m reviewsift``, or pass this file to ``spark-submit``."""

from reviewsift.cli import main

if __name__ == "__main__":
    main()
