"""Entry point for ``python -m fakesift``; this file can also be passed to ``spark-submit``."""

from fakesift.cli import main

if __name__ == "__main__":
    main()
