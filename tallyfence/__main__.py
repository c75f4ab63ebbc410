"""Entry point for ``python -m tallyfence`` and ``spark-submit``."""

from tallyfence.cli import main

if __name__ == "__main__":
    main()
