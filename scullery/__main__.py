"""Entry point for ``python -m scullery`` and ``spark-submit``."""

from scullery.cli import main

if __name__ == "__main__":
    main()
