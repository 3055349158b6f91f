"""Entry point for ``python -m readingpacks`` and ``spark-submit``."""

from readingpacks.cli import main

if __name__ == "__main__":
    main()
