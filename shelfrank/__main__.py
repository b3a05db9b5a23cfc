"""CLI entry point for ``python -m shelfrank`` and ``spark-submit shelfrank/__main__.py``."""

from shelfrank.cli import main

if __name__ == "__main__":
    main()
