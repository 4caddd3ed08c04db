"""CLI entry point for ``python -m foliotrace`` and ``spark-submit foliotrace/__main__.py``."""

from foliotrace.cli import main

if __name__ == "__main__":
    main()
