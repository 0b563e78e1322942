"""CLI entry point: ``python -m viewcast`` or ``spark-submit viewcast/__main__.py``."""

from viewcast.cli import main

if __name__ == "__main__":
    main()
