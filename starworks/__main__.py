"""Entry point for ``python -m starworks`` and for ``spark-submit``."""

from starworks.cli import main

if __name__ == "__main__":
    main()
