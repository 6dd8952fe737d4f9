"""Entry point for ``python -m chartlab`` and for ``spark-submit``."""

from chartlab.cli import main

if __name__ == "__main__":
    main()
