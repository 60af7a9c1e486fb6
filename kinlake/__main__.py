"""Entry point for ``python -m kinlake`` and ``spark-submit``."""

from kinlake.cli import main

if __name__ == "__main__":
    main()
