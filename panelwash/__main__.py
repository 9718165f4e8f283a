"""Entry point for ``python -m panelwash`` and ``spark-submit``."""

from panelwash.cli import main

if __name__ == "__main__":
    main()
