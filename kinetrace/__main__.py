"""Entry point for ``python -m kinetrace`` and ``spark-submit``."""

from kinetrace.cli import main

if __name__ == "__main__":
    main()
