"""Entry point for ``python -m kinetrace.llm`` and ``spark-submit``."""

from kinetrace.llm.cli import main

if __name__ == "__main__":
    main()
