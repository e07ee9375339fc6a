"""Entry point for ``python -m curbline.llm`` and ``spark-submit``."""

from curbline.llm.cli import main

if __name__ == "__main__":
    main()
