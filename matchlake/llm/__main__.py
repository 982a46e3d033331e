"""Entry point for ``python -m matchlake.llm`` and spark-submit."""

from matchlake.llm.cli import main

if __name__ == "__main__":
    main()
