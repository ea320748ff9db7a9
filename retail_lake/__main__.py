"""CLI entry point for ``python -m retail_lake`` and spark-submit."""

from retail_lake.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
