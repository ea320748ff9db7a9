"""Run a corpus query on the tables in a directory and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from retail_lake.llm import queries
from retail_lake.session import build_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
    and query.__annotations__["return"] is DataFrame
    and name[0] != "_"
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    epilog = "\n".join(
        [
            "queries:",
            *(f"  {name}\n      {query.__doc__}" for name, query in QUERIES.items()),
        ]
    )
    parser = argparse.ArgumentParser(
        description=__doc__,
        epilog=epilog,
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument("name", choices=QUERIES, metavar="NAME")
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with documents.parquet and the other tables",
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.name](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
