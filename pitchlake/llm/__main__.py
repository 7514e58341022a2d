"""Run a corpus query on a directory of tables and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pitchlake.llm import queries
from pitchlake.session import build_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query is not queries.read_table
    and "data_dir" in inspect.signature(query).parameters
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="pitchlake.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(name, help=query.__doc__.replace("%", "%%"))
        subparser.add_argument(
            "--stored", required=True, help="the folder of the tables to read"
        )
        subparser.add_argument(
            "--target", required=True, help="the new folder to write the result to"
        )
    options = parser.parse_args(argv)
    QUERIES[options.query](build_session(), options.stored).write.parquet(
        options.target
    )


if __name__ == "__main__":
    main()
