"""CLI to run a corpus query and write its result. See ``python -m shelfrank.llm --help``."""

import argparse
from collections.abc import Sequence

from shelfrank.llm.queries import QUERIES
from shelfrank.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m shelfrank.llm",
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=queries_by_name, metavar="query", help="one of the names below"
    )
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument("output_dir", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(), args.data_dir).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
