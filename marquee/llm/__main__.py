"""`python -m marquee.llm NAME --data FOLDER`: run a corpus query and write or show its result."""

import argparse
import inspect
from collections.abc import Sequence

from marquee.llm import queries
from marquee.session import create_spark_session


def main(argv: Sequence[str] | None = None) -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query for name, query in functions if query.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        "marquee.llm", description="Corpus preparation on Spark"
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="NAME", help="%(choices)s"
    )
    parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="the input tables"
    )
    parser.add_argument(
        "--output", metavar="FOLDER", help="a new folder for the whole result"
    )
    args = parser.parse_args(argv)
    result = queries_by_name[args.name](create_spark_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
