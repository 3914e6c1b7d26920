"""Run a corpus operator on a data folder and write the result to a new Parquet folder."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from meterhouse.llm import queries
from meterhouse.session import session_builder


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m meterhouse.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = commands.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument("folder")
            subparser.add_argument("output")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    args.query(spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
