"""Command-line entry point: ``python -m lexitally.llm NAME DATA_DIR OUTPUT``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from lexitally.llm import queries
from lexitally.session import build_session
from lexitally.storage.outputs import new_output


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query from :mod:`lexitally.llm.queries` and write its result to ``OUTPUT/result``."""
    parser = argparse.ArgumentParser(
        prog="lexitally.llm", description="Prepare training data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(name, help=query.__doc__)
            subparser.add_argument(
                "data_dir", help="folder with the corpus's Parquet tables"
            )
            subparser.add_argument(
                "output", help="new folder for the result and any other files"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(parser.prog)
    query = args.query
    with new_output(spark, args.output) as output_dir:
        if "output" in inspect.signature(query).parameters:
            query = partial(query, output=output_dir / "files")
        query(spark, args.data_dir).write.parquet(f"{output_dir}/result")


if __name__ == "__main__":
    main()
