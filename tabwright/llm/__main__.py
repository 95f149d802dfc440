"""Run one corpus query on a folder of Parquet tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tabwright.catalog import get_docstring_summary
from tabwright.llm import queries
from tabwright.session import build_session
from tabwright.sources.storage import HadoopFiles

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters)[:2] == ["spark", "sf_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query in the active Spark session, or in a new one."""
    query_help = "\n".join(
        f"{name}\n    {get_docstring_summary(query)}" for name, query in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        "tabwright.llm",
        description=__doc__,
        epilog=query_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=QUERIES, metavar="query")
    parser.add_argument("tables", help="folder with the input tables")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    HadoopFiles(spark).require_absent(args.output)
    QUERIES[args.query](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
