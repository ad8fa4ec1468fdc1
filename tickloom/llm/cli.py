"""Run a corpus query on a folder that holds the tables as <name>.parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickloom.llm import queries
from tickloom.session import build_spark_session

QUERIES = (
    queries.page_texts,
    queries.document_languages,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.pseudonymised_documents,
    queries.exact_duplicate_groups,
    queries.near_duplicate_components,
    queries.benchmark_contamination,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a query and show or save its result, creating a Spark session if none is given."""
    parser = ArgumentParser(prog="tickloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("--data", required=True)
        subparser.add_argument(
            "--output", help="a new folder for the result as Parquet"
        )
    args = parser.parse_args(argv)

    result = args.query(spark or build_spark_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
