"""CLI entry point: ``python -m reviewtide.llm QUERY DATA_DIR OUTPUT``. The Spark config determines the cluster."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reviewtide.llm import queries
from reviewtide.session import build_session

QUERIES = (
    queries.url_verdicts,
    queries.page_languages,
    queries.quality_scores,
    queries.document_fingerprints,
    queries.near_duplicate_groups,
    queries.repeated_bytes,
    queries.token_counts,
    queries.source_mix,
    queries.packed_pieces,
    queries.nearest_neighbours,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a query and write its full result as Parquet. Fails without overwriting if the output directory exists."""
    args = _build_parser().parse_args(argv)
    args.query(spark or build_session(), args.data_dir).write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "python -m reviewtide.llm", description="Apply an operator to a whole corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=(query.__doc__ or "").replace("%", "%%")
        )
        subparser.add_argument(
            "data_dir",
            help="holds documents, labels, pages and embeddings, each as NAME.parquet",
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    return parser
