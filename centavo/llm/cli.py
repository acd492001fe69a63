"""Command-line interface for the corpus queries."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from centavo.llm import queries
from centavo.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.repetition_rules,
        queries.language_predictions,
        queries.toxicity_scores,
        queries.likelihood_scores,
        queries.near_duplicate_components,
        queries.repeated_passages,
        queries.nearest_neighbours,
        queries.bpe_round_trip,
        queries.packed_sequences,
        queries.shuffled_shards,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query on a data directory, then write the full result or show the first rows."""
    parser = argparse.ArgumentParser(
        prog="centavo.llm",
        description="Prepare a text corpus on Spark.",
        epilog="queries:\n"
        + "\n".join(
            f"  {name:28}{query.__doc__.splitlines()[0]}"
            for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of those below"
    )
    parser.add_argument("data_dir", help="the folder that holds the query's tables")
    parser.add_argument(
        "--output", help="write the whole result into this new folder, as Parquet"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)

    result_df = QUERIES[args.query](
        SparkSession.getActiveSession() or build_session(args.master), args.data_dir
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)
