"""Replay stored tables through streaming jobs to backfill a new job or rebuild a lost result."""

import math
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from centavo.functions.sql import literal
from centavo.session import estimated_bytes
from centavo.sources import files
from centavo.sources.tables import SCHEMAS, table_path
from centavo.sources.workspace import new_folder

# Target input size per core in each micro-batch, so that a backlog is processed incrementally.
BATCH_BYTES_PER_CORE = 256 << 20


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table's files as a stream, for jobs whose result does not depend on row order."""
    options = files.stream_options(_batch_bytes(spark))
    # The braces make the path a glob, which lets the file source accept a single file as well as a folder.
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**options)
        .parquet(table_path(data_dir, f"{{{table_name}}}"))
    )


def replay_in_order(
    df: DataFrame,
    start_job: Callable[[DataFrame], StreamingQuery],
    bytes_per_delivery: int | None = None,
) -> None:
    """Replay ``df`` through a streaming job in ``received_at`` order.

    A single write splits the rows into similarly sized batches: at least two, and more as the input size requires.
    The batches are moved into an input folder one at a time. After each move, the job resumes from its checkpoint and
    runs until it has caught up, so each batch is processed as exactly one micro-batch.
    """
    spark = df.sparkSession
    folder = new_folder(df.sparkSession, "replay")
    num_batches = max(
        2, math.ceil(estimated_bytes(df) / (bytes_per_delivery or _batch_bytes(spark)))
    )
    probabilities = ", ".join(
        literal(index / num_batches) for index in range(1, num_batches)
    )
    (quantiles,) = df.selectExpr(
        f"percentile_approx(received_at, array({probabilities}))"
    ).first()
    boundaries_expr = f"array({', '.join(map(literal, quantiles or [datetime.max]))})"
    batched_df = df.selectExpr(
        "*", f"size(filter({boundaries_expr}, cut -> received_at > cut)) AS delivery"
    )
    batched_df.write.parquet(f"{folder}/waiting", partitionBy="delivery")

    fs, root = files.resolve_hadoop_path(spark, folder)
    fs.mkdirs(root.suffix("/inbox"))
    reader = spark.readStream.schema(df.schema).options(
        **files.stream_options(), recursiveFileLookup=True
    )
    for index in range(num_batches):
        staged_path = root.suffix(f"/waiting/delivery={index}")
        if fs.exists(staged_path) and not fs.rename(
            staged_path, root.suffix(f"/inbox/{index}")
        ):
            raise OSError(f"could not deliver {staged_path.toString()}")
        start_job(reader.parquet(f"{folder}/inbox")).awaitTermination()


def _batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
