"""Utilities for reading feeds as streams and running streaming queries."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources.schemas import SCHEMAS
from fleetlens.sources.tables import Source, resolve_table

# Approximate micro-batch size per core when processing a backlog.
BATCH_BYTES_PER_CORE = 1 << 30


def read_stream(
    spark: SparkSession, source: Source, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's incoming files as a stream, using its declared schema."""
    location = resolve_table(source, table)
    if isinstance(location, DataFrame):
        return location
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is None:
        num_cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", num_cores * BATCH_BYTES_PER_CORE)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark streams only from directories and globs, so use a glob to support single files too.
    parent, separator, basename = location.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{basename}}}")


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    every: timedelta | None = None,
) -> None:
    """Process all available data and return, or trigger at interval ``every`` until stopped.

    After a failure, the last micro-batch is replayed to ``process_batch`` with the same batch ID.
    """
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )
    if every is None:
        query = writer.trigger(availableNow=True).start()
    else:
        query = writer.trigger(
            processingTime=f"{every.total_seconds()} seconds"
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
