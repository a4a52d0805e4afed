"""Persisted wait sample history and a report on the latest sampling interval."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from fleetlens.functions.numbers import rounded_ratio
from fleetlens.functions.times import datediff_boundaries
from fleetlens.operators.ranking import top_n_per_group
from fleetlens.session import resolve_output_folder
from fleetlens.sinks.tables import AppendTable
from fleetlens.sources.tables import (
    Source,
    read_feed,
    read_table,
    require_declared_columns,
)
from fleetlens.waits.reports import WAIT_COUNTER_COLUMNS, drop_ignorable_waits


class WaitHistory:
    """Wait readings partitioned by capture date, plus a table of the samples loaded so far."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.readings = AppendTable(
            spark,
            f"{folder}/wait_history",
            schema="""
                server_id bigint, captured_at timestamp_ntz, wait_type string,
                waiting_tasks_count bigint, wait_time_ms bigint, signal_wait_time_ms bigint,
                capture_date date
            """,
            key=["server_id", "captured_at", "wait_type"],
            partition=["capture_date"],
        )
        self.batches = AppendTable(
            spark,
            f"{folder}/wait_batches",
            schema="server_id bigint, captured_at timestamp_ntz",
            key=["server_id", "captured_at"],
        )

    def load(self, source: Source) -> None:
        """Append new source rows. A sample is recorded only after its readings are written."""
        require_declared_columns(self.spark, source, "wait_samples")
        readings = read_feed(self.spark, source, "wait_samples", *WAIT_COUNTER_COLUMNS)
        dated_readings = readings.withColumn(
            "capture_date", col("captured_at").cast("date")
        )
        self.readings.insert_missing(drop_ignorable_waits(dated_readings, source))
        samples = read_table(self.spark, source, "wait_samples").select(
            *self.batches.key
        )
        self.batches.insert_missing(samples.distinct())

    def last_interval(self) -> DataFrame:
        """Return the wait types whose count increased between each server's last two samples."""
        last_two_samples = top_n_per_group(
            self.batches.read(), ["server_id"], [desc("captured_at")], 2, "age"
        )
        # Including the date in the join key lets Spark prune partitions without these samples.
        dated_samples = last_two_samples.withColumn(
            "capture_date", col("captured_at").cast("date")
        )
        sign = when(col("age") == 1, 1).otherwise(-1)
        return (
            self.readings.read()
            .join(dated_samples, ["capture_date", "server_id", "captured_at"])
            .groupBy("server_id", "wait_type")
            .agg(
                count("*").alias("samples"),
                F.min("captured_at").alias("previous_time"),
                F.max("captured_at").alias("sample_time"),
                F.sum(sign * col("waiting_tasks_count")).alias("waits"),
                F.sum(sign * col("wait_time_ms")).alias("wait_ms"),
            )
            .filter((col("samples") == 2) & (col("waits") > 0))
            .select(
                "server_id",
                "wait_type",
                "sample_time",
                datediff_boundaries("second", "previous_time", "sample_time").alias(
                    "sample_seconds"
                ),
                "waits",
                rounded_ratio("wait_ms", 1000, 1).alias("wait_seconds"),
                rounded_ratio("wait_ms", "waits", 1).alias("avg_ms_per_wait"),
            )
        )


def wait_sampling_job(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append new wait samples to the history and report each server's latest interval.

    The job is idempotent: overlapping inputs and reruns after an interruption add no duplicates.
    """
    history = WaitHistory(spark, resolve_output_folder(spark, output))
    history.load(source)
    return history.last_interval()
