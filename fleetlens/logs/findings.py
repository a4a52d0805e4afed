"""Parse the metrics that a monitoring procedure logs as topic and message pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from fleetlens.functions.text import leading_percentage, plain_number
from fleetlens.functions.times import truncate_to_second
from fleetlens.sources.tables import Source, read_table

CPU_TOPIC = "CPU Utilization"

# Maps each column prefix to (finding topic, function that parses the value from the message).
METRICS = {
    "batch": ("Batch Requests per Sec", plain_number),
    "wait": ("Wait Time per Core per Sec", plain_number),
    "cpu": (CPU_TOPIC, leading_percentage),
}


def metric_samples(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot findings to one row per server and second, with a column for each metric.

    Each metric is aggregated with max, so duplicate lines do not affect the result.
    """
    topic = col("topic")
    metric_columns = (
        F.max(when(topic == name, parse_value("message"))).alias(metric)
        for metric, (name, parse_value) in METRICS.items()
    )
    return (
        read_table(spark, source, "monitor_log")
        .filter(
            (col("origin") == "finding")
            & topic.isin([name for name, _ in METRICS.values()])
        )
        .groupBy("server_id", truncate_to_second("logged_at").alias("sampled_at"))
        .agg(*metric_columns)
    )


def daily_metric_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the min, mean and max batch rate, wait time and CPU utilization per server and day."""
    aggregates = (
        agg_func(metric).alias(f"{metric}_{suffix}")
        for metric in METRICS
        for suffix, agg_func in (("min", F.min), ("avg", avg), ("max", F.max))
    )
    day = col("sampled_at").cast("date").alias("check_day")
    return metric_samples(spark, source).groupBy("server_id", day).agg(*aggregates)


def cpu_readings(log: DataFrame) -> DataFrame:
    """Parse ``cpu_pct`` from CPU findings in a batch or streaming log, dropping unparsable rows."""
    return (
        log.filter((col("origin") == "finding") & (col("topic") == CPU_TOPIC))
        .select(
            "line_id",
            "server_id",
            "logged_at",
            leading_percentage("message").alias("cpu_pct"),
        )
        .filter(col("cpu_pct").isNotNull())
    )
