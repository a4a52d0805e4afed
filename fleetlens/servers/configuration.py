"""Server configuration drift and sizing recommendations."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, struct, when

from fleetlens.functions.numbers import (
    KB_PER_GB,
    amount_in_bracket,
    rounded_ratio,
    safe_int_divide,
)
from fleetlens.sources.inventory import read_inventory_list
from fleetlens.sources.tables import Source, read_table

# The options that most affect performance and security, and the name prefix of startup arguments.
WATCHED_OPTIONS = (
    "cost threshold for parallelism",
    "max worker threads",
    "max degree of parallelism",
    "remote admin connections",
    "max server memory (MB)",
    "xp_cmdshell",
    "Ole Automation Procedures",
    "Agent XPs",
)
START_UP_ARGUMENT = "SQLArg"

# Hosts with up to SMALL_HOST_CORES cores need no MAXDOP limit; no host benefits above MAXDOP_CAP.
SMALL_HOST_CORES = 4
MAXDOP_CAP = 8


def configuration_drift(
    spark: SparkSession, source: Source, options: Sequence[str] = WATCHED_OPTIONS
) -> DataFrame:
    """Compare each server's options and startup arguments with the fleet's most common values."""
    name = col("setting_name")
    value = col("setting_value")
    settings = read_inventory_list(
        spark, source, "settings", "setting_name", "setting_value"
    ).filter(name.isin(*options) | name.startswith(START_UP_ARGUMENT))
    most_common_value = F.min(struct(value.isNull(), -col("count"), value))[
        "setting_value"
    ]
    baselines = (
        settings.groupBy(name, value)
        .count()
        .groupBy(name)
        .agg(
            most_common_value.alias("usual_value"),
            count(value).alias("distinct_values"),
        )
    )
    differs = ~value.eqNullSafe(col("usual_value"))
    return settings.join(baselines, "setting_name").select(
        *settings.columns, "usual_value", "distinct_values", differs.alias("differs")
    )


def host_sizing_advice(spark: SparkSession, source: Source) -> DataFrame:
    """Recommend an initial memory limit and max degree of parallelism for each server.

    The OS reservation is 1 GB, plus a quarter of the memory between 4 and 16 GB, plus an eighth of
    the memory above 16 GB. ``plan_cache_gb`` is the maximum plan cache size under that limit.
    """
    memory_gb = col("memory_gb")
    database_gb = col("database_gb")
    os_reserved_gb = (
        1
        + amount_in_bracket(memory_gb, 4, 16) / 4
        + amount_in_bracket(memory_gb, 16) / 8
    )
    plan_cache_gb = (
        least(database_gb, lit(4)) * Decimal("0.75")
        + amount_in_bracket(database_gb, 4, 64) * Decimal("0.10")
        + amount_in_bracket(database_gb, 64) * Decimal("0.05")
    )
    return (
        read_table(spark, source, "server_inventory")
        .withColumn("memory_gb", rounded_ratio("physical_memory_kb", KB_PER_GB, 2))
        .withColumn("os_gb", os_reserved_gb.cast("decimal(20,2)"))
        .withColumn("database_gb", (memory_gb - col("os_gb")).cast("decimal(20,2)"))
        .select(
            "server_id",
            "server_name",
            memory_gb,
            "os_gb",
            database_gb,
            plan_cache_gb.cast("double").alias("plan_cache_gb"),
            _recommended_maxdop().cast("int").alias("maxdop"),
        )
    )


def _recommended_maxdop() -> Column:
    """Return 75% of the cores, rounded down to an even number and capped at ``MAXDOP_CAP``.

    If 75% of the cores exceeds one NUMA node, the node's core count is used as the base instead.
    Small hosts get 0 (no limit).
    """
    cores = col("cpu_count").cast("bigint")
    cores_per_node = safe_int_divide(cores, "numa_nodes")
    exceeds_numa_node = safe_int_divide(cores * 3, 4) > cores_per_node
    core_pairs = safe_int_divide(
        when(exceeds_numa_node, cores_per_node).otherwise(cores) * 3, 8
    )
    return when(
        cores > SMALL_HOST_CORES, least(core_pairs * 2, lit(MAXDOP_CAP))
    ).otherwise(0)
