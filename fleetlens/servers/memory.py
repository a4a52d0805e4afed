"""Buffer pool usage reports. Source counter names are space-padded and inconsistently cased."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lower, rtrim

from fleetlens.defaults import RESOURCE_DATABASE_ID
from fleetlens.functions.columns import map_code_to_label, unnest
from fleetlens.functions.numbers import PAGES_PER_MB, rounded_percent, safe_int_divide
from fleetlens.functions.text import isin_ignore_case, contains_ignore_case
from fleetlens.sources.inventory import with_database_name
from fleetlens.sources.tables import Source, read_table


def buffer_pool_by_database(spark: SparkSession, source: Source) -> DataFrame:
    """Return each database's share of its server's buffer pool."""
    pool_sizes = (
        _read_counters(spark, source, "Database Pages")
        .filter(lower("object_name").endswith("buffer manager"))
        .groupBy("server_id")
        .agg(F.max("cntr_value").alias("pool_pages"))
    )
    database_name = map_code_to_label(
        "database_id", {RESOURCE_DATABASE_ID: "Resource DB"}, col("database_name")
    )
    return (
        read_table(spark, source, "catalog_objects")
        .select("server_id", "database_id", unnest("allocations", "cached_pages"))
        .groupBy("server_id", "database_id")
        .agg(F.sum("cached_pages").alias("buffer_pages"))
        .filter(col("buffer_pages") > 0)
        .transform(with_database_name, source)
        .join(pool_sizes, "server_id", "left")
        .select(
            "server_id",
            "database_id",
            database_name.alias("database_name"),
            "buffer_pages",
            safe_int_divide("buffer_pages", PAGES_PER_MB).alias("buffer_mb"),
            rounded_percent("buffer_pages", "pool_pages", 3).alias("buffer_pct"),
        )
    )


def page_life_by_node(spark: SparkSession, source: Source) -> DataFrame:
    """Return page life expectancy per NUMA node.

    The server-wide value can mask memory pressure on a single node.
    """
    return (
        _read_counters(spark, source, "Page life expectancy")
        .filter(contains_ignore_case("object_name", "Buffer Node"))
        .withColumnRenamed("cntr_value", "page_life_seconds")
    )


def _read_counters(spark: SparkSession, source: Source, counter_name: str) -> DataFrame:
    return (
        read_table(spark, source, "server_inventory")
        .select("server_id", "server_name", inline("counters"))
        .filter(isin_ignore_case(rtrim("counter_name"), [counter_name]))
        .withColumns(
            {column: rtrim(column) for column in ("object_name", "instance_name")}
        )
        .drop("counter_name")
    )
