"""Readers that flatten the server inventory's array columns into tables.

These tables grow with the fleet, so joins to them have no broadcast hint: Spark broadcasts them
while they are small and splits skewed partitions otherwise.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.columns import unnest
from fleetlens.sources.tables import Source, read_table


def read_inventory_list(
    spark: SparkSession, source: Source, array_column: str, *fields: str
) -> DataFrame:
    """Explode an array column such as ``dbs`` or ``jobs`` into ``server_id`` and the given fields."""
    return read_table(spark, source, "server_inventory").select(
        "server_id", unnest(array_column, *fields)
    )


def read_databases(spark: SparkSession, source: Source, *fields: str) -> DataFrame:
    """Return each existing database with its server id, database id, name and any extra fields."""
    return read_inventory_list(
        spark, source, "dbs", "database_id", "database_name", *fields
    )


def with_database_name(rows: DataFrame, source: Source) -> DataFrame:
    """Add ``database_name`` by joining on server and database id; null if not in the inventory."""
    return rows.join(
        read_databases(rows.sparkSession, source), ["server_id", "database_id"], "left"
    )
