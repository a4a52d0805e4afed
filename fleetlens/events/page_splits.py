"""Attribute page splits to the indexes where they occurred."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, when

from fleetlens.events.documents import parse_file_events, number
from fleetlens.functions.columns import evaluate_once, unnest
from fleetlens.operators.ranges import join_to_ranges
from fleetlens.sources.inventory import read_databases
from fleetlens.sources.tables import Source, read_table
from fleetlens.storage.polls import FILE_KEY

# Page splits are tracked only for database ids greater than this.
LAST_UNTRACKED_DATABASE_ID = 5


def page_split_hotspots(
    spark: SparkSession, source: Source, event_files: str | None = None
) -> DataFrame:
    """Count page splits per index to find candidates for a lower fill factor or a different key.

    Pages that match no allocation are grouped into one row per file with a null object.
    ``event_files`` is an optional glob pattern to read instead of the full source table.
    """
    event_source = source if event_files is None else {"event_records": event_files}
    page_address = {
        name: number("data", name) for name in ("database_id", "file_id", "page_id")
    }
    splits_per_page = (
        parse_file_events(
            read_table(spark, event_source, "event_records"), ["page_split"]
        )
        .select("record_id", "server_id", evaluate_once(**page_address))
        .dropna()
        .filter(col("database_id") > LAST_UNTRACKED_DATABASE_ID)
        .groupBy(*FILE_KEY, "page_id")
        .agg(count_distinct("record_id").alias("splits"))
    )
    owner = struct("object_id", "index_id", "object_name")
    extents = (
        read_table(spark, source, "catalog_objects")
        .select(
            "*",
            unnest("allocations", "index_id", "file_id", "first_page", "total_pages"),
        )
        .select(*FILE_KEY, "first_page", "total_pages", owner.alias("owner"))
    )
    is_valid_page = (col("file_id") > 0) & (col("page_id") > 0)
    return (
        join_to_ranges(
            splits_per_page, extents, FILE_KEY, "page_id", "first_page", "total_pages"
        )
        .groupBy(*splits_per_page.columns)
        .agg(F.min(when(is_valid_page, col("owner"))).alias("owner"))
        .groupBy(*FILE_KEY, "owner")
        .agg(F.sum("splits").alias("splits"), count("*").alias("split_pages"))
        .join(read_databases(spark, source), ["server_id", "database_id"])
        .select(
            *FILE_KEY,
            "owner.object_id",
            "owner.index_id",
            "database_name",
            "owner.object_name",
            "splits",
            "split_pages",
        )
    )
