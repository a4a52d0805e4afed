"""Publish file polls and backups as catalog tables, with persistent size and growth views."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from fleetlens.functions.numbers import BYTES_PER_MB, PAGES_PER_MB
from fleetlens.session import resolve_output_folder, get_shuffle_partition_count
from fleetlens.sinks.catalog import CatalogSchema
from fleetlens.sources.schemas import FEED_KEYS
from fleetlens.sources.tables import Source, read_table, require_declared_columns

# Both tables are bucketed and sorted by these columns, which also spread the largest server's
# rows across buckets to limit skew.
DATABASE_DAY_KEY = ("server_id", "database_key", "storage_date")

_DATE_SOURCE_COLUMNS = {
    "file_polls": "captured_at",
    "backup_sets": "backup_finish_date",
}
_KEY_SQL = ", ".join(DATABASE_DAY_KEY)
_DATABASE_STORAGE_SQL = f"""
    WITH polls AS (
        SELECT {_KEY_SQL}, captured_at,
               sum(if(file_type = 'ROWS', size_pages, 0) / {PAGES_PER_MB}) AS data_mb,
               sum(if(file_type = 'LOG', size_pages, 0) / {PAGES_PER_MB}) AS log_mb
        FROM {{file_polls}}
        GROUP BY {_KEY_SQL}, captured_at
    ), sizes AS (
        SELECT {_KEY_SQL},
               max_by(data_mb, captured_at) AS data_mb, max_by(log_mb, captured_at) AS log_mb
        FROM polls
        GROUP BY {_KEY_SQL}
    ), backups AS (
        SELECT {_KEY_SQL}, count(*) AS backup_count,
               sum(coalesce(compressed_backup_size, backup_size) / {BYTES_PER_MB}) AS backup_mb
        FROM {{backup_sets}}
        WHERE database_key IS NOT NULL AND storage_date IS NOT NULL
        GROUP BY {_KEY_SQL}
    )
    SELECT server_id, database_key AS database_name, storage_date, data_mb, log_mb,
           coalesce(backup_count, 0) AS backup_count, coalesce(backup_mb, 0) AS backup_mb
    FROM sizes FULL JOIN backups USING ({_KEY_SQL})
"""
_FILE_GROWTH_SQL = f"""
    WITH polls AS (
        SELECT *, lead(struct(captured_at, size_pages)) OVER (
            PARTITION BY server_id, database_id, file_id ORDER BY captured_at) AS later
        FROM {{file_polls}}
    )
    SELECT server_id, database_id, file_id, captured_at AS poll_date, database_name, logical_name,
           physical_name, size_pages / {PAGES_PER_MB} AS previous_mb,
           later.size_pages / {PAGES_PER_MB} AS new_mb, new_mb - previous_mb AS growth_mb,
           growth_mb > 0 AS is_growth, datediff(later.captured_at, captured_at) AS period_days,
           (size_pages - used_pages) / {PAGES_PER_MB} AS free_mb,
           try_divide(100 * free_mb, previous_mb) AS free_pct
    FROM polls
    WHERE later IS NOT NULL
"""


def storage_catalog_publish(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    schema: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Load polls and backups into catalog tables and publish daily storage metrics per database.

    The ``<schema>.database_storage`` view shows the size at each day's last poll and that day's
    backup volume. Database names are normalized to lowercase. Both tables are bucketed by server,
    database and day, so the view needs no shuffle. It also reflects rows loaded later.
    ``<schema>.file_growth`` is the persistent equivalent of ``file_growth_view``.

    ``schema`` defaults to a name derived from the output folder. ``buckets`` applies only to new
    tables and defaults to the session's shuffle partition count.
    """
    output_dir = resolve_output_folder(spark, output)
    schema_name = (
        schema or f"storage_{hashlib.sha256(output_dir.encode()).hexdigest()[:12]}"
    )
    catalog = CatalogSchema(spark, schema_name, output_dir)
    buckets = buckets or get_shuffle_partition_count(spark)
    for feed, time_column in _DATE_SOURCE_COLUMNS.items():
        require_declared_columns(spark, source, feed)
        bucket_columns = {
            "database_key": lower("database_name"),
            "storage_date": col(time_column).cast("date"),
        }
        feed_df = read_table(spark, source, feed).withColumns(bucket_columns)
        catalog.insert_missing(
            feed, feed_df, FEED_KEYS[feed], DATABASE_DAY_KEY, buckets
        )
    qualified_names = {feed: catalog.qualified(feed) for feed in _DATE_SOURCE_COLUMNS}
    catalog.publish_view("file_growth", _FILE_GROWTH_SQL.format(**qualified_names))
    return catalog.publish_view(
        "database_storage", _DATABASE_STORAGE_SQL.format(**qualified_names)
    )
