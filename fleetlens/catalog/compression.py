"""Index compression recommendations. Compression speeds up scans and slows down updates."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, exists, when

from fleetlens.catalog import FIRST_SECONDARY_INDEX_ID, OBJECT_KEY
from fleetlens.catalog.objects import load_user_tables
from fleetlens.functions.columns import lookup_field, select_struct_fields, unnest
from fleetlens.functions.numbers import percent, rounded_percent, wide
from fleetlens.session import resolve_output_folder
from fleetlens.sinks.tables import SnapshotTable
from fleetlens.sources.tables import Source

PARTITION_KEY = (*OBJECT_KEY, "index_id", "partition_number")
OPERATION_COUNTERS = (
    "range_scan_count",
    "singleton_lookup_count",
    "leaf_insert_count",
    "leaf_update_count",
    "leaf_delete_count",
    "leaf_page_merge_count",
)

# Page compression is too expensive at or above BUSY_UPDATE_PCT updates. With fewer updates, it must
# save MIN_PAGE_ADVANTAGE_PCT percentage points more than row compression to justify its CPU cost.
BUSY_UPDATE_PCT = 20
MIN_PAGE_ADVANTAGE_PCT = 10

_SIZE_ESTIMATE_COLUMNS = ("sample_kb", "row_sample_kb", "page_sample_kb")


def index_operation_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return updates and scans as percentages of all operations on each index partition."""
    return (
        _explode_partitions(load_user_tables(spark, source))
        .filter(col("operations") != 0)
        .filter(array_contains("index_defs.index_id", col("index_id")))
        .select(
            *PARTITION_KEY,
            "object_name",
            "index_name",
            lookup_field("index_defs", "index_id", "index_id", "index_type").alias(
                "index_type"
            ),
            "operations",
            percent("leaf_update_count", "operations").alias("update_pct"),
            percent("range_scan_count", "operations").alias("scan_pct"),
        )
    )


def compression_candidates(
    spark: SparkSession, source: Source, min_pages: int = 100, min_scan_pct: int = 75
) -> DataFrame:
    """List the scan-heavy index partitions of large tables, with size estimates if available."""
    name_cols = ("schema_name", "object_name", "index_name")
    return find_scan_heavy_partitions(spark, source, min_pages, min_scan_pct).select(
        *PARTITION_KEY, *name_cols, "scan_pct", "update_pct", *_SIZE_ESTIMATE_COLUMNS
    )


def find_scan_heavy_partitions(
    spark: SparkSession, source: Source, min_pages: int = 100, min_scan_pct: int = 75
) -> DataFrame:
    """Return the :func:`compression_candidates` rows with all catalog columns of their tables."""
    is_large = exists(
        select_struct_fields("allocations", "index_id", "used_pages"),
        lambda allocation: (allocation["index_id"] < FIRST_SECONDARY_INDEX_ID)
        & (allocation["used_pages"] >= min_pages),
    )
    pct_cols = {
        "scan_pct": rounded_percent("range_scan_count", "operations", 2, digits=5),
        "update_pct": rounded_percent("leaf_update_count", "operations", 2, digits=5),
    }
    return (
        _explode_partitions(
            load_user_tables(spark, source).filter(is_large), *_SIZE_ESTIMATE_COLUMNS
        )
        .filter(wide("range_scan_count") * 100 > wide("operations") * min_scan_pct)
        .withColumns(pct_cols)
    )


def compression_advice(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    min_pages: int = 100,
    min_scan_pct: int = 75,
) -> DataFrame:
    """Recommend row or page compression for each candidate that would shrink under both.

    The candidates are first written to ``compression_candidates``, including those that have no
    size estimate yet.
    """
    table = SnapshotTable(
        spark, f"{resolve_output_folder(spark, output)}/compression_candidates"
    )
    candidates = table.replace(
        compression_candidates(spark, source, min_pages, min_scan_pct)
    )
    return with_compression_advice(candidates)


def with_compression_advice(candidates: DataFrame) -> DataFrame:
    """Add savings and a recommendation, keeping candidates that both compression types shrink."""
    current_kb, row_kb, page_kb = map(wide, _SIZE_ESTIMATE_COLUMNS)
    advice = (
        when(col("update_pct") == 0, "Page")
        .when(col("update_pct") >= BUSY_UPDATE_PCT, "Row")
        .when((row_kb - page_kb) * 100 < current_kb * MIN_PAGE_ADVANTAGE_PCT, "Row")
        .otherwise("Page")
    )
    advice_cols = {
        "row_saving_pct": 100 - percent("row_sample_kb", "sample_kb"),
        "page_saving_pct": 100 - percent("page_sample_kb", "sample_kb"),
        "advice": advice,
    }
    compressible = candidates.filter((row_kb < current_kb) & (page_kb < current_kb))
    return compressible.withColumns(advice_cols).drop(*_SIZE_ESTIMATE_COLUMNS)


def _explode_partitions(tables: DataFrame, *fields: str) -> DataFrame:
    partitions = unnest(
        "allocations", "index_id", "partition_number", *OPERATION_COUNTERS, *fields
    )
    return tables.select("*", partitions).withColumns(
        {
            "operations": reduce(add, map(col, OPERATION_COUNTERS)),
            "index_name": lookup_field(
                "index_defs", "index_id", "index_id", "index_name"
            ),
        }
    )
