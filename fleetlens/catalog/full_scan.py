"""Exact statistics for every column of a database, computed with full table scans."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    get,
    inline,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    CharType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from fleetlens.functions.numbers import safe_divide
from fleetlens.functions.text import to_lossless_string, identifier
from fleetlens.functions.times import to_utc_ntz
from fleetlens.session import materialize, resolve_output_folder, run_concurrently
from fleetlens.sinks.tables import SnapshotTable
from fleetlens.sources.tables import Source, read_table, repartition_small_scan

ORDER_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
)

_MIN_MAX_TYPES = {"number": "double", "text": "string", "time": "timestamp_ntz"}
# Casting integers or decimals to double can lose precision, so they also get a lossless slot.
_VALUE_SLOT_TYPES = _MIN_MAX_TYPES | {"whole": "bigint", "other": "string"}

_logger = logging.getLogger(__name__)


def full_scan_statistics(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    tables: Sequence[str] = ORDER_TABLES,
) -> DataFrame:
    """Compute the row, null and distinct counts and the min and max of every column.

    No sampling or approximation is used. Each table is logged when its scan completes, and the
    result overwrites ``column_statistics`` once all scans have finished.
    """

    def scan_table(table: str) -> DataFrame:
        statistics = materialize(
            compute_column_statistics(read_table(spark, source, table))
        )
        _logger.info("Scanned %s", table)
        return statistics.select(lit(table).alias("table_name"), "*")

    target = SnapshotTable(
        spark, f"{resolve_output_folder(spark, output)}/column_statistics"
    )
    return target.replace(
        reduce(
            DataFrame.union, run_concurrently(spark, scan_table, dict.fromkeys(tables))
        )
    )


def compute_column_statistics(df: DataFrame) -> DataFrame:
    """Return one row of statistics per column in a single scan, even for an empty table.

    Values are pre-aggregated before the shuffle, so a frequent value shuffles one row per task.
    All NaNs count as one value, as do 0.0 and -0.0. Min and max are computed only for numeric,
    string, date and timestamp columns.
    """
    cells = inline(
        array(
            *(
                _build_cell_struct(ordinal, field)
                for ordinal, field in enumerate(df.schema)
            )
        )
    )
    value_counts = (
        repartition_small_scan(df)
        .select(cells)
        .groupBy("place", *_VALUE_SLOT_TYPES)
        .count()
    )
    ordinals = df.sparkSession.range(0, len(df.columns), 1, 1).selectExpr(
        "int(id) AS place"
    )
    min_max_aggs = (
        fn(slot).alias(f"{fn.__name__}_{slot}")
        for slot in _MIN_MAX_TYPES
        for fn in (F.min, F.max)
    )
    is_null = reduce(lambda acc, x: acc & x, map(isnull, _VALUE_SLOT_TYPES))
    distinct_count = count_if(~is_null)
    return (
        value_counts.unionByName(
            ordinals.withColumn("count", lit(0)), allowMissingColumns=True
        )
        .groupBy(get(lit(df.columns), "place").alias("column_name"))
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_count"),
            distinct_count.alias("distinct_count"),
            safe_divide(1, distinct_count).alias("density"),
            *min_max_aggs,
        )
    )


def _build_cell_struct(ordinal: int, field: StructField) -> Column:
    value = col(identifier(field.name))
    data_type = field.dataType
    if isinstance(data_type, IntegralType):
        slot_values = {"number": value, "whole": value}
    elif isinstance(data_type, DecimalType):
        slot_values = {"number": value, "other": value}
    elif isinstance(data_type, NumericType):
        slot_values = {"number": value}
    elif isinstance(data_type, StringType | CharType | VarcharType):
        slot_values = {"text": value}
    elif isinstance(data_type, TimestampType):
        slot_values = {"time": to_utc_ntz(value)}
    elif isinstance(data_type, DateType | TimestampNTZType):
        slot_values = {"time": value}
    else:
        slot_values = {"other": when(value.isNotNull(), to_lossless_string(value))}
    slots = (
        lit(slot_values.get(slot)).cast(dtype).alias(slot)
        for slot, dtype in _VALUE_SLOT_TYPES.items()
    )
    return struct(lit(ordinal).alias("place"), *slots)
