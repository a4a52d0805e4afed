"""Utilities for reading tables from a source.

A source is either a directory of ``<table>.parquet`` files or subdirectories, or a mapping from
table names to DataFrames or paths, which may contain wildcards. Use a mapping for data stored
elsewhere, such as a catalog, JDBC or the readers in :mod:`fleetlens.sources.files`.
"""

from collections.abc import Mapping
from os import PathLike
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, nullif, xxhash64
from pyspark.sql.types import StructType

from fleetlens.functions.text import identifier
from fleetlens.sources.schemas import FEED_KEYS, SCHEMAS

Source = str | PathLike | Mapping[str, DataFrame | str | PathLike]


def catalog_source(spark: SparkSession, schema: str) -> dict[str, DataFrame]:
    """Build a source from the tables and views in a schema of the session catalog."""
    tables_df = spark.sql(f"SHOW TABLES IN {identifier(schema)}").filter(
        "NOT isTemporary"
    )
    table_names = [name for (name,) in tables_df.select("tableName").collect()]
    return {
        name: spark.table(f"{identifier(schema)}.{identifier(name)}")
        for name in table_names
    }


def resolve_table(source: Source, table: str) -> DataFrame | str:
    """Resolve a table name to its DataFrame or path in the source."""
    if not isinstance(source, Mapping):
        return f"{str(source).rstrip('/')}/{table}.parquet"
    location = source[table]
    return location if isinstance(location, DataFrame) else str(location)


def read_table(
    spark: SparkSession, source: Source, table: str, **options: bool
) -> DataFrame:
    """Read a raw table, applying the declared schema for telemetry tables."""
    location = resolve_table(source, table)
    if isinstance(location, DataFrame):
        return location
    reader = spark.read.options(**options)
    if table in SCHEMAS:
        reader = reader.schema(SCHEMAS[table])
    return reader.parquet(location)


def read_feed(
    spark: SparkSession,
    source: Source,
    table: str,
    *columns: Column | str,
    where: Column | None = None,
) -> DataFrame:
    """Read a feed's key columns and the given columns, dropping duplicate records.

    The filter and projection are applied first to minimize the shuffle, and duplicates within
    each task are removed map-side.
    """
    df = read_table(spark, source, table)
    if where is not None:
        df = df.filter(where)
    return df.select(*FEED_KEYS[table], *columns).distinct()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer partitions than cores to parallelize expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = not df.isStreaming and df.rdd.getNumPartitions() < num_cores
    return df.repartition(num_cores) if is_small else df


def require_declared_columns(spark: SparkSession, source: Source, table: str) -> None:
    """Raise if the source table is missing a declared column, which Spark would read as nulls."""
    location = resolve_table(source, table)
    source_df = (
        location if isinstance(location, DataFrame) else spark.read.parquet(location)
    )
    declared_columns = StructType.fromDDL(SCHEMAS[table]).names
    missing_columns = [
        name for name in declared_columns if name not in source_df.columns
    ]
    if missing_columns:
        raise ValueError(f"{table} lacks the column(s) {', '.join(missing_columns)}")


def find_skipped_files(df: DataFrame) -> dict[str, str]:
    """Return the error for each Parquet file that an error-tolerant scan skips in full or in part.

    A scan with no data columns takes its row counts from the Parquet footers. Only files whose
    full-scan count differs, or that return no rows, are read again to capture the error.
    """
    path = col("_metadata.file_path").alias("path")
    footer_counts_df = df.groupBy(path).count()
    scan_counts_df = df.groupBy(path).agg(
        count(nullif(xxhash64("*"), lit(0))).alias("count")
    )
    fully_read_paths = {
        urlsplit(path).path
        for path, _ in footer_counts_df.intersect(scan_counts_df).collect()
    }
    errors = {}
    for file_uri in df.inputFiles():
        if urlsplit(file_uri).path not in fully_read_paths:
            try:
                strict_df = df.sparkSession.read.schema(df.schema).parquet(
                    unquote(file_uri)
                )
                strict_df.write.format("noop").mode("append").save()
            except (PySparkException, Py4JJavaError) as error:
                errors[unquote(file_uri)] = get_error_message(error)
    return errors


def get_error_message(error: Exception) -> str:
    """Return the error message without the JVM stack trace."""
    if isinstance(error, Py4JJavaError):
        return error.java_exception.toString().partition("\n\tat ")[0]
    return f"{type(error).__name__}: {error}".partition("\n\tat ")[0]
