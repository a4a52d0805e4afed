"""Blob export and import. Files are named by blob id, e.g. ``17.bin`` for blob 17."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, length, sha2

from fleetlens.functions.columns import ColumnLike
from fleetlens.functions.text import regexp_extract_or_null
from fleetlens.session import resolve_output_folder
from fleetlens.sinks.files import write_files
from fleetlens.sinks.history import HistoryTable
from fleetlens.sinks.tables import SnapshotTable
from fleetlens.sources.binary import read_binary_files
from fleetlens.sources.tables import Source, read_table


def blob_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    table: str = "pages",
    key: str = "page_id",
    content: str = "html",
) -> DataFrame:
    """Write each blob in a table to a file in ``blobs`` and return the manifest."""
    folder = f"{resolve_output_folder(spark, output)}/blobs"
    return export_blobs(read_table(spark, source, table), key, content, folder)


def export_blobs(df: DataFrame, key: str, content: str, folder: str) -> DataFrame:
    """Write each non-null ``content`` byte for byte to a file named after its unique ``key``."""
    files = df.filter(col(content).isNotNull()).select(
        format_string("%d.bin", key).alias("file_name"), col(content).alias("content")
    )
    return write_files(files, folder).select(
        _parse_blob_id("file_name").alias(key), "*"
    )


def get_blob_table(spark: SparkSession, path: str) -> HistoryTable:
    """Return the blob table stored at ``path``."""
    return HistoryTable(
        spark, path, "blob_id bigint, content binary", ["blob_id"], (), "blob_id"
    )


def import_blobs(
    folder: str,
    table: HistoryTable,
    staging: SnapshotTable,
    include_empty: bool = False,
) -> DataFrame:
    """Update the ``content`` of each ``blob_id`` in ``table`` that has a file in ``folder``.

    The files are staged first, so the update is atomic and unaffected by concurrent changes to
    the folder. Only the parts of the table that contain a changed blob are rewritten. Files with
    no matching row are ignored, and empty files are skipped unless ``include_empty`` is set.
    Returns each blob's size and digest and whether it was ``replaced``.
    """
    files = read_binary_files(table.spark, folder, ".bin", include_empty)
    staged = staging.replace(files.withColumn("blob_id", _parse_blob_id("file_name")))
    table.update_from(staged.drop("file_name"))
    digests = table.read().select(
        "blob_id",
        length("content").cast("bigint").alias("byte_count"),
        sha2("content", 256).alias("sha256"),
    )
    return digests.join(staged, "blob_id", "left").select(
        "blob_id",
        col("file_name").isNotNull().alias("replaced"),
        "byte_count",
        "sha256",
    )


def _parse_blob_id(file_name: ColumnLike) -> Column:
    """Parse the blob id from a file name. Only the canonical form matches, so ids stay unique."""
    return regexp_extract_or_null(file_name, r"\A(0|-?[1-9][0-9]*)\.bin\z").try_cast(
        "bigint"
    )
