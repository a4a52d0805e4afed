"""Read whole files into a binary column."""

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetlens.functions.text import path_basename


def read_binary_files(
    spark: SparkSession, folder: str, suffix: str, include_empty: bool = False
) -> DataFrame:
    """Read the ``file_name`` and ``content`` of each file in ``folder`` that ends in ``suffix``.

    Spark lists empty files but returns no rows for them. Set ``include_empty`` to add them from
    the file listing.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{suffix}")
        .load(folder)
    )
    file_name = path_basename("path").alias("file_name")
    non_empty_df = files_df.select(file_name, "content")
    if not include_empty:
        return non_empty_df
    paths = pa.table(
        {"path": pa.array(map(unquote, files_df.inputFiles()), pa.string())}
    )
    empty_files_df = (
        spark.createDataFrame(paths)
        .select(file_name)
        .join(non_empty_df, "file_name", "left_anti")
    )
    return non_empty_df.union(empty_files_df.withColumn("content", lit(b"")))
