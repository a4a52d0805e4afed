"""Persistent tables and views, accessible to every session that shares the catalog."""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetlens.folders import HadoopFolder
from fleetlens.functions.text import identifier

# Metadata file storing a table's bucket count, so a new catalog can register the existing files.
_BUCKETS = "_buckets"


@dataclass(frozen=True)
class CatalogSchema:
    """A schema in the session's catalog whose tables are stored under ``location``.

    The tables are external: dropping one deletes no files, and a catalog that has no entry for a
    table, such as a new catalog, registers it over the existing files.
    """

    spark: SparkSession
    name: str
    location: str

    def qualified(self, table: str) -> str:
        return f"{identifier(self.name)}.{identifier(table)}"

    def insert_missing(
        self,
        table: str,
        df: DataFrame,
        key_columns: Sequence[str],
        bucket_columns: Sequence[str],
        num_buckets: int,
    ) -> None:
        """Insert the distinct rows whose key is not yet in the bucketed table.

        Identically bucketed tables can be grouped and joined on ``bucket_columns`` without a
        shuffle. The bucket count is fixed when a location is first used.
        """
        num_buckets = self._create(table, df, bucket_columns, num_buckets)
        existing_df = self.spark.table(self.qualified(table))
        new_df = df.join(existing_df, list(key_columns), "left_anti").select(
            existing_df.columns
        )
        # A single shuffle both deduplicates the rows and produces one new file per bucket.
        new_df.repartition(num_buckets, *bucket_columns).distinct().write.insertInto(
            self.qualified(table)
        )

    def publish_view(self, view: str, query: str) -> DataFrame:
        """Create or replace a persistent view, which reflects its tables' data at query time."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {query}")
        return self.spark.table(self.qualified(view))

    def _create(
        self, table: str, df: DataFrame, bucket_columns: Sequence[str], num_buckets: int
    ) -> int:
        name = self.qualified(table)
        folder = HadoopFolder(self.spark, f"{self.location}/{table}")
        if self.spark.catalog.tableExists(name):
            details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
            actual_location = details.filter(col("col_name") == "Location").first()[
                "data_type"
            ]
            if unquote(
                HadoopFolder(self.spark, actual_location).qualified()
            ) != unquote(folder.qualified()):
                raise ValueError(
                    f"{name} already exists, with its files in {actual_location}"
                )
        if not folder.holds(_BUCKETS):
            folder.write_note(_BUCKETS, str(num_buckets))
        num_buckets = int(folder.read_note(_BUCKETS))
        columns_sql = ", ".join(map(identifier, bucket_columns))
        schema_folder = HadoopFolder(self.spark, self.location)
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {identifier(self.name)} {_location_clause(schema_folder)}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({df.schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({columns_sql}) SORTED BY ({columns_sql}) INTO {num_buckets} BUCKETS "
            + _location_clause(folder)
        )
        # Refresh the cached file listing, since another session may have added files.
        self.spark.catalog.refreshTable(name)
        return num_buckets


def _location_clause(folder: HadoopFolder) -> str:
    escaped_path = folder.qualified().replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped_path}'"
