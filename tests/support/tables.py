"""Helpers for building small test tables and collecting results as plain Python objects."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlens.sources.schemas import SCHEMAS


def parse_time(text: str) -> datetime:
    """Parse an ISO timestamp, using the default ``as_of`` date if only a time is given."""
    return datetime.fromisoformat(text if "-" in text else f"2024-03-10 {text}")


def make_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with a telemetry table's schema. Missing fields are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    )


class FakeSource(Mapping):
    """An in-memory source whose tables are empty until rows are added."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._rows = defaultdict(list)

    def add(self, table: str, *rows: dict, **defaults) -> None:
        """Append rows, filling missing fields from ``defaults``. ``server_id`` defaults to 1."""
        self._rows[table] += [
            {"server_id": 1, **defaults, **row} for row in rows or [{}]
        ]

    def __getitem__(self, table: str) -> DataFrame:
        return self._spark.createDataFrame(
            make_arrow_table(table, self._rows[table]), SCHEMAS[table]
        )

    def __iter__(self):
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def read_parquet_rows(data_dir: Path, table: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table}.parquet").to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the columns as sorted tuples (nulls first), or as scalars for a single column."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows
