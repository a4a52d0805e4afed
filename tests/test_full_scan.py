"""Tests for exact column statistics on arbitrary tables."""

import logging
import math
from datetime import UTC, date, datetime
from decimal import Decimal

from fleetlens.catalog.full_scan import compute_column_statistics, full_scan_statistics
from fleetlens.sinks.tables import SnapshotTable
from tests.support.tables import values


def test_statistics_are_exact_across_data_types(spark):
    timestamp = datetime(2024, 3, 10, 7, 30)
    large_int = 10**20
    columns = {
        "`a.b` bigint": [2**62, 2**62 + 1, 2**62, None],
        "count double": [0.0, -0.0, math.nan, -math.nan],
        "place decimal(30, 0)": [Decimal(large_int + n) for n in range(4)],
        "text string": ["", "a", "A", "📦"],
        "day date": [date(2024, 3, 10), None, None, None],
        "instant timestamp": 4 * [timestamp.replace(tzinfo=UTC)],
        "nested map<string, int>": [{}, {"a": 1}, {"a": 1}, None],
        "nothing boolean": 4 * [None],
    }
    stats_df = compute_column_statistics(
        spark.createDataFrame(zip(*columns.values()), ", ".join(columns))
    )
    rows = {row.column_name: row for row in stats_df.collect()}
    assert {name: row[1:5] for name, row in rows.items()} == {
        "a.b": (4, 1, 2, 0.5),
        "count": (4, 0, 2, 0.5),
        "place": (4, 0, 4, 0.25),
        "text": (4, 0, 4, 0.25),
        "day": (4, 3, 1, 1),
        "instant": (4, 0, 1, 1),
        "nested": (4, 1, 2, 0.5),
        "nothing": (4, 4, 0, None),
    }
    assert rows["count"].min_number == 0 and math.isnan(rows["count"].max_number)
    assert rows["text"][5:] == (None, None, "", "📦", None, None)
    assert (rows["day"].min_time, rows["instant"].max_time) == (
        datetime(2024, 3, 10),
        timestamp,
    )
    assert set(rows["nested"][5:]) == {None}


def test_logs_scanned_tables_and_overwrites_previous_run(
    spark, sample_data, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "fleetlens")
    for table in ("nation", "region"):
        full_scan_statistics(spark, sample_data, tmp_path, [table])
    assert caplog.messages == ["Scanned nation", "Scanned region"]
    stats_df = SnapshotTable(spark, f"{tmp_path}/column_statistics").read()
    assert values(stats_df, "column_name") == ["r_name", "r_regionkey"]
