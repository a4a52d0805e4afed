"""Check reports with no SQL equivalent against brute-force implementations or error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from fleetlens.catalog.statistics import column_histogram
from fleetlens.events.statements import statement_duration_percentiles
from fleetlens.plans.query_store import plan_count_estimate
from fleetlens.registry import REPORTS
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.tables import collect_dicts, read_parquet_rows


@pytest.mark.parametrize(
    "name", [name for name in REPORTS if hasattr(brute_force, name)]
)
def test_report_matches_brute_force(spark, data, plans, name):
    expected = list(getattr(brute_force, name)(data))
    assert expected, "the data gives this report nothing to show"
    result_df = REPORTS[name](spark, data)
    plans.assert_scalable(name, result_df)
    assert_same_rows(result_df.drop("graph_xml"), expected)


def assert_is_quantile(
    value, sorted_values: list, quantile: float, error: float
) -> None:
    lo = bisect_left(sorted_values, value)
    hi = bisect_right(sorted_values, value)
    assert lo < hi, "the value does not occur"
    assert (
        lo / len(sorted_values) <= quantile + error
        and hi / len(sorted_values) >= quantile - error
    )


def test_duration_percentiles_are_within_error_bounds(spark, data):
    durations = defaultdict(list)
    for _, event in brute_force.file_events(data, brute_force.STATEMENT_EVENTS):
        query_hash = event.text("action", "query_hash")
        duration = event.number("data", "duration")
        if query_hash not in (None, "0") and duration is not None:
            durations[query_hash].append(duration)
    rows = collect_dicts(statement_duration_percentiles(spark, data))
    assert sorted(row["query_hash"] for row in rows) == sorted(durations)
    for row in rows:
        sorted_durations = sorted(durations[row["query_hash"]])
        assert (row["executions"], row["max_us"]) == (
            len(sorted_durations),
            sorted_durations[-1],
        )
        for percentile in (50, 95, 99):
            assert_is_quantile(
                row[f"p{percentile}_us"],
                sorted_durations,
                percentile / 100,
                error=0.002,
            )


def test_histogram_is_equi_depth_with_exact_counts(spark, data):
    sorted_dates = sorted(
        filter(None, (row["o_orderdate"] for row in read_parquet_rows(data, "orders")))
    )
    steps = collect_dicts(column_histogram(spark, data).orderBy("step"))
    assert [row["step"] for row in steps] == list(range(1, 101))
    cumulative_rows = 0
    for row in steps:
        key = row["range_high_key"]
        assert_is_quantile(key, sorted_dates, row["step"] / 100, error=0.0002)
        assert cumulative_rows + row["range_rows"] == bisect_left(sorted_dates, key)
        cumulative_rows += row["range_rows"] + row["equal_rows"]
        assert cumulative_rows == bisect_right(sorted_dates, key)
    assert cumulative_rows == len(sorted_dates)


def test_approx_plan_and_server_counts_are_within_tolerance(spark, data):
    groups = defaultdict(list)
    for row in read_parquet_rows(data, "query_store_stats"):
        groups[row["query_hash"]].append(row)
    rows = collect_dicts(plan_count_estimate(spark, data))
    assert sorted(row["query_hash"] for row in rows) == sorted(groups)
    for row in rows:
        group = groups[row["query_hash"]]
        assert row["executions"] == sum(record["count_executions"] for record in group)
        for metric, column in (
            ("approx_plans", "query_plan_hash"),
            ("approx_servers", "server_id"),
        ):
            assert row[metric] == pytest.approx(
                len({record[column] for record in group}), rel=0.05
            )
