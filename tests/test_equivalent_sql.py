"""Check each report that has an equivalent SQL query against that query's result in DuckDB."""

import pytest

from fleetlens.operators import slices
from fleetlens.registry import REPORTS, load_equivalent_sql
from tests.support.compare import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "name", [name for name in REPORTS if load_equivalent_sql(REPORTS[name])]
)
def test_report_matches_sql(spark, data, plans, name):
    expected = run_sql(load_equivalent_sql(REPORTS[name]), data)
    assert expected, "the data gives this report nothing to show"
    result_df = REPORTS[name](spark, data)
    plans.assert_scalable(name, result_df)
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    "name",
    [
        "backup_durations",
        "file_io_stalls",
        "missing_index_ranking",
        "wait_period_report",
    ],
)
def test_report_matches_sql_when_groups_are_range_partitioned(
    spark, rough_data, monkeypatch, plans, name
):
    monkeypatch.setattr(slices, "MIN_SLICE_ROWS", 3)
    expected = run_sql(load_equivalent_sql(REPORTS[name]), rough_data)
    result_df = REPORTS[name](spark, rough_data)
    plans.assert_scalable(name, result_df)
    assert "rangepartitioning" in plans.leading_to(result_df)
    assert_same_rows(result_df, expected)
