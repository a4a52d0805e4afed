"""Test that reports have physical plans that scale to a large fleet and run on empty tables."""

import re

import pyarrow.parquet as pq
import pytest

from fleetlens.registry import REPORTS

# These reports return one row per bucket count, table, feed or column, even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "hash_bucket_health": 4,
    "cascade_delete_rows": 6,
    "feed_load_run_log": 8,
    "full_scan_statistics": 37,
}


@pytest.fixture(scope="module")
def empty_data(sample_data, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for table_path in sample_data.glob("*.parquet"):
        pq.write_table(pq.read_table(table_path).slice(0, 0), folder / table_path.name)
    return folder


@pytest.mark.parametrize("name", REPORTS)
def test_plan_scales_and_runs_on_empty_tables(spark, empty_data, settings, plans, name):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = REPORTS[name](spark, empty_data)
    plans.assert_scalable(name, result_df)
    plans.assert_broadcasts_are_bounded()
    assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize(
    ("name", "pushed_down", "never_read"),
    [
        ("wait_counters_cleared", "EqualTo(wait_type", "signal_wait_time_ms"),
        ("statement_duration_percentiles", "In(record_name", "collected_at"),
        ("data_loss_exposure", "GreaterThanOrEqual(backup_finish_date", "media"),
        ("job_runs", "GreaterThanOrEqual(run_date,20240303)", "message"),
        ("cpu_by_database", "GreaterThanOrEqual(database_id,5)", "total_logical_reads"),
        ("query_leaderboards", "IsNotNull(plan_handle)", "query_plan:"),
        ("table_sizes", "EqualTo(type_desc,USER_TABLE)", "leaf_insert_count"),
        ("stale_statistics", "is_ms_shipped", "histogram_steps"),
        ("check_evaluation", "EqualTo(origin,check)", "actions"),
    ],
)
def test_predicate_pushdown_and_column_pruning(
    spark, sample_data, plans, name, pushed_down, never_read
):
    plan = plans.leading_to(REPORTS[name](spark, sample_data))
    assert pushed_down in " ".join(re.findall("PushedFilters: .*", plan))
    assert never_read not in " ".join(re.findall("ReadSchema: .*", plan))


@pytest.mark.parametrize(
    ("name", "large_column"),
    [
        ("plan_file_export", "query_plan"),
        ("active_session_triage", "query_plan"),
        ("error_event_log", "payload"),
    ],
)
def test_large_columns_are_shuffled_only_after_filtering(
    spark, sample_data, settings, plans, name, large_column
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans.leading_to(REPORTS[name](spark, sample_data))
    assert not plans.shuffles_unfiltered(large_column)
