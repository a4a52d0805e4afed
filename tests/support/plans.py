"""Capture a job's physical plans and check for operators that would not scale to a large fleet."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Reports that use Arrow UDFs for XML traversal, accent folding, ordered throttling or file output.
PYTHON_UDF_ALLOWLIST = {
    "blob_export",
    "deadlock_graph_table",
    "deadlock_hotspots",
    "deadlock_participants",
    "feed_load_run_log",
    "high_cpu_alert_report",
    "implicit_conversions",
    "key_lookups",
    "login_recreation_script",
    "orphan_repair_script",
    "orphan_user_repair",
    "plan_features",
    "plan_file_export",
    "plan_operator_review",
    "restore_test_plan_export",
    "scanning_statements",
    "stream_alert_outbox",
    "throttled_alerts",
    "user_permission_script",
}

# Join keys of the latest snapshots, dangling references, requested plans and failed requests,
# whose row counts are checked before broadcasting.
BOUNDED_BROADCASTS = {
    f"server_id, {name}"
    for name in ("captured_at", "job_id", "plan_handle", "database_id", "activity_id")
}

# column_histogram sorts only 100 steps in one task; cascade_delete_rows sums one count per task.
SINGLE_PARTITION_ALLOWLIST = {"column_histogram", "cascade_delete_rows"}


class PhysicalPlans:
    def __init__(self, spark: SparkSession, monkeypatch):
        self._steps = []
        df_class = type(spark.range(0))
        checkpoint = df_class.checkpoint
        parquet = DataFrameWriter.parquet

        def checkpoint_spy(df):
            self._note(df)
            return checkpoint(df)

        def parquet_spy(writer, *args, **kwargs):
            self._note(writer._df)
            return parquet(writer, *args, **kwargs)

        monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
        monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)

    def leading_to(self, result_df: DataFrame) -> str:
        self._note(result_df)
        return self._text()

    def assert_scalable(self, name: str, result_df: DataFrame) -> None:
        plan = self.leading_to(result_df)
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        )
        assert bool(re.search("MapInArrow|ArrowEvalPython", plan)) == (
            name in PYTHON_UDF_ALLOWLIST
        )
        assert bool(re.search("Arguments: SinglePartition", plan)) == (
            name in SINGLE_PARTITION_ALLOWLIST
        )

    def assert_broadcasts_are_bounded(self) -> None:
        for join_keys in re.findall(
            r"\) BroadcastHashJoin.*\nLeft keys \[\d+\]: \[(.*)\]", self._text()
        ):
            assert re.sub(r"#\w+", "", join_keys) in BOUNDED_BROADCASTS

    def shuffles_of(self, column: str) -> int:
        """Count the shuffles whose input includes the column."""
        return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", self._text()))

    def shuffles_unfiltered(self, column: str) -> bool:
        """Return whether a scan of the column feeds a hash shuffle before any broadcast join."""

        def has_shuffled_scan(node, is_shuffled: bool) -> bool:
            name, children = node.nodeName(), node.children()
            if name == "AdaptiveSparkPlan":
                return has_shuffled_scan(node.initialPlan(), is_shuffled)
            if name.startswith("Scan parquet"):
                return is_shuffled and column in list(node.schema().fieldNames())
            is_hash_exchange = (
                name == "Exchange" and "hashpartitioning" in node.simpleString(1)
            )
            is_shuffled = is_hash_exchange or (
                is_shuffled and name != "BroadcastHashJoin"
            )
            child_nodes = map(children.apply, range(children.size()))
            return any(has_shuffled_scan(child, is_shuffled) for child in child_nodes)

        plans = (step._jdf.queryExecution().executedPlan() for step in self._steps)
        return any(has_shuffled_scan(plan, False) for plan in plans)

    def _note(self, df: DataFrame) -> None:
        # The copy is never executed, so AQE cannot re-optimize its plan for the small test data.
        self._steps.append(df.select("*"))

    def _text(self) -> str:
        with redirect_stdout(io.StringIO()) as buffer:
            for step in self._steps:
                step.explain("formatted")
        return buffer.getvalue()
