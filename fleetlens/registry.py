"""Registry of reports and jobs by name. Each takes a session and a source and returns a DataFrame."""

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from fleetlens.agent import mail, runs, schedules
from fleetlens.alerts import checks, high_cpu, rules, throttling
from fleetlens.backups import coverage, media, restore, speed
from fleetlens.blobs import transfer
from fleetlens.catalog import (
    compression,
    full_scan,
    fulltext,
    indexes,
    objects,
    statistics,
)
from fleetlens.events import cpu, deadlocks, failures, page_splits, statements
from fleetlens.ingest import events, feeds, logs, upkeep
from fleetlens.integrity import cascades, revalidation
from fleetlens.logs import errorlog, findings
from fleetlens.maintenance import access, scripts
from fleetlens.plans import cache, costs, export, query_store, review, showplan
from fleetlens.security import logins, permissions
from fleetlens.servers import checklist, configuration, health, memory
from fleetlens.sessions import activity, contention, triage
from fleetlens.storage import growth, latency, publish, space
from fleetlens.streaming import (
    alert_outbox,
    capture,
    causality,
    cpu_threshold,
    ring_buffer,
    silent_checks,
    wait_deltas,
)
from fleetlens.waits import history, reports

Report = Callable[..., DataFrame]

REPORTS: dict[str, Report] = {
    report.__name__: report
    for report in (
        history.wait_sampling_job,
        reports.wait_top_contributors,
        reports.wait_period_report,
        reports.largest_waits,
        reports.wait_counters_cleared,
        triage.active_session_triage,
        activity.running_requests,
        activity.open_transactions,
        activity.connection_counts,
        activity.scheduler_load,
        activity.session_set_options,
        activity.operator_progress,
        contention.waiting_tasks,
        contention.latch_waits,
        contention.tempdb_contention,
        contention.lock_wait_details,
        contention.blocking_chains,
        coverage.last_backup_matrix,
        coverage.latest_backup_per_type,
        coverage.backup_history_report,
        coverage.missing_full_backups,
        coverage.data_loss_exposure,
        coverage.backup_gap_detail,
        media.backup_media_inventory,
        media.recent_backup_files,
        media.calendar_edges,
        restore.restore_chain,
        restore.restore_test_plan_export,
        speed.backup_durations,
        speed.backup_duration_summary,
        speed.backup_throughput_monthly,
        growth.file_growth_view,
        growth.file_growth_forecast,
        growth.autogrowth_trace_report,
        latency.file_io_latency,
        latency.io_latency_period_report,
        latency.file_io_stalls,
        space.file_space_usage,
        space.database_size_report,
        publish.storage_catalog_publish,
        compression.index_operation_mix,
        compression.compression_candidates,
        compression.compression_advice,
        fulltext.fulltext_term_counts,
        indexes.index_inventory,
        indexes.index_usage,
        indexes.missing_index_ranking,
        objects.table_sizes,
        objects.data_dictionary,
        objects.routine_search,
        statistics.stale_statistics,
        statistics.histogram_range_rows,
        statistics.column_histogram,
        statistics.hash_bucket_health,
        full_scan.full_scan_statistics,
        cache.plan_cache_usage,
        cache.plan_stability,
        cache.largest_single_use_plans,
        cache.duplicate_plans,
        cache.procedure_statements,
        cache.find_cached_plans,
        costs.query_leaderboards,
        costs.statement_cost_shares,
        costs.cpu_by_database,
        costs.query_profile,
        query_store.query_store_intervals,
        query_store.query_store_summary,
        query_store.query_store_waits,
        query_store.plan_regressions,
        query_store.query_store_search,
        query_store.plan_count_estimate,
        showplan.plan_features,
        showplan.scanning_statements,
        showplan.implicit_conversions,
        showplan.key_lookups,
        review.plan_operator_review,
        export.plan_file_export,
        cpu.cpu_history,
        cpu.cpu_horizon_stats,
        deadlocks.deadlock_graph_table,
        deadlocks.deadlock_participants,
        deadlocks.deadlock_hotspots,
        failures.error_event_log,
        failures.error_summary,
        failures.timed_out_calls,
        failures.timeout_waits,
        page_splits.page_split_hotspots,
        statements.slow_query_log,
        statements.query_baseline_capture,
        statements.ring_buffer_window,
        statements.event_plan_match,
        statements.statement_duration_percentiles,
        errorlog.cluster_node_history,
        errorlog.recovery_progress,
        findings.metric_samples,
        findings.daily_metric_summary,
        mail.failed_mail,
        runs.job_runs,
        runs.morning_job_check,
        runs.job_step_details,
        schedules.job_schedule_descriptions,
        schedules.unscheduled_job_last_run,
        checks.check_evaluation,
        high_cpu.high_cpu_alert_report,
        rules.alert_action_binding,
        rules.alert_threshold_update,
        throttling.throttled_alerts,
        logins.server_role_matrix,
        logins.login_recovery_export,
        logins.orphan_user_repair,
        permissions.permission_audit,
        permissions.inherited_roles,
        permissions.grant_listing,
        cascades.cascade_foreign_keys,
        cascades.cascade_table_reach,
        cascades.cascade_delete_rows,
        revalidation.constraint_revalidation,
        configuration.configuration_drift,
        configuration.host_sizing_advice,
        checklist.installation_checklist_audit,
        health.fleet_health_summary,
        memory.buffer_pool_by_database,
        memory.page_life_by_node,
        scripts.index_creation_script,
        scripts.compression_script,
        scripts.statistics_update_script,
        scripts.cascade_key_script,
        access.orphan_repair_script,
        access.user_permission_script,
        access.login_recreation_script,
        transfer.blob_export,
        feeds.feed_load_run_log,
        upkeep.event_history_upkeep,
        alert_outbox.stream_alert_outbox,
        capture.stream_event_capture,
        causality.stream_wait_causality,
        cpu_threshold.stream_cpu_threshold,
        ring_buffer.stream_ring_buffer,
        wait_deltas.stream_wait_deltas,
        silent_checks.stream_silent_checks,
    )
}

# These jobs take a path to raw files as their source instead of a set of tables.
FILE_LOADERS: dict[str, Report] = {
    job.__name__: job for job in (events.event_file_ingest, logs.raw_log_ingest)
}


def load_equivalent_sql(report: Report) -> str | None:
    """Load the DuckDB query equivalent to a report with default parameters, if its package has one."""
    package = report.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{report.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
