"""Fleet-wide updates to stored check rules and their action bindings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_min, coalesce, col, inline, lit, struct, when

from fleetlens.alerts import BINDING_KEY, CHECK_KEY
from fleetlens.alerts.throttling import DEFAULT_HOURLY_LIMIT
from fleetlens.functions.text import isin_ignore_case, contains_ignore_case
from fleetlens.session import resolve_output_folder
from fleetlens.sinks.history import HistoryTable
from fleetlens.sinks.tables import AppendTable
from fleetlens.sources.inventory import read_inventory_list
from fleetlens.sources.tables import Source

# Checks that trigger notifications, in addition to backup checks, matched by monitored object type
# or by name (spelled as on the servers). Names containing the muted fragment are always excluded.
NOTIFIED_OBJECT_TYPES = ("Job", "Disk")
NOTIFIED_CHECK_NAMES = (
    "Blocked Process",
    "CPU Utilistaion",
    "Number of Deadlocks/sec",
    "dbachecks failed",
)
MUTED_NAME_FRAGMENT = "dbatools"

# Standard settings for log-backup checks and the built-in blocking check.
LOG_BACKUP_SETTINGS = {
    "threshold_critical": ">60",
    "threshold_warning": ">25",
    "frequency_minutes": 5,
    "enabled": True,
    "user_modified": True,
}
BLOCKING_CHECK_ID = -2
BLOCKING_SETTINGS = {"threshold_critical": ">5", "enabled": True}

_RULE_COLUMNS = (
    "check_name",
    "threshold_warning",
    "threshold_critical",
    "frequency_minutes",
    "enabled",
    "user_modified",
)


def alert_action_binding(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    action_id: int = 2,
    template_id: int = -4,
) -> DataFrame:
    """Bind a notification action to every backup, job, disk and contention check that lacks it.

    Returns the updated ``check_actions`` table, where ``is_new`` flags bindings that are not yet
    on the servers. Only missing rows are inserted, so the operation is idempotent.
    """
    checks_df = read_inventory_list(
        spark, source, "checks", "check_id", "check_name", "base_object_type", "actions"
    )
    existing_df = checks_df.select(*CHECK_KEY, inline("actions"))
    path = f"{resolve_output_folder(spark, output)}/check_actions"
    table = AppendTable(spark, path, existing_df.schema, key=BINDING_KEY)
    table.insert_missing(existing_df)
    table.insert_missing(
        _build_bindings(checks_df.filter(_should_notify()), action_id, template_id)
    )
    existing_keys_df = existing_df.select(*BINDING_KEY, lit(False).alias("is_new"))
    return (
        table.read()
        .join(existing_keys_df, BINDING_KEY, "left")
        .fillna({"is_new": True})
    )


def alert_threshold_update(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply the standard log-backup and blocking thresholds to the ``check_rules`` table.

    Missing checks are inserted first, and only files containing a changed rule are rewritten.
    ``changed`` flags rules that now differ from the server's configuration.
    """
    server_rules_df = read_inventory_list(
        spark, source, "checks", "check_id", *_RULE_COLUMNS
    )
    path = f"{resolve_output_folder(spark, output)}/check_rules"
    table = HistoryTable(
        spark, path, server_rules_df.schema.toDDL(), CHECK_KEY, position="server_id"
    )
    table.insert_missing(server_rules_df)
    table.update(*_standard_thresholds())
    baseline_df = server_rules_df.select(
        *CHECK_KEY, struct(*_RULE_COLUMNS).alias("before")
    )
    return (
        table.read()
        .join(baseline_df, CHECK_KEY, "left")
        .select(
            *CHECK_KEY,
            *_RULE_COLUMNS,
            (~struct(*_RULE_COLUMNS).eqNullSafe(col("before"))).alias("changed"),
        )
    )


def _standard_thresholds() -> tuple[Column, dict[str, Column]]:
    """Return the combined update condition and assignments; blocking settings take precedence."""
    is_log_backup = contains_ignore_case("check_name", "Log Backup")
    is_blocking = col("check_id") == BLOCKING_CHECK_ID
    assignments = {}
    updates = (is_log_backup, LOG_BACKUP_SETTINGS), (is_blocking, BLOCKING_SETTINGS)
    for condition, settings in updates:
        for name, value in settings.items():
            assignments[name] = when(condition, value).otherwise(
                assignments.get(name, col(name))
            )
    return is_log_backup | is_blocking, assignments


def _is_backup_check() -> Column:
    return contains_ignore_case("check_name", "backup")


def _should_notify() -> Column:
    return ~contains_ignore_case("check_name", MUTED_NAME_FRAGMENT) & (
        _is_backup_check()
        | isin_ignore_case("base_object_type", NOTIFIED_OBJECT_TYPES)
        | isin_ignore_case("check_name", NOTIFIED_CHECK_NAMES)
    )


def _build_bindings(
    checks_df: DataFrame, action_id: int, template_id: int
) -> DataFrame:
    """Build new bindings that inherit throttle settings from each check's first action."""
    first_action = array_min("actions")
    return checks_df.select(
        *CHECK_KEY,
        lit(action_id).cast("bigint").alias("action_id"),
        _is_backup_check().alias("every_failure"),
        coalesce(first_action["on_recovery"], lit(False)).alias("on_recovery"),
        first_action["repeat_minutes"].alias("repeat_minutes"),
        coalesce(first_action["hourly_limit"], lit(DEFAULT_HOURLY_LIMIT)).alias(
            "hourly_limit"
        ),
        lit(template_id).cast("bigint").alias("template_id"),
    )
