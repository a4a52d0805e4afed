"""Post-installation checks for new servers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, left, lit, lower, when

from fleetlens.functions.columns import lookup_field
from fleetlens.functions.text import regexp_extract_or_null, isin_ignore_case
from fleetlens.security.principals import is_server_scoped, with_roles
from fleetlens.sessions.contention import TEMPDB_ID
from fleetlens.sources.tables import Source, read_table
from fleetlens.storage.polls import read_latest_poll

# The built-in Windows group for local administrators.
HOST_ADMINISTRATORS = r"BUILTIN\Administrators"


def installation_checklist_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check each server's options, admin access, drives and tempdb, returning one row per check.

    ``passed`` is null when the required setting, model database or file poll is missing.
    """

    def is_proportional_to_cores(count: Column) -> Column:
        return count.between(col("cpu_count") / 4, col("cpu_count") / 2)

    model_recovery = lookup_field(
        "dbs", "database_name", lit("model"), "recovery_model"
    )
    checks = {
        "remote_admin": _numeric_setting("remote admin connections") == 1,
        "cost_threshold": _numeric_setting("cost threshold for parallelism") > 5,
        "maxdop": is_proportional_to_cores(
            _numeric_setting("max degree of parallelism")
        ),
        "max_memory": _numeric_setting("max server memory (MB)")
        < col("physical_memory_kb") / 1024,
        "model_simple": model_recovery == "SIMPLE",
        "builtin_admins": col("hosts_administer").isNull(),
        "data_log_apart": col("data_log_apart"),
        "tempdb_apart": col("tempdb_apart"),
        "tempdb_files": is_proportional_to_cores(col("tempdb_files"))
        & col("tempdb_is_even"),
    }
    return (
        read_table(spark, source, "server_inventory")
        .join(_servers_with_host_admin_access(spark, source), "server_id", "left")
        .join(_file_layout(spark, source), "server_id", "left")
        .select(
            "server_id",
            "server_name",
            *(condition.alias(name) for name, condition in checks.items())
        )
        .unpivot(["server_id", "server_name"], list(checks), "check_name", "passed")
        .select("server_id", "check_name", "server_name", "passed")
    )


def _numeric_setting(name: str) -> Column:
    value = lookup_field("settings", "setting_name", lit(name), "setting_value")
    return regexp_extract_or_null(value, r"\A([0-9]+)\z").cast("double")


def _servers_with_host_admin_access(spark: SparkSession, source: Source) -> DataFrame:
    principals = read_table(spark, source, "security_principals").filter(
        is_server_scoped()
    )
    admin_groups = principals.filter(
        isin_ignore_case("principal_name", [HOST_ADMINISTRATORS])
    )
    sysadmins = with_roles(admin_groups, principals).filter(
        col("role_name") == "sysadmin"
    )
    return sysadmins.select("server_id", lit(True).alias("hosts_administer")).distinct()


def _file_layout(spark: SparkSession, source: Source) -> DataFrame:
    is_tempdb = col("database_id") == TEMPDB_ID
    file_type = col("file_type")
    tempdb_size = when(is_tempdb & (file_type == "ROWS"), col("size_pages"))
    has_data, has_log = (
        bool_or(~is_tempdb & (file_type == type_name)) for type_name in ("ROWS", "LOG")
    )
    return (
        read_latest_poll(spark, source, "file_type", "physical_name", "size_pages")
        .groupBy("server_id", lower(left("physical_name", lit(1))))
        .agg(
            (has_data & has_log).alias("mixes_kinds"),
            (bool_or(is_tempdb) & bool_or(~is_tempdb)).alias("mixes_databases"),
            F.count(tempdb_size).alias("files"),
            F.min(tempdb_size).alias("smallest"),
            F.max(tempdb_size).alias("largest"),
        )
        .groupBy("server_id")
        .agg(
            (~bool_or("mixes_kinds")).alias("data_log_apart"),
            (~bool_or("mixes_databases")).alias("tempdb_apart"),
            F.sum("files").alias("tempdb_files"),
            F.min("smallest").eqNullSafe(F.max("largest")).alias("tempdb_is_even"),
        )
    )
