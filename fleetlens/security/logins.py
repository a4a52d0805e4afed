"""Reports on server logins and the database users mapped to them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat_ws,
    exists,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from fleetlens.functions.accents import fold_case_and_accents
from fleetlens.functions.text import isin_ignore_case, concat_sorted_distinct
from fleetlens.operators.updates import update_from
from fleetlens.security.principals import (
    PRINCIPAL_KEY,
    PUBLIC_ROLE,
    is_database_scoped,
    is_role,
    is_server_scoped,
    with_roles,
)
from fleetlens.session import materialize, resolve_output_folder
from fleetlens.sinks.tables import SnapshotTable
from fleetlens.sources.inventory import read_databases
from fleetlens.sources.tables import Source, read_table

# The fixed server roles, and the built-in logins created by every installation.
FIXED_SERVER_ROLES = (
    "public",
    "sysadmin",
    "securityadmin",
    "serveradmin",
    "setupadmin",
    "processadmin",
    "diskadmin",
    "dbcreator",
    "bulkadmin",
)
BUILT_IN_LOGINS = ("sa", r"NT AUTHORITY\SYSTEM", r"BUILTIN\Administrators")


def server_role_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Return each enabled login's fixed server role memberships and CONTROL SERVER grant.

    CONTROL SERVER is nearly equivalent to sysadmin and is not visible through role membership, so
    logins that have it are listed even if disabled.
    """

    def is_control_server_grant(permission: Column) -> Column:
        return (
            (permission["class_desc"] == "SERVER")
            & (permission["permission_name"] == "CONTROL SERVER")
            & (permission["state_desc"] == "GRANT")
        )

    def to_yn_flag(condition: Column) -> Column:
        return when(condition, "Y").otherwise("N")

    is_enabled = ~col("is_disabled")
    has_control_server = exists("perms", is_control_server_grant)
    membership_flags = (
        to_yn_flag(is_enabled & array_contains("roles", role)).alias(f"in_{role}")
        for role in FIXED_SERVER_ROLES
    )
    return (
        _logins_with_roles(read_table(spark, source, "security_principals"))
        .filter(is_enabled | has_control_server)
        .select(
            "server_id",
            "principal_id",
            "principal_name",
            "principal_type",
            *membership_flags,
            to_yn_flag(has_control_server).alias("control_server"),
        )
    )


def login_recovery_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    login: str | None = None,
) -> DataFrame:
    """Export the metadata needed to recreate one or all logins on a rebuilt server.

    The ``logins`` table contains flags, server roles and mapped users. Passwords are never read.
    """
    principals = read_table(spark, source, "security_principals")
    online_databases = read_databases(spark, source, "state_desc").filter(
        col("state_desc") == "ONLINE"
    )
    # A login maps to one user per database, so the collected list is bounded by the database count.
    mapped_users = (
        principals.join(online_databases, ["server_id", "database_id"])
        .groupBy("server_id", "sid")
        .agg(
            concat_sorted_distinct(
                concat_ws(":", "database_name", "principal_name"), ";"
            ).alias("users")
        )
    )
    connect_states = transform(
        "perms",
        lambda perm: when(perm["permission_name"] == "CONNECT SQL", perm["state_desc"]),
    )
    logins = _logins_with_roles(principals).filter(
        ~isin_ignore_case("principal_name", BUILT_IN_LOGINS)
    )
    if login:
        logins = logins.filter(isin_ignore_case("principal_name", [login]))
    export = logins.join(mapped_users, ["server_id", "sid"], "left").select(
        "server_id",
        "principal_id",
        col("principal_name").alias("login_name"),
        "sid",
        col("principal_type").isin("U", "G").alias("is_windows"),
        "is_disabled",
        "is_policy_checked",
        "is_expiration_checked",
        coalesce(array_min(connect_states), lit("REVOKE")).alias("connect_state"),
        concat_ws(";", array_remove("roles", PUBLIC_ROLE)).alias("server_roles"),
        coalesce("users", lit("")).alias("database_users"),
    )
    return SnapshotTable(
        spark, f"{resolve_output_folder(spark, output)}/logins"
    ).replace(export)


def orphan_user_repair(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Remap orphaned users, such as those left by a restore, to the login with the same name.

    Writes the principals with updated SIDs to ``repaired_principals`` and returns the repairs.
    """
    principals = read_table(spark, source, "security_principals")
    repairs = materialize(find_orphaned_users(principals))
    new_sids = repairs.select(*PRINCIPAL_KEY, col("new_sid").alias("sid"))
    table = SnapshotTable(
        spark, f"{resolve_output_folder(spark, output)}/repaired_principals"
    )
    table.replace(update_from(principals, new_sids, PRINCIPAL_KEY))
    return repairs


def find_orphaned_users(principals: DataFrame) -> DataFrame:
    """Find users that match no login by SID but match one by name, ignoring case and accents."""
    logins = principals.filter(is_server_scoped())
    logins_by_name = (
        logins.withColumn("name", fold_case_and_accents("principal_name"))
        .groupBy("server_id", "name")
        .agg(F.min(struct("principal_id", "principal_name", "sid")).alias("login"))
    )
    return (
        principals.filter(
            is_database_scoped() & (col("authentication_type") == "INSTANCE")
        )
        .join(logins, ["server_id", "sid"], "left_anti")
        .withColumn("name", fold_case_and_accents("principal_name"))
        .join(logins_by_name, ["server_id", "name"])
        .select(
            *PRINCIPAL_KEY,
            col("principal_name").alias("user_name"),
            col("sid").alias("old_sid"),
            col("login.principal_name").alias("login_name"),
            col("login.sid").alias("new_sid"),
        )
    )


def _logins_with_roles(principals: DataFrame) -> DataFrame:
    """Return logins with ``roles``, the sorted role names resolved from ``member_of``."""
    server_principals = principals.filter(is_server_scoped())
    logins = server_principals.filter(~is_role())
    roles = (
        with_roles(logins, server_principals)
        .groupBy(*PRINCIPAL_KEY)
        .agg(sort_array(collect_set("role_name")).alias("roles"))
    )
    return logins.join(roles, PRINCIPAL_KEY, "left")
