"""Validate the exported tables against their foreign key and check constraints."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, struct, to_json

from fleetlens.operators.constraints import (
    find_check_violations,
    find_foreign_key_violations,
)
from fleetlens.session import resolve_output_folder
from fleetlens.sinks.tables import SnapshotTable
from fleetlens.sources.inventory import read_inventory_list
from fleetlens.sources.tables import Source, read_table

# Keeps the microseconds that JSON would drop by default.
_FULL_PRECISION_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
}


class Constraint(NamedTuple):
    """A named constraint, the rows it applies to, and the subset that violates it."""

    name: str
    checked: DataFrame
    violating: DataFrame


def constraint_revalidation(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Revalidate foreign key and check constraints, and report which are trusted on each server.

    Violating rows are written to ``quarantine`` as JSON, along with the constraint name.
    """
    history, sessions, plans, backups = (
        read_table(spark, source, table)
        for table in ("job_history", "session_samples", "cached_plans", "backup_sets")
    )
    foreign_keys = {
        "fk_job": (
            history,
            read_inventory_list(spark, source, "jobs", "job_id"),
            "job_id",
        ),
        "fk_plan": (sessions, plans, "plan_handle"),
        "fk_database": (
            plans,
            read_inventory_list(spark, source, "dbs", "database_id"),
            "database_id",
        ),
    }
    backup_checks = {
        "ck_backup_size": col("backup_size") > 0,
        "ck_backup_order": col("backup_finish_date") >= col("backup_start_date"),
    }
    constraints = [
        Constraint(
            name,
            child,
            find_foreign_key_violations(child, parent, ["server_id", column]),
        )
        for name, (child, parent, column) in foreign_keys.items()
    ] + [
        Constraint(name, backups, find_check_violations(backups, condition))
        for name, condition in backup_checks.items()
    ]
    quarantine = SnapshotTable(
        spark, f"{resolve_output_folder(spark, output)}/quarantine"
    )
    return revalidate(constraints, "server_id", quarantine)


def revalidate(
    constraints: Sequence[Constraint], group_column: str, quarantine: SnapshotTable
) -> DataFrame:
    """Quarantine all violations and count checked and violating rows by constraint and group."""

    def tag_rows(name: str, df: DataFrame, detail: Column) -> DataFrame:
        return df.select(lit(name).alias("constraint_name"), group_column, detail)

    row_json = to_json(struct("*"), _FULL_PRECISION_TIMESTAMP_OPTIONS).alias("row")
    violations_df = quarantine.replace(
        reduce(
            DataFrame.union,
            (tag_rows(rule.name, rule.violating, row_json) for rule in constraints),
        )
    )
    is_violation = col("is_violation")
    combined_df = reduce(
        DataFrame.union,
        (tag_rows(rule.name, rule.checked, lit(False)) for rule in constraints),
        violations_df.select(
            "constraint_name", group_column, lit(True).alias("is_violation")
        ),
    )
    return combined_df.groupBy("constraint_name", group_column).agg(
        count_if(~is_violation).alias("checked_rows"),
        count_if(is_violation).alias("violating_rows"),
        (count_if(is_violation) == 0).alias("is_trusted"),
    )
