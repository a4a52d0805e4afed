"""Helpers for filtering principals by scope and type and for resolving role membership."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, explode

PRINCIPAL_KEY = ["server_id", "database_id", "principal_id"]
PUBLIC_ROLE = "public"


def is_server_scoped() -> Column:
    """Match logins and server roles, which are stored with ``database_id`` 0."""
    return col("database_id") == 0


def is_database_scoped() -> Column:
    return col("database_id") > 0


def is_role() -> Column:
    return col("principal_type") == "R"


def select_roles(principals: DataFrame, *columns: str) -> DataFrame:
    """Filter principals to roles, aliasing their id and name as ``role_id`` and ``role_name``."""
    return principals.filter(is_role()).select(
        "server_id",
        "database_id",
        col("principal_id").alias("role_id"),
        col("principal_name").alias("role_name"),
        *columns,
    )


def with_roles(
    members: DataFrame, principals: DataFrame, *role_columns: str
) -> DataFrame:
    """Return one row per direct membership in an existing role, adding ``role_name``.

    ``role_columns`` are taken from the role instead of from the member.
    """
    return (
        members.drop(*role_columns)
        .withColumn("role_id", explode(array_distinct("member_of")))
        .join(
            select_roles(principals, *role_columns),
            ["server_id", "database_id", "role_id"],
        )
        .drop("role_id")
    )
