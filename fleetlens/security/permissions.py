"""Database-level permission reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    format_string,
    inline_outer,
    lit,
    upper,
    when,
)

from fleetlens.catalog import OBJECT_KEY
from fleetlens.functions.columns import (
    map_code_to_label,
    lookup_field,
    select_struct_fields,
    unnest,
)
from fleetlens.functions.text import isin_ignore_case, qualified_name
from fleetlens.operators.graphs import transitive_closure
from fleetlens.security.principals import (
    PRINCIPAL_KEY,
    PUBLIC_ROLE,
    is_database_scoped,
    is_role,
    is_server_scoped,
    select_roles,
    with_roles,
)
from fleetlens.sources.tables import Source, read_table

# Principal types that can log in, and the two built-in users that only own system schemas.
USER_TYPES = {"S": "SQL User", "U": "Windows User", "G": "Windows Group"}
SCHEMA_OWNERS = ("sys", "INFORMATION_SCHEMA")

ALL_USERS_LABEL = "{All Users}"
OBJECT_PERMISSION_CLASS = "OBJECT_OR_COLUMN"
WITH_GRANT_OPTION = "GRANT_WITH_GRANT_OPTION"

_GRANTEE_COLUMNS = (
    "server_id",
    "database_id",
    "user_type",
    "user_name",
    "login_name",
    "role_name",
)


def permission_audit(
    spark: SparkSession, source: Source, user: str | None = None
) -> DataFrame:
    """Return the direct, role and public permissions of ``user``, or of all database users.

    Users and role memberships with no permissions are included for completeness. The public
    role's permissions on application objects are listed once, under ``{All Users}``.
    """
    securable_columns = ("object_type", "schema_name", "object_name", "column_name")
    permissions = _read_granted_permissions(spark, source, user)
    return permissions.select(
        *_GRANTEE_COLUMNS, "permission_name", "state_desc", *securable_columns
    ).distinct()


def _read_granted_permissions(
    spark: SparkSession, source: Source, user: str | None
) -> DataFrame:
    """Return the :func:`permission_audit` rows before deduplication, with each permission's ids."""
    principals = read_table(spark, source, "security_principals")
    users = principals.filter(
        is_database_scoped()
        & col("principal_type").isin(*USER_TYPES)
        & ~col("principal_name").isin(*SCHEMA_OWNERS)
    )
    if user:
        users = users.filter(isin_ignore_case("principal_name", [user]))
    logins = principals.filter(is_server_scoped()).select(
        "server_id", "sid", col("principal_name").alias("login_name")
    )
    users = users.join(logins, ["server_id", "sid"], "left").withColumns(
        {
            "user_type": map_code_to_label("principal_type", USER_TYPES),
            "user_name": col("principal_name"),
        }
    )
    public_roles = principals.filter(
        is_database_scoped() & is_role() & (col("principal_name") == PUBLIC_ROLE)
    ).withColumns(
        {
            **dict.fromkeys(
                ("user_type", "user_name", "login_name"), lit(ALL_USERS_LABEL)
            ),
            "role_name": col("principal_name"),
            "is_public": lit(True),
        }
    )
    grants = (
        users.unionByName(
            with_roles(users, principals, "perms"), allowMissingColumns=True
        )
        .unionByName(public_roles, allowMissingColumns=True)
        .select(*_GRANTEE_COLUMNS, "is_public", inline_outer("perms"))
    )
    resolved_grants = with_securable(
        grants, principals, read_table(spark, source, "catalog_objects")
    )
    return resolved_grants.filter(col("is_public").isNull() | ~col("is_ms_shipped"))


def inherited_roles(spark: SparkSession, source: Source) -> DataFrame:
    """Return roles held only through nested membership, which :func:`permission_audit` omits.

    ``depth`` is the number of memberships on the shortest path to the role.
    """
    principals = read_table(spark, source, "security_principals")
    database_key = ["server_id", "database_id"]
    memberships = principals.select(
        *PRINCIPAL_KEY, explode("member_of").alias("role_id")
    )
    return (
        transitive_closure(memberships, database_key, "principal_id", "role_id")
        .filter(col("depth") > 1)
        .join(select_roles(principals), [*database_key, "role_id"])
        .join(principals, PRINCIPAL_KEY)
        .select(*PRINCIPAL_KEY, "principal_name", "role_id", "role_name", "depth")
    )


def grant_listing(spark: SparkSession, source: Source) -> DataFrame:
    """Return each principal's object permissions as normalized text, for comparing databases."""
    perms = unnest(
        "perms", "class_desc", "permission_name", "state_desc", object_id="major_id"
    )
    state = upper("state_desc")
    grant_text = format_string(
        "%s %s ON %s TO %s",
        map_code_to_label(state, {WITH_GRANT_OPTION: "GRANT_WGO"}, default=state),
        upper("permission_name"),
        qualified_name(),
        "principal_name",
    )
    return (
        read_table(spark, source, "security_principals")
        .filter(is_database_scoped())
        .select(*PRINCIPAL_KEY, "principal_name", perms)
        .filter(
            (col("class_desc") == OBJECT_PERMISSION_CLASS)
            & (col("permission_name") != "CONNECT")
        )
        .join(read_table(spark, source, "catalog_objects"), list(OBJECT_KEY))
        .select(*PRINCIPAL_KEY, "principal_name", grant_text.alias("grant_text"))
        .distinct()
    )


def with_securable(
    grants: DataFrame, principals: DataFrame, objects: DataFrame
) -> DataFrame:
    """Add each permission's securable, resolving ``major_id`` according to the permission class."""
    permission_class = col("class_desc")
    major_id = col("major_id")
    object_lookup = objects.select(
        *OBJECT_KEY,
        "type_desc",
        "schema_name",
        "object_name",
        "is_ms_shipped",
        select_struct_fields("column_defs", "column_id", "column_name").alias(
            "columns"
        ),
    )
    name_by_class = {
        OBJECT_PERMISSION_CLASS: col("object_name"),
        "SCHEMA": col("granted_schema"),
        "DATABASE_PRINCIPAL": col("principal_name"),
    }
    return (
        grants.withColumnRenamed("schema_name", "granted_schema")
        .withColumn(
            "object_id", when(permission_class == OBJECT_PERMISSION_CLASS, major_id)
        )
        .withColumn(
            "principal_id", when(permission_class == "DATABASE_PRINCIPAL", major_id)
        )
        .join(
            principals.select(*PRINCIPAL_KEY, "principal_name", "principal_type"),
            PRINCIPAL_KEY,
            "left",
        )
        .join(object_lookup, list(OBJECT_KEY), "left")
        .withColumns(
            {
                "object_type": map_code_to_label(
                    permission_class,
                    {OBJECT_PERMISSION_CLASS: col("type_desc")},
                    default=permission_class,
                ),
                "object_name": map_code_to_label(permission_class, name_by_class),
                "column_name": lookup_field(
                    "columns", "column_id", "minor_id", "column_name"
                ),
            }
        )
    )
