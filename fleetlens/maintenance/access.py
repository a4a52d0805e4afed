"""Generate T-SQL that recreates logins and database users. Passwords are never read or written."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    format_string,
    inline,
    lit,
    posexplode,
    size,
    when,
)

from fleetlens.functions.columns import map_code_to_label
from fleetlens.functions.text import isin_ignore_case, concat_text, quote_name
from fleetlens.maintenance.statements import (
    build_statement,
    table_name,
    unicode_literal,
    statement_or_problem,
)
from fleetlens.security.logins import BUILT_IN_LOGINS, find_orphaned_users
from fleetlens.security.permissions import (
    SCHEMA_OWNERS,
    WITH_GRANT_OPTION,
    with_securable,
)
from fleetlens.security.principals import (
    PRINCIPAL_KEY,
    PUBLIC_ROLE,
    is_database_scoped,
    is_role,
    is_server_scoped,
    select_roles,
    with_roles,
)
from fleetlens.session import materialize, resolve_output_folder
from fleetlens.sinks.files import list_existing_files, write_files
from fleetlens.sources.inventory import read_databases
from fleetlens.sources.tables import Source, read_table

# Users that exist in every database and cannot be created.
BUILT_IN_USERS = ("dbo", "guest", *SCHEMA_OWNERS)
# Principal type codes for Windows users and groups.
WINDOWS_PRINCIPAL_TYPES = ("U", "G")


def orphan_repair_script(spark: SparkSession, source: Source) -> DataFrame:
    """Generate statements that remap each orphaned user to the login with the same name."""
    user = quote_name("user_name")
    login = quote_name("login_name")
    orphans = find_orphaned_users(read_table(spark, source, "security_principals"))
    remap_user = build_statement(
        concat_text("ALTER USER ", user, " WITH LOGIN = ", login)
    )
    return orphans.select(*PRINCIPAL_KEY, remap_user)


def user_permission_script(
    spark: SparkSession, source: Source, user: str | None = None
) -> DataFrame:
    """Generate statements that recreate one or all database users, e.g. after a database restore.

    Step 1 creates the user, step 2 adds its role memberships and step 3 restores its explicit
    permissions. Anything that cannot be scripted gets a ``problem`` instead of a ``statement``.
    If a DENY cannot be scripted, the user's grants and role memberships are withheld too, since
    applying them without the DENY would escalate its privileges.
    """
    principals = read_table(spark, source, "security_principals")
    is_custom_user = (
        is_database_scoped() & ~is_role() & ~col("principal_name").isin(*BUILT_IN_USERS)
    )
    users = principals.filter(is_custom_user).withColumnRenamed(
        "principal_name", "user_name"
    )
    if user:
        users = users.filter(isin_ignore_case("user_name", [user]))
    steps = (
        _create_user_statements(users, principals),
        _role_membership_statements(users, principals),
        _permission_statements(
            users, principals, read_table(spark, source, "catalog_objects")
        ),
    )
    user_key = ["server_id", "database_id", "user_name"]
    numbered_steps = (
        df.select(*user_key, lit(step).alias("step"), "command", "problem", "widens")
        for step, df in enumerate(steps, start=1)
    )
    script = materialize(reduce(DataFrame.union, numbered_steps))
    unscriptable_denies = script.filter(
        "step = 3 AND NOT widens AND problem IS NOT NULL"
    )
    at_risk_users = unscriptable_denies.select(
        *user_key, lit(True).alias("at_risk")
    ).distinct()
    withheld_reason = when(
        expr("at_risk AND widens"), "held back: a DENY cannot be scripted"
    )
    problem = coalesce(
        "problem", concat_text(withheld_reason, " (", col("command"), ")")
    )
    return script.join(at_risk_users, user_key, "left").select(
        *user_key,
        "step",
        *statement_or_problem(problem, build_statement(col("command"))),
    )


def login_recreation_script(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    login: str | None = None,
) -> DataFrame:
    """Write scripts that recreate one or all logins on a rebuilt server.

    Each ``login_scripts/<server_id>-<principal_id>.sql`` file runs these phases in order: create
    the login, restore its CONNECT SQL permission, disable it if needed, add its server role
    memberships and map it to its database users. Passwords are left as placeholders. If a login
    cannot be created, its first statement is null and the file contains a warning. Scripts from
    earlier runs for logins that have since been dropped are overwritten with a comment.
    """
    principals = read_table(spark, source, "security_principals")
    is_built_in = isin_ignore_case("principal_name", BUILT_IN_LOGINS)
    logins = principals.filter(is_server_scoped() & ~is_role() & ~is_built_in)
    file_name = format_string("%d-%d.sql", "server_id", "principal_id").alias(
        "file_name"
    )
    expected_files = logins.select(file_name)
    if login:
        logins = logins.filter(isin_ignore_case("principal_name", [login]))
    online_dbs = read_databases(spark, source, "state_desc").filter(
        col("state_desc") == "ONLINE"
    )
    users = principals.join(online_dbs, ["server_id", "database_id"]).select(
        "server_id", "sid", "database_name", col("principal_name").alias("user_name")
    )
    login_name = quote_name("principal_name")
    user_name = quote_name("user_name")
    add_role_member = build_statement(
        concat_text(
            "EXEC sp_addsrvrolemember @loginame=",
            unicode_literal("principal_name"),
            ",",
        ),
        concat_text("@rolename=", unicode_literal("role_name")),
    )
    map_user = build_statement(
        concat_text("USE ", quote_name("database_name"), ";"),
        concat_text("IF USER_ID(", unicode_literal("user_name"), ") IS NULL"),
        concat_text("CREATE USER ", user_name, " FOR LOGIN ", login_name),
        concat_text("ELSE ALTER USER ", user_name, " WITH LOGIN=", login_name),
    )
    key = ("server_id", "principal_id", "principal_name")
    login_statements = logins.select(
        *key,
        posexplode(_login_level_statements(login_name)).alias("phase", "statement"),
    )
    roles = with_roles(logins, principals).filter(col("role_name") != PUBLIC_ROLE)
    script = materialize(
        login_statements.filter("phase = 0 OR statement IS NOT NULL")
        .withColumn("phase", col("phase") + 1)
        .union(roles.select(*key, lit(4), add_role_member))
        .union(logins.join(users, ["server_id", "sid"]).select(*key, lit(5), map_user))
    )
    warning = "-- This login cannot be created by script: it has no sid, or is of a special type."
    lines = script.select(
        file_name,
        concat_text(coalesce("statement", lit(warning)), "\n").alias("content"),
        "phase",
    )
    folder = f"{resolve_output_folder(spark, output)}/login_scripts"
    is_generated = col("file_name").rlike(r"\A[0-9]+-[0-9]+\.sql\z")
    stale_files = (
        list_existing_files(spark, folder, "*.sql")
        .filter(is_generated)
        .subtract(expected_files)
    )
    tombstones = stale_files.select(
        "*", lit("-- This login no longer exists.\n"), lit(0)
    )
    write_files(lines.union(tombstones), folder, "phase", "content")
    return script


def _login_level_statements(login: Column) -> Column:
    """Build the array of statements that depend only on the login's row (null if not applicable)."""

    def on_off_option(option: str, column: str) -> Column:
        return concat_text(f", {option}=", when(col(column), "ON").otherwise("OFF"))

    with_password = concat_text(
        "WITH PASSWORD=<password>, SID=",
        col("sid"),
        ", DEFAULT_DATABASE=[master]",
        on_off_option("CHECK_POLICY", "is_policy_checked"),
        on_off_option("CHECK_EXPIRATION", "is_expiration_checked"),
    )
    from_windows = dict.fromkeys(
        WINDOWS_PRINCIPAL_TYPES, "FROM WINDOWS WITH DEFAULT_DATABASE=[master]"
    )
    auth_clause = map_code_to_label(
        "principal_type", {"S": with_password, **from_windows}
    )
    connect_perms = F.filter(
        coalesce("perms", array()), lambda p: p.permission_name == "CONNECT SQL"
    )
    is_denied = array_contains(connect_perms["state_desc"], "DENY")
    action = when(size(connect_perms) == 0, "REVOKE").when(is_denied, "DENY")
    return array(
        concat_text("CREATE LOGIN ", login, " ", auth_clause, ";"),
        concat_text(action, " CONNECT SQL TO ", login, ";"),
        when(col("is_disabled"), concat_text("ALTER LOGIN ", login, " DISABLE;")),
    )


def _create_user_statements(users: DataFrame, principals: DataFrame) -> DataFrame:
    """Build CREATE USER commands, matching logins by SID or, for orphaned users, by name."""
    logins = principals.filter(is_server_scoped() & ~is_role()).groupBy(
        "server_id", "sid"
    )
    by_sid = logins.agg(F.min("principal_name").alias("own_login"))
    by_name = find_orphaned_users(principals).select(*PRINCIPAL_KEY, "login_name")
    login = coalesce("own_login", "login_name")
    auth_type = col("authentication_type")
    principal_type = col("principal_type")
    is_windows = principal_type.isin(*WINDOWS_PRINCIPAL_TYPES)
    is_sql = principal_type == "S"
    has_no_login = is_sql & auth_type.eqNullSafe("NONE")
    problem = (
        when(~is_windows & ~is_sql, "the user is of a special type")
        .when(is_sql & (auth_type == "DATABASE"), "a contained user needs its password")
        .when(is_sql & ~has_no_login & login.isNull(), "the user's login is missing")
    )
    login_clause = when(has_no_login, "WITHOUT LOGIN").otherwise(
        concat_text("FOR LOGIN ", quote_name(login))
    )
    command = concat_ws(" ", lit("CREATE USER"), quote_name("user_name"), login_clause)
    joined = users.join(by_sid, ["server_id", "sid"], "left").join(
        by_name, PRINCIPAL_KEY, "left"
    )
    return joined.withColumns(
        {"command": command, "problem": problem, "widens": lit(False)}
    )


def _role_membership_statements(users: DataFrame, principals: DataFrame) -> DataFrame:
    role = col("role_name")
    command = concat_text(
        "ALTER ROLE ", quote_name(role), " ADD MEMBER ", quote_name("user_name")
    )
    problem = when(role.isNull(), concat_text("role ", col("role_id"), " is unknown"))
    return (
        users.withColumn("role_id", explode(array_distinct("member_of")))
        .join(select_roles(principals), ["server_id", "database_id", "role_id"], "left")
        .filter(~role.eqNullSafe(PUBLIC_ROLE))
        .withColumns({"command": command, "problem": problem, "widens": lit(True)})
    )


def _permission_statements(
    users: DataFrame, principals: DataFrame, objects: DataFrame
) -> DataFrame:
    column_list = concat_text(" (", quote_name("column_name"), ")")
    state = col("state_desc")
    column_clause = when(col("minor_id") == 0, "").otherwise(column_list)
    principal_class = when(is_role(), " ON ROLE::").otherwise(" ON USER::")
    securable = map_code_to_label(
        "object_type",
        {
            "DATABASE": "",
            "SCHEMA": concat_text(" ON SCHEMA::", quote_name("object_name")),
            "DATABASE_PRINCIPAL": concat_text(
                principal_class, quote_name("object_name")
            ),
        },
        default=concat_text(" ON ", table_name(), column_clause),
    )
    permission = concat_text(
        col("permission_name"), securable, " TO ", quote_name("user_name")
    )
    grant_with_option = concat_text("GRANT ", permission, " WITH GRANT OPTION")
    command = map_code_to_label(
        state,
        {WITH_GRANT_OPTION: grant_with_option},
        default=concat_text(state, " ", permission),
    )
    unknown_securable_message = format_string(
        "%s %s on unknown %s %d.%d",
        state,
        "permission_name",
        "class_desc",
        "major_id",
        "minor_id",
    )
    problem = when(command.isNull(), unknown_securable_message)
    grants = users.select("server_id", "database_id", "user_name", inline("perms"))
    return with_securable(grants, principals, objects).withColumns(
        {"command": command, "problem": problem, "widens": state != "DENY"}
    )
