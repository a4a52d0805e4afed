"""Tests for schedule descriptions and maintenance SQL. All names and SIDs are synthetic."""

from fleetlens.agent.schedules import job_schedule_descriptions
from fleetlens.catalog.compression import OPERATION_COUNTERS
from fleetlens.maintenance import access, scripts
from tests.support.tables import read_parquet_rows, values

SCHEDULE_FIELDS = (
    "freq_type",
    "freq_interval",
    "freq_recurrence_factor",
    "freq_relative_interval",
    "freq_subday_type",
    "freq_subday_interval",
)
SCHEDULE_DESCRIPTIONS = {
    (1, 0, 0, 0, 0, 0): "Once on 2024-02-29 at 06:30.",
    (4, 1, 0, 0, 1, 0): "Every day at 06:30.",
    (4, 3, 0, 0, 4, 15): "Every 3 days, every 15 minutes between 06:30 and 23:59.",
    (8, 1, 1, 0, 8, 1): "Every week on Sunday, every hour between 06:30 and 23:59.",
    (8, 98, 2, 0, 1, 0): "Every 2 weeks on Monday, Friday and Saturday at 06:30.",
    (
        16,
        28,
        1,
        0,
        2,
        10,
    ): "Every month on day 28, every 10 seconds between 06:30 and 23:59.",
    (32, 3, 1, 2, 1, 0): "Every month on the second Tuesday at 06:30.",
    (32, 10, 6, 16, 1, 0): "Every 6 months on the last weekend day at 06:30.",
    (64, 0, 0, 0, 0, 0): "Whenever the agent starts.",
    (128, 0, 0, 0, 0, 0): "Whenever the CPUs become idle.",
    (8, 0, 1, 0, 1, 0): "On a schedule that cannot be described.",
    (3, 1, 1, 1, 1, 1): "On a schedule that cannot be described.",
}
ORDERS_TABLE = {
    "database_id": 5,
    "object_id": 900,
    "schema_name": "app",
    "object_name": "Or]ders",
}


def test_describes_all_schedule_types(spark, source):
    active = {
        "active_start_date": 20240229,
        "active_start_time": 63005,
        "active_end_time": 235959,
    }
    schedules = [
        {"schedule_id": schedule_id, **dict(zip(SCHEDULE_FIELDS, codes)), **active}
        for schedule_id, codes in enumerate(SCHEDULE_DESCRIPTIONS)
    ]
    source.add("server_inventory", jobs=[{"job_id": "j", "schedules": schedules}])
    descriptions = values(
        job_schedule_descriptions(spark, source), "schedule_id", "schedule_text"
    )
    assert descriptions == list(enumerate(SCHEDULE_DESCRIPTIONS.values()))


def test_unscheduled_job_description_includes_last_run(spark, source):
    source.add(
        "server_inventory",
        jobs=[{"job_id": job_id, "schedules": []} for job_id in "abc"],
    )
    source.add(
        "job_history",
        {
            "job_id": "a",
            "message": "It was invoked by User x.y.  The last step to run was 1.",
        },
        {"job_id": "b", "message": "It was invoked by an alert."},
        step_id=0,
        run_date=20240310,
        run_time=23000,
    )
    assert values(
        job_schedule_descriptions(spark, source), "job_id", "schedule_text"
    ) == [
        ("a", "Not scheduled. Last run on 2024-03-10 02:30 by user x.y."),
        ("b", "Not scheduled. Last run on 2024-03-10 02:30."),
        ("c", "Not scheduled."),
    ]


def test_describes_all_sample_jobs_and_schedules(spark, sample_data):
    jobs = [
        job
        for row in read_parquet_rows(sample_data, "server_inventory")
        for job in row["jobs"]
    ]
    descriptions = values(
        job_schedule_descriptions(spark, sample_data), "schedule_text"
    )
    assert len(descriptions) == sum(len(job["schedules"] or [None]) for job in jobs)
    assert not any("cannot" in description for description in descriptions)


def test_index_and_statistics_statements(spark, source):
    usage = {
        "avg_total_user_cost": 1.0,
        "avg_user_impact": 50.0,
        "user_seeks": 1,
        "user_scans": 0,
    }
    source.add(
        "catalog_objects",
        ORDERS_TABLE,
        missing_indexes=[
            {
                "index_handle": 1,
                "equality_columns": "[a]",
                "inequality_columns": "[b]",
                **usage,
            },
            {
                "index_handle": 2,
                "inequality_columns": "[b]",
                "included_columns": "[c]",
                **usage,
            },
            {"index_handle": 3, "included_columns": "[c]", **usage},
        ],
        stat_defs=[
            {
                "stats_id": 1,
                "stats_name": "stale",
                "row_count": 1000,
                "modification_counter": 700,
            },
            {
                "stats_id": 2,
                "stats_name": "fresh",
                "row_count": 1000,
                "modification_counter": 699,
            },
        ],
        is_ms_shipped=False,
    )
    assert values(scripts.index_creation_script(spark, source), "statement") == [
        "CREATE INDEX [IX_suggested_1] ON [app].[Or]]ders] ([a],[b]);",
        "CREATE INDEX [IX_suggested_2] ON [app].[Or]]ders] ([b]) INCLUDE ([c]);",
    ]
    updates = values(scripts.statistics_update_script(spark, source), "statement")
    assert updates == ["UPDATE STATISTICS [app].[Or]]ders] [stale];"]
    assert (
        scripts.statistics_update_script(spark, source, only_stale=False).count() == 2
    )


def test_compression_statements_for_heaps_and_partitions(spark, source):
    base_stats = {
        **dict.fromkeys(OPERATION_COUNTERS, 0),
        "range_scan_count": 80,
        "used_pages": 100,
    }
    base_stats |= {"sample_kb": 100, "row_sample_kb": 80, "page_sample_kb": 50}
    source.add(
        "catalog_objects",
        ORDERS_TABLE,
        type_desc="USER_TABLE",
        index_defs=[{"index_id": 0}, {"index_id": 2, "index_name": "ix"}],
        allocations=[
            {**base_stats, "index_id": 0, "partition_number": 1},
            {
                **base_stats,
                "index_id": 2,
                "partition_number": 1,
                "leaf_update_count": 20,
            },
            {**base_stats, "index_id": 2, "partition_number": 2, "range_scan_count": 0},
        ],
    )
    assert values(scripts.compression_script(spark, source), "statement") == [
        "ALTER INDEX [ix] ON [app].[Or]]ders] REBUILD PARTITION = 1 WITH (DATA_COMPRESSION = ROW);",
        "ALTER TABLE [app].[Or]]ders] REBUILD WITH (DATA_COMPRESSION = PAGE);",
    ]


def test_recreates_foreign_keys_only_when_all_columns_resolve(spark, source):
    columns = [
        {"column_id": column_id, "column_name": f"c{column_id}"} for column_id in (1, 2)
    ]
    keys = [
        {
            "fk_name": name,
            "column_id": col_id,
            "referenced_object_id": 1,
            "referenced_column_id": ref_id,
        }
        for name, col_id, ref_id in (
            ("fk", 1, 2),
            ("fk", 2, 1),
            ("partial", 1, 1),
            ("partial", 7, 2),
        )
    ]
    source.add(
        "catalog_objects",
        {**ORDERS_TABLE, "object_name": "t", "foreign_keys": keys},
        {**ORDERS_TABLE, "object_id": 1, "object_name": "Logs"},
        type_desc="USER_TABLE",
        column_defs=columns,
    )
    assert values(
        scripts.cascade_key_script(spark, source), "statement", "problem"
    ) == [
        (None, "a column is not in the catalog"),
        (
            "SET XACT_ABORT ON; BEGIN TRANSACTION; ALTER TABLE [app].[t] DROP CONSTRAINT [fk]; "
            "ALTER TABLE [app].[t] WITH CHECK ADD CONSTRAINT [fk] FOREIGN KEY ([c2], [c1]) "
            "REFERENCES [app].[Logs] ([c1], [c2]) ON DELETE CASCADE ON UPDATE CASCADE; COMMIT;",
            None,
        ),
    ]


def test_flags_foreign_keys_that_cannot_cascade(spark, source):
    parents_by_table = {
        1: [1],
        2: [3],
        3: [2],
        4: [1],
        5: [1],
        6: [4, 5],
        7: [1, 1],
        8: [4],
    }
    for table, parent_ids in parents_by_table.items():
        keys = [
            {"fk_name": f"fk{n}", "column_id": 1, "referenced_object_id": parent_id}
            | {"referenced_column_id": 1}
            for n, parent_id in enumerate(parent_ids)
        ]
        source.add(
            "catalog_objects",
            {
                **ORDERS_TABLE,
                "object_id": table,
                "object_name": f"Log_{table}",
                "foreign_keys": keys,
            },
            type_desc="USER_TABLE",
            column_defs=[{"column_id": 1, "column_name": "id"}],
        )
    script_df = scripts.cascade_key_script(spark, source)
    cycle_error = "the key is part of a cycle"
    multiple_paths_error = "a cascade would reach the table in more than one way"
    assert values(script_df.filter("statement IS NULL"), "object_id", "problem") == [
        (1, "the table references itself"),
        *((table, cycle_error) for table in (2, 3)),
        *((table, multiple_paths_error) for table in (6, 6, 7, 7)),
    ]
    assert values(script_df.filter("statement IS NOT NULL"), "object_id") == [4, 5, 8]


def test_each_user_type_is_scripted_or_flagged(spark, source):
    users = {
        "contained": ("S", "DATABASE", "03", None),
        "dom\\group": ("G", "WINDOWS", "04", "CREATE USER [dom\\group];"),
        "dom\\known": (
            "U",
            "WINDOWS",
            "02",
            "CREATE USER [dom\\known] FOR LOGIN [dom\\k];",
        ),
        "dom\\user": ("U", "WINDOWS", "05", "CREATE USER [dom\\user];"),
        "lost": ("S", "INSTANCE", "06", None),
        "orphan": ("S", "INSTANCE", "07", "CREATE USER [orphan] FOR LOGIN [Orphan];"),
        "proxy": ("S", "NONE", None, "CREATE USER [proxy] WITHOUT LOGIN;"),
        "signer": ("C", "NONE", "08", None),
    }
    for user_id, (name, (kind, auth_type, sid, _)) in enumerate(users.items()):
        user = {
            "principal_name": name,
            "principal_type": kind,
            "authentication_type": auth_type,
        }
        source.add(
            "security_principals", user, database_id=5, principal_id=user_id, sid=sid
        )
    for login_id, (name, kind) in enumerate(
        (("Orphan", "S"), ("dom\\k", "U")), start=1
    ):
        login = {"principal_name": name, "principal_type": kind, "sid": f"0{login_id}"}
        source.add("security_principals", login, database_id=0, principal_id=login_id)
    script = values(
        access.user_permission_script(spark, source),
        "user_name",
        "statement",
        "problem",
    )
    assert [row[:2] for row in script] == [
        (name, user[-1]) for name, user in users.items()
    ]
    assert all(bool(statement) != bool(problem) for _, statement, problem in script)


def test_unscriptable_deny_suppresses_grants(spark, source):
    fields = (
        "class_desc",
        "major_id",
        "minor_id",
        "permission_name",
        "state_desc",
        "schema_name",
    )
    permissions = [
        ("SCHEMA", 4, 0, "SELECT", "GRANT", "app"),
        ("SCHEMA", 4, 0, "ALTER", "DENY", "app"),
        ("OBJECT_OR_COLUMN", 901, 0, "SELECT", "DENY"),
    ]
    user = {"principal_name": "u", "principal_type": "S", "authentication_type": "NONE"}
    perms = [dict(zip(fields, permission)) for permission in permissions]
    source.add(
        "security_principals",
        user,
        database_id=5,
        principal_id=1,
        perms=perms,
        member_of=[9],
    )
    assert values(
        access.user_permission_script(spark, source), "step", "statement", "problem"
    ) == [
        (1, "CREATE USER [u] WITHOUT LOGIN;", None),
        (2, None, "role 9 is unknown"),
        (3, None, "DENY SELECT on unknown OBJECT_OR_COLUMN 901.0"),
        (
            3,
            None,
            "held back: a DENY cannot be scripted (GRANT SELECT ON SCHEMA::[app] TO [u])",
        ),
        (3, "DENY ALTER ON SCHEMA::[app] TO [u];", None),
    ]


def test_writes_one_script_per_login_in_phase_order(spark, source, tmp_path):
    source.add(
        "server_inventory",
        dbs=[{"database_id": 5, "database_name": "d", "state_desc": "ONLINE"}],
    )
    deny_perms = [{"permission_name": "CONNECT SQL", "state_desc": "DENY"}]
    source.add(
        "security_principals",
        {
            "principal_id": 1,
            "principal_name": "o']b",
            "sid": "0x01",
            "member_of": [3, 3, 4],
        },
        {
            "principal_id": 2,
            "principal_name": "no sid",
            "perms": deny_perms,
            "is_disabled": True,
        },
        {"principal_id": 3, "principal_name": "dbcreator", "principal_type": "R"},
        {"principal_id": 1, "principal_name": "u", "sid": "0x01", "database_id": 5},
        database_id=0,
        principal_type="S",
        is_policy_checked=True,
    )
    for _ in range(2):
        access.login_recreation_script(spark, source, tmp_path)
    files = {
        path.name: path.read_text().splitlines()
        for path in tmp_path.glob("login_scripts/*")
    }
    assert files["1-1.sql"] == [
        "CREATE LOGIN [o']]b] WITH PASSWORD=<password>, SID=0x01, DEFAULT_DATABASE=[master], "
        "CHECK_POLICY=ON, CHECK_EXPIRATION=OFF;",
        "REVOKE CONNECT SQL TO [o']]b];",
        "EXEC sp_addsrvrolemember @loginame=N'o'']b', @rolename=N'dbcreator';",
        "USE [d]; IF USER_ID(N'u') IS NULL CREATE USER [u] FOR LOGIN [o']]b] "
        "ELSE ALTER USER [u] WITH LOGIN=[o']]b];",
    ]
    assert len(files) == 2 and files["1-2.sql"][0].startswith(
        "-- This login cannot be created"
    )
    assert files["1-2.sql"][1:] == [
        "DENY CONNECT SQL TO [no sid];",
        "ALTER LOGIN [no sid] DISABLE;",
    ]


def test_dropped_login_script_is_replaced_with_tombstone(spark, source, tmp_path):
    logins = ({"principal_id": n, "principal_name": f"login{n}"} for n in (1, 2, 3))
    source.add(
        "security_principals", *logins, database_id=0, principal_type="U", sid="0x01"
    )
    access.login_recreation_script(spark, source, tmp_path)
    remaining_df = source["security_principals"].filter("principal_id > 1")
    updated_source = {**source, "security_principals": remaining_df}
    access.login_recreation_script(spark, updated_source, tmp_path, login="login2")
    scripts = [path.read_text() for path in sorted(tmp_path.glob("login_scripts/*"))]
    assert scripts[0] == "-- This login no longer exists.\n"
    assert [script[:21] for script in scripts[1:]] == [
        f"CREATE LOGIN [login{n}]" for n in (2, 3)
    ]


def test_orphan_repair_and_user_permission_statements(spark, source):
    fields = (
        "class_desc",
        "major_id",
        "minor_id",
        "permission_name",
        "state_desc",
        "schema_name",
    )
    permissions = [
        ("DATABASE", 0, 0, "CONNECT", "GRANT"),
        ("SCHEMA", 4, 0, "EXECUTE", "GRANT_WITH_GRANT_OPTION", "app"),
        ("OBJECT_OR_COLUMN", 900, 0, "INSERT", "GRANT"),
        ("OBJECT_OR_COLUMN", 900, 1, "SELECT", "DENY"),
        ("OBJECT_OR_COLUMN", 900, 99, "UPDATE", "GRANT"),
        ("OBJECT_OR_COLUMN", 901, 0, "DELETE", "GRANT"),
    ]
    source.add(
        "catalog_objects",
        ORDERS_TABLE,
        column_defs=[{"column_id": 1, "column_name": "pay"}],
    )
    source.add(
        "security_principals",
        {"database_id": 0, "principal_id": 1, "principal_name": "René", "sid": "01"},
        {"principal_id": 2, "principal_name": "readers", "principal_type": "R"},
        {
            "principal_id": 3,
            "principal_name": "RENE",
            "authentication_type": "INSTANCE",
        },
        {
            "principal_id": 4,
            "principal_name": "u",
            "sid": "01",
            "member_of": [2],
            "perms": [dict(zip(fields, permission)) for permission in permissions],
        },
        database_id=5,
        principal_type="S",
    )
    repairs = values(access.orphan_repair_script(spark, source), "statement")
    assert repairs == ["ALTER USER [RENE] WITH LOGIN = [René];"]
    assert values(
        access.user_permission_script(spark, source, "U"), "step", "statement"
    ) == [
        (1, "CREATE USER [u] FOR LOGIN [René];"),
        (2, "ALTER ROLE [readers] ADD MEMBER [u];"),
        (3, None),
        (3, None),
        (3, "DENY SELECT ON [app].[Or]]ders] ([pay]) TO [u];"),
        (3, "GRANT CONNECT TO [u];"),
        (3, "GRANT EXECUTE ON SCHEMA::[app] TO [u] WITH GRANT OPTION;"),
        (3, "GRANT INSERT ON [app].[Or]]ders] TO [u];"),
    ]
