"""Catalog and permission audits on small hand-computed cases."""

import datetime as dt

from dbtrail.operators import catalog, operations
from dbtrail.sources.schemas import SCHEMAS

OBJECTS = "server string, database_id int, object_id int, schema_id int, name string, type string"
PRINCIPALS = "server string, database_id int, principal_id int, name string, type string, sid string, default_schema_name string, owning_principal_id int"
PERMISSIONS = (
    "server string, database_id int, class int, major_id int, minor_id int, grantee_principal_id int, grantor_principal_id int, "
    "permission_name string, state string"
)
KEYS = (
    "server string, database_id int, object_id int, index_id int, key_ordinal int, column_id int, is_descending boolean, "
    "is_included boolean, is_primary_key boolean, is_unique boolean, index_name string, index_type int"
)


def table(spark, schema, *rows):
    """Rows of database 5 on server s."""
    return spark.createDataFrame([("s", 5, *r) for r in rows], schema)


def objects(spark):
    return table(
        spark, OBJECTS, (10, 1, "Orders", "U"), (11, 1, "MSmerge", "U"), (12, 1, "sysrow", "S"), (13, 1, "Jobs", "U"), (14, 1, "run_Jobs_now", "P")
    )


def schemas(spark):
    return table(spark, "server string, database_id int, schema_id int, name string", (1, "dbo"), (2, "etl"))


def columns(spark):
    schema = (
        "server string, database_id int, object_id int, column_id int, name string, type_name string, max_length int, precision int, scale int, "
        "is_nullable boolean, is_identity boolean, default_definition string"
    )
    plain = ("int", 4, 10, 0, False, False, None)
    return table(spark, schema, (10, 2, "day", *plain), (10, 1, "id", *plain), (10, 3, "note", "varchar", 50, 0, 0, True, False, "('')"))


def principals(spark):
    return table(
        spark, PRINCIPALS, (1, "dbo", "S", "0x01", "dbo", None), (5, "ann", "S", "0x0a", None, None), (6, "staff", "G", "0x0b", None, None),
        (7, "readers", "R", None, None, 1), (8, "signer", "C", "0x0c", None, None),
    )


def keys(spark):
    return table(
        spark, KEYS, (10, 1, 1, 1, False, False, True, True, "PK_Orders", 1), (10, 2, 2, 1, False, False, False, False, "IX_day", 2),
        (10, 2, 1, 2, True, False, False, False, "IX_day", 2), (10, 2, 0, 3, False, True, False, False, "IX_day", 2),
        (10, 0, 0, 1, False, False, False, False, None, 0),
    )


def test_object_permissions_skip_internal_tables(spark):
    granted = table(spark, PERMISSIONS, (1, 10, 0, 5, 1, "SELECT", "W"), (1, 12, 0, 5, 1, "SELECT", "G"), (0, 0, 0, 5, 1, "CONNECT", "G"))
    found = catalog.object_permissions(granted, objects(spark), schemas(spark), principals(spark)).collect()
    assert [(r.schema_name, r.object_name, r.grantee_name, r.permission_name, r.state, r.with_grant_option) for r in found] == [
        ("dbo", "Orders", "ann", "SELECT", "GRANT_WITH_GRANT_OPTION", True)
    ]


def test_permissions_of_each_scope(spark):
    on_server = table(spark, PERMISSIONS, (100, 0, 0, 5, 1, "VIEW SERVER STATE", "D"), (101, 5, 0, 5, 1, "ALTER", "G")).drop("database_id")
    on_database = table(
        spark, PERMISSIONS, (0, 0, 0, 5, 1, "CONNECT", "G"), (3, 2, 0, 7, 1, "EXECUTE", "G"), (1, 10, 0, 5, 1, "SELECT", "G")
    )
    found = catalog.scoped_permissions(on_server, principals(spark).drop("database_id"), on_database, principals(spark), schemas(spark)).collect()
    assert sorted((r.scope, r.securable or "", r.grantee_name, r.grantor_name, r.permission_name, r.state) for r in found) == [
        ("DATABASE", "", "ann", "dbo", "CONNECT", "GRANT"),
        ("SCHEMA", "etl", "readers", "dbo", "EXECUTE", "GRANT"),
        ("SERVER", "", "ann", "dbo", "VIEW SERVER STATE", "DENY"),
    ]


def test_database_principals(spark):
    logins = spark.createDataFrame([("s", "0x0a", "CORP\\ann")], "server string, sid string, name string")
    expiry = dt.datetime(2027, 1, 1)
    certificates = table(
        spark, "server string, database_id int, certificate_id int, name string, sid string, expiry_date timestamp_ntz", (1, "release", "0x0c", expiry)
    )
    found = {r.name: r for r in catalog.database_principal_inventory(principals(spark), logins, certificates).collect()}
    assert {n: (r.kind, r.login_name, r.default_schema, r.owner, r.certificate_name, r.expiry_date) for n, r in found.items()} == {
        "ann": ("USER", "CORP\\ann", "dbo", None, None, None),
        "staff": ("USER", None, None, None, None, None),
        "readers": ("ROLE", None, None, "dbo", None, None),
        "signer": ("CERTIFICATE_USER", None, None, None, "release", None),
        "release": ("CERTIFICATE", None, None, None, "release", expiry),
    }


def test_table_definitions_and_constraints(spark):
    schema = "server string, database_id int, object_id int, parent_object_id int, parent_column_id int, name string, definition string"
    checks = table(spark, schema, (90, 10, 2, "CK_day", "([day]>(0))"), (91, 10, 0, "CK_all", "([id]<>[day])"))
    defaults = table(spark, schema, (92, 10, 3, "DF_note", "('')"))
    found = {r.table_name: r for r in catalog.table_definitions(objects(spark), schemas(spark), columns(spark), keys(spark), checks).collect()}
    assert set(found) == {"Orders", "Jobs"}
    orders = found["Orders"]
    assert [c["name"] for c in orders.columns] == ["id", "day", "note"] and [tuple(k) for k in orders.primary_key] == [("id", False)]
    assert [c.name for c in orders.check_constraints] == ["CK_all", "CK_day"] and found["Jobs"].columns is None
    listed = catalog.constraint_inventory(checks, defaults, objects(spark), columns(spark)).collect()
    assert sorted((r.constraint_type, r.table_name, r.column_name or "", r.constraint_name) for r in listed) == [
        ("CHECK", "Orders", "", "CK_all"), ("CHECK", "Orders", "day", "CK_day"), ("DEFAULT", "Orders", "note", "DF_note"),
    ]


def test_statistics_have_their_columns_in_order(spark):
    schema = (
        "server string, database_id int, object_id int, stats_id int, name string, auto_created boolean, user_created boolean, "
        "no_recompute boolean, has_filter boolean, filter_definition string, last_updated timestamp_ntz"
    )
    rest = (False, False, None, None)
    stats = table(spark, schema, (10, 2, "by_day", False, True, *rest), (10, 1, "PK_Orders", False, False, *rest), (12, 3, "auto", True, False, *rest))
    parts = table(
        spark, "server string, database_id int, object_id int, stats_id int, stats_column_id int, column_id int", (10, 2, 2, 1), (10, 2, 1, 2)
    )
    found = catalog.statistics_inventory(stats, parts, objects(spark), columns(spark)).collect()
    assert [(r.table_name, r.stats_name, r.stats_columns) for r in found] == [("Orders", "by_day", ["day", "id"])]


def test_index_usage_leaves_out_primary_keys(spark):
    schema = "server string, database_id int, object_id int, index_id int, user_seeks long, user_scans long, user_lookups long, user_updates long"
    usage = table(spark, schema, (10, 1, 50, 1, 2, 3))
    found = catalog.index_usage_report(keys(spark), usage, objects(spark), columns(spark)).collect()
    assert [(r.index_name, r.index_kind, r.key_columns, r.included_columns, r.user_seeks) for r in found] == [
        ("IX_day", "NONCLUSTERED", ["day DESC", "id"], ["note"], 0)
    ]
    every = catalog.index_usage_report(keys(spark), usage, objects(spark), columns(spark), primary_keys=True).collect()
    assert [(r.index_name, r.user_seeks, r.user_lookups) for r in every] == [("IX_day", 0, 0), ("PK_Orders", 50, 2)]


def test_queues_are_tables_with_a_procedure(spark):
    rows = table(spark, "server string, database_id int, object_id int, index_id int, rows long", (13, 1, 7), (13, 1, 5), (13, 2, 12), (10, 1, 99))
    found = catalog.queue_depths(objects(spark), rows, "run_", "_now").collect()
    assert [(r.table_name, r.procedure_name, r.queue_rows) for r in found] == [("Jobs", "run_Jobs_now", 12)]


def test_job_schedules_are_spelled_out(spark):
    jobs = spark.createDataFrame(
        [("s", "a", "Load  ", True, "0x01", 3), ("s", "b", "Idle", False, "0x01", None)],
        "server string, job_id string, name string, enabled boolean, owner_sid string, category_id int",
    )
    links = spark.createDataFrame(
        [("s", "a", 1, 20260303, 63000)], "server string, job_id string, schedule_id int, next_run_date int, next_run_time int"
    )
    schedules = spark.createDataFrame(
        [("s", 1, "weekly", True, 8, 0b0100010, 4, 15, 60000, 235959)],
        "server string, schedule_id int, name string, enabled boolean, freq_type int, freq_interval int, freq_subday_type int, "
        "freq_subday_interval int, active_start_time int, active_end_time int",
    )
    categories = spark.createDataFrame([("s", 3, "Feeds")], "server string, category_id int, name string")
    history = spark.createDataFrame([], SCHEMAS["job_history"])
    found = {r.job_name: r for r in operations.job_schedule_report(jobs, links, schedules, categories, history).collect()}
    load, idle = found["Load"], found["Idle"]
    assert (load.category, load.schedule_name, load.weekdays, load.next_run) == ("Feeds", "weekly", "Monday, Friday", dt.datetime(2026, 3, 3, 6, 30))
    assert load.subday.startswith("every 15 minute") and load.recurrence.lower().startswith("week")
    assert (idle.category, idle.schedule_name, idle.next_run, idle.avg_duration_s) == (None, None, None, None)
