"""Locks and tasks of requests on small hand-computed cases."""

import datetime as dt
import json

from dbtrail.operators import locks, report
from dbtrail.sources.schemas import SCHEMAS

T = dt.datetime(2026, 3, 2)
CATALOG = [("s", 5, "Sales", None, T, "FULL", "ONLINE")]
OBJECTS = [
    ("s", 5, "OBJECT", 0, 77, 77, None, "dbo", "Orders", "U"),
    ("s", 5, "HOBT", 0, 900, 77, 2, "dbo", "Orders", "U"),
    ("s", 5, "PAGE", 1, 50, 78, None, "dbo", "Lines", "U"),
    ("s", 5, "OBJECT", 0, 79, 79, None, "dbo", "Stock", "U"),
]


def _catalogs(spark):
    return spark.createDataFrame(CATALOG, SCHEMAS["database_catalog"]), spark.createDataFrame(OBJECTS, SCHEMAS["objects"])


def _lock(kind, text="", entity=0, subtype="", mode="X", status="GRANT"):
    return ("s", T, 60, 0, kind, subtype, 5, text, entity, mode, status, None, None, None, None)


def test_locks_are_counted_by_object_and_named(spark):
    rows = [
        _lock("KEY", "(aa)", 900), _lock("KEY", "(bb)", 900), _lock("OBJECT", "", 77, mode="IX"), _lock("PAGE", "1:8088   ", 901),
        _lock("PAGE", "1:9", 901), _lock("METADATA", "object_id = 79, index_id or stats_id = 9", subtype="STATS"),
        _lock("APPLICATION", "0:[sync]:(00000030)", status="WAIT"),
    ]
    named = locks.lock_object_names(spark.createDataFrame(rows, SCHEMAS["locks"]), *_catalogs(spark)).collect()
    found = {(r.resource_type, r.page_class, r.application_lock): (r.lock_count, r.database_name, r.object_name, r.index_id) for r in named}
    assert found == {
        ("KEY", None, None): (2, "Sales", "Orders", 2),
        ("OBJECT", None, None): (1, "Sales", "Orders", None),
        ("PAGE", "PFS", None): (1, "Sales", None, None),
        ("PAGE", "*", None): (1, "Sales", None, None),
        ("METADATA", None, None): (1, "Sales", "Stock", None),
        ("APPLICATION", None, "sync"): (1, "Sales", None, None),
    }
    nested = locks.nested_locks(spark.createDataFrame(rows[:3], SCHEMAS["locks"]), *_catalogs(spark)).collect()
    (database,) = json.loads(nested[0].locks)
    assert database["database"] == "Sales"
    assert [(o["object_name"], o["entity_id"], [x["count"] for x in o["locks"]]) for o in database["objects"]] == [("Orders", 77, [2, 1])]


def test_blocked_requests_name_what_they_wait_for(spark):
    waits = ["KEY: 5:900 (aa)", "PAGE: 5:1:50 ", "RID: 5:1:51:3", "APPLICATION: 5:0:[sync]:(00000030)"]
    threads = spark.createDataFrame(
        [("s", T, 60 + i, 0, 0, 50, "LCK_M_X", w) for i, w in enumerate(waits)],
        "server string, snapshot_ts timestamp_ntz, session_id int, ecid int, request_id int, blocked int, wait_type string, wait_resource string",
    )
    history = spark.createDataFrame([("s", T, 62, 79)], "server string, snapshot_ts timestamp_ntz, session_id int, object_id int")
    found = locks.blocked_object_info(threads, history, *_catalogs(spark)).orderBy("session_id").collect()
    assert [(r.lock_type, r.object_id, r.object_name, r.index_id, r.application_lock) for r in found] == [
        ("KEY", 77, "Orders", 2, None), ("PAGE", 78, "Lines", None, None), ("RID", 79, "Stock", None, None),
        ("APPLICATION", None, None, None, "sync"),
    ]


def test_tasks_are_summed_and_their_waits_listed(spark):
    def task(ecid, state, runnable, wait, ms):
        return ("s", T, 60, 0, ecid, state, runnable, wait, "", ms, 1, 10, 100, 5, 2, 0)

    rows = [
        task(0, "SUSPENDED", None, "WRITELOG", 4), task(1, "SUSPENDED", None, "WRITELOG", 8), task(2, "RUNNABLE", 3, None, 0),
        task(3, "SUSPENDED", None, "LCK_M_X", 9), task(4, "RUNNING", None, None, 0),
    ]
    (r,) = report.task_wait_summary(spark.createDataFrame(rows, SCHEMAS["tasks"]), _catalogs(spark)[0]).collect()
    assert (r.tasks, r.context_switches, r.cpu_ms, r.reads, r.writes) == (5, 50, 500, 25, 10)
    assert r.wait_info == "(1x: 9ms)LCK_M_X, (2x: 4/8ms)WRITELOG, (1x: 3ms)RUNNABLE"
