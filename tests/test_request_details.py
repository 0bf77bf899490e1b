"""Details of requests, replicas and files on small hand-computed cases."""

import datetime as dt

from dbtrail.operators import report, waits
from dbtrail.sources.schemas import SCHEMAS

T = dt.datetime(2026, 3, 2, 10)
MINUTE = dt.timedelta(minutes=1)


def table(spark, name, *rows):
    names = [f.split()[0] for f in SCHEMAS[name].split(", ")]
    return spark.createDataFrame([tuple(({"server": "s", "snapshot_ts": T, "ecid": 0} | r).get(n) for n in names) for r in rows], SCHEMAS[name])


def databases(spark):
    return table(spark, "database_catalog", dict(database_id=5, name="Sales"))


def test_requests_fall_back_to_the_login_time(spark):
    awake = dict(session_id=60, request_id=2, status="running   ", cmd="SELECT", database_id=5, login_time=T - MINUTE, memory_usage=3, host_name="pc1  ")
    asleep = dict(session_id=61, request_id=0, status="sleeping", cmd="AWAITING COMMAND", last_batch=T - MINUTE / 30, login_time=T - MINUTE)
    found = report.enrich_requests(table(spark, "processes", awake, awake | {"ecid": 1}, asleep), databases(spark)).orderBy("session_id").collect()
    assert [(r.request_id, r.status, r.elapsed_ms, r.used_memory_kb, r.tasks, r.command, r.host_name, r.database_name) for r in found] == [
        (2, "running", 60_000, 24, 2, "SELECT", "pc1", "Sales"), (None, "sleeping", 2_000, None, 1, None, None, None),
    ]


def test_outer_command_ends_with_its_batch(spark):
    before = dict(session_id=60, login_time=T - MINUTE, last_batch=T - MINUTE, sql_handle="0xaa")
    rows = [before, before | dict(session_id=61)]
    later = dict(snapshot_ts=T + MINUTE, sql_handle="0xbb")
    rows += [before | later, before | later | dict(session_id=61, last_batch=T + MINUTE / 2)]
    texts = table(spark, "sql_text", dict(sql_handle="0xaa", text="EXEC nightly"), dict(sql_handle="0xbb", text="SELECT 1"))
    found = report.outer_command(table(spark, "processes", *rows), texts).filter(f"snapshot_ts > timestamp_ntz'{T}'").orderBy("session_id").collect()
    assert [(r.session_id, r.outer_command, r.still_current) for r in found] == [(60, "EXEC nightly", True), (61, None, False)]


def test_plans_of_statements_and_batches(spark):
    sessions = table(
        spark, "processes", dict(session_id=60, sql_handle="0xaa", stmt_start=0, stmt_end=20), dict(session_id=61, sql_handle="0xaa", stmt_start=22, stmt_end=-1)
    )
    plan = dict(snapshot_ts=T - MINUTE, sql_handle="0xaa", start_offset=0, end_offset=20)
    stats = table(
        spark, "query_stats", plan | dict(plan_handle="0x1", execution_count=5), plan | dict(plan_handle="0x2", execution_count=9),
        plan | dict(plan_handle="0x3", execution_count=99, snapshot_ts=T + MINUTE),
    )
    level = {n: report.request_plans(sessions, stats, n).orderBy("session_id").collect() for n in (1, 2)}
    assert [(r.plan_handle, r.plan_status) for r in level[1]] == [("0x2", "statement"), (None, "not in cache")]
    assert [(r.plan_handle, r.plan_status) for r in level[2]] == [("0x2", "batch"), ("0x2", "batch")]


def test_settings_tell_how_a_session_is_connected(spark):
    rows = [dict(session_id=60, nt_domain="CORP", nt_username="ann", program_name="tool  "), dict(session_id=61, login_name="app")]
    found = report.session_settings(table(spark, "processes", *rows)).orderBy("session_id").collect()
    assert [(r.settings.authentication, r.settings.program_name, r.settings.login_name) for r in found] == [("windows", "tool", None), ("sql", None, "app")]


def test_stalls_are_summed_by_file(spark):
    read = dict(session_id=60, wait_type="PAGEIOLATCH_SH", wait_resource="5:1:100", wait_time=10)
    rows = [read, read | dict(session_id=61, wait_time=20), read | dict(session_id=62, wait_type="PAGEIOLATCH_EX", wait_time=7)]
    rows += [read | dict(session_id=63, wait_type="PAGELATCH_SH"), read | dict(session_id=64, wait_resource="5:2:8", wait_time=1)]
    found = waits.io_stalls(table(spark, "processes", *rows), databases(spark)).collect()
    assert [(r.database_name, r.file_id, r.reads, r.writes, r.io_stall_ms) for r in found] == [("Sales", 1, 2, 1, 37), ("Sales", 2, 1, 0, 1)]
    assert [float(x) for x in (found[0].avg_read_stall_ms, found[0].avg_write_stall_ms, found[0].avg_io_stall_ms)] == [10.0, 3.5, 9.3]


def _change(replica, state, minute):
    data = {"availability_group_name": "<value>AG1</value>", "availability_replica_name": f"<value>{replica}</value>", "current_state": f"<text>{state}</text>"}
    parts = "".join(f'<data name="{n}">{v}</data>' for n, v in data.items())
    name = "availability_replica_state_change"
    return dict(
        file_name="a.xel", file_offset=minute, event_name=name, event_data=f'<event name="{name}" timestamp="2026-03-02T10:{minute:02}:00.000Z">{parts}</event>'
    )
