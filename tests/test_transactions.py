"""Open transactions and request work on small hand-computed cases."""

import datetime as dt

from dbtrail.operators.report import request_resource_rollup
from dbtrail.operators.transactions import open_transactions, transaction_log_usage, transaction_owners
from dbtrail.sources.schemas import SCHEMAS

T = dt.datetime(2026, 3, 2, 10, 0, 30)


def table(spark, name, *rows):
    names = [f.split()[0] for f in SCHEMAS[name].split(", ")]
    common = {"server": "s", "snapshot_ts": T}
    return spark.createDataFrame([tuple((common | r).get(n) for n in names) for r in rows], SCHEMAS[name])


def in_database(session, transaction, database, minutes, records=10, log=2048, request=0):
    begin = None if minutes is None else T - dt.timedelta(minutes=minutes)
    return dict(session_id=session, request_id=request, transaction_id=transaction, database_id=database, resource_type="DATABASE",
                request_status="GRANT", begin_time=begin, log_records=records, log_bytes=log)


def lock_rows(spark):
    return table(
        spark, "locks", in_database(60, 1, 5, 7), in_database(60, 1, 5, 7), in_database(60, 1, 6, 3, records=4, log=1023),
        in_database(60, 1, 32767, 8), in_database(61, 2, 5, None), in_database(62, 3, 9, 0),
        in_database(63, 1, 5, 7),  # bound to the transaction of session 60
        dict(session_id=60, request_id=0, resource_type="KEY", database_id=5, request_status="GRANT"),
    )


def catalog(spark):
    return table(spark, "database_catalog", dict(database_id=5, name="Sales"), dict(database_id=6, name="Audit"))


def test_age_counts_from_the_begin_in_each_database(spark):
    found = open_transactions(lock_rows(spark), catalog(spark)).collect()
    assert [(r.session_id, r.database_name, r.age_minutes) for r in found] == [(60, "Sales", 7), (63, "Sales", 7), (60, "Audit", 3), (62, None, 0)]


def test_a_transaction_belongs_to_the_lowest_request(spark):
    schema = "server string, snapshot_ts timestamp_ntz, session_id int, request_id int, transaction_id long"
    requests = spark.createDataFrame(
        [("s", T, 70, 2, 1), ("s", T, 60, 4, None), ("s", T, 63, 3, None), ("s", T, 62, 5, 99), ("s", T, 62, 1, None), ("t", T, 60, 0, 1)], schema
    )
    owners = {r.transaction_id: (r.session_id, r.request_id) for r in transaction_owners(lock_rows(spark), requests).collect() if r.transaction_id}
    assert owners == {1: (70, 2), 3: (62, 1)}  # by its id, and by its session
    used = {(r.session_id, r.request_id): r for r in transaction_log_usage(lock_rows(spark), requests, catalog(spark)).collect()}
    assert used.keys() == {(70, 2), (62, 1)}
    assert used[70, 2].tran_log_writes == "Audit: 4 (0 kB), Sales: 10 (2 kB)"
    assert used[70, 2].tran_start_time == T - dt.timedelta(minutes=7) and used[62, 1].tran_log_writes == "(null): 10 (2 kB)"


def test_rollup_sums_over_tasks_and_takes_the_last_cpu_record(spark):
    def session(i, **more):
        return dict(session_id=i, request_id=0, ecid=0, status="RUNNING  ", cmd="SELECT", sql_handle="0x01", stmt_start=0, stmt_end=-1,
                    blocked=0, program_name="app", memory_usage=8, last_batch=T, login_time=T) | more

    processes = table(
        spark, "processes", session(60, blocked=61, wait_type="LCK_M_X", wait_resource="OBJECT: 5:77:0 "), session(60, ecid=1),
        session(61, status="sleeping"), session(62, status="suspended"),
    )
    tasks = table(spark, "tasks", *[dict(session_id=60, request_id=0, ecid=e, cpu_ms=10, reads=e, writes=5, tempdb_pages=1) for e in range(3)])

    def record(minutes, idle):
        text = f'<Record id="{minutes}"><SystemHealth><ProcessUtilization>1</ProcessUtilization><SystemIdle>{idle}</SystemIdle></SystemHealth></Record>'
        return dict(ms_ticks=10_000_000, record_ticks=10_000_000 - minutes * 60_000, record=text)

    monitor = table(spark, "scheduler_monitor", record(50, 10), record(2, 60), record(-5, 99))
    texts = table(spark, "sql_text", dict(sql_handle="0x01", text="SELECT 1", encrypted=False))
    found = {r.session_id: r for r in request_resource_rollup(processes, tasks, table(spark, "jobs"), texts, monitor).collect()}
    assert found.keys() == {60, 62}
    one = found[60]
    assert (one.tasks, one.cpu, one.reads, one.writes, one.tempdb_pages, one.memory_pages, one.server_cpu) == (3, 30, 3, 15, 3, 8, 40)
    assert (one.blocking_session_id, one.blocker_statement, one.blocked_object_id) == (61, "SELECT 1", 77)
    assert found[62].cpu is None and found[62].blocking_session_id is None
