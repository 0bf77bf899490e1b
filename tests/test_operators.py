"""Hand-computed cases for operators whose inputs are small catalogs."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from dbtrail.operators import catalog, operations
from dbtrail.operators.blocking import blocking_episodes
from dbtrail.operators.jobs import job_avg_duration
from dbtrail.operators.report import format_duration
from dbtrail.operators.waits import wait_stats_delta
from dbtrail.sources.schemas import SCHEMAS

T0 = dt.datetime(2026, 3, 2, 10, 0)


def test_job_average_rounds_half_up(spark):
    rows = [("s", i, "j", 0, "o", 1, 20260302, 100, d, "m") for i, d in enumerate([13005, 100])]
    out = job_avg_duration(spark.createDataFrame(rows, SCHEMAS["job_history"])).first()
    assert (out.runs, out.avg_duration_s) == (2, Decimal("2732.50"))


def test_wait_delta_drops_resets_and_counts_new_types(spark):
    rows = [
        ("s", T0, "A", 10, 100, 0, 5), ("s", T0 + dt.timedelta(minutes=1), "A", 12, 150, 0, 6),
        ("s", T0 + dt.timedelta(minutes=2), "A", 1, 3, 0, 0),  # restart: counters dropped
        ("s", T0 + dt.timedelta(minutes=2), "B", 2, 40, 0, 1),  # new type with waits
        ("s", T0 + dt.timedelta(minutes=2), "C", 0, 0, 0, 0),  # new type without waits
    ]
    out = {(r.snapshot_ts.minute, r.wait_type): (r.wait_ms, r.tasks) for r in
           wait_stats_delta(spark.createDataFrame(rows, SCHEMAS["wait_stats"])).collect()}
    assert out == {(1, "A"): (50, 2), (2, "B"): (40, 2)}


def test_episode_gap_is_inclusive_at_150_seconds(spark):
    cols = [f.split()[0] for f in SCHEMAS["blocking_history"].split(", ")]

    def row(ts, session, blocker):
        r = dict.fromkeys(cols)
        r.update(server="s", snapshot_ts=ts, session_id=session, blocker_session_id=blocker)
        return tuple(r[c] for c in cols)

    times = [T0, T0 + dt.timedelta(seconds=150), T0 + dt.timedelta(seconds=300, microseconds=1)]
    rows = [row(t, 60, 61) for t in times] + [row(times[0], 62, 61)]
    eps = sorted(blocking_episodes(spark.createDataFrame(rows, SCHEMAS["blocking_history"])).collect())
    assert [(e.block_start_time, e.block_end_time, e.sessions_blocked, e.time_blocked_secs) for e in eps] == [
        (times[0], times[1], 2, 150), (times[2], times[2], 1, 0)]


def test_duration_format_keeps_all_day_digits(spark):
    df = spark.createDataFrame([(0,), (90061001,), (123 * 86400000 + 1,)], "ms long")
    assert [r[0] for r in df.select(format_duration(F.col("ms"))).collect()] == [
        "00 00:00:00.000", "01 01:01:01.001", "123 00:00:00.001"]


def test_role_pairs_are_not_expanded(spark):
    sp = spark.createDataFrame([("s", 3, "sysadmin", "R"), ("s", 300, "alice", "U")], "server string, principal_id int, name string, type string")
    srm = spark.createDataFrame([("s", 3, 300)], "server string, role_principal_id int, member_principal_id int")
    dp = spark.createDataFrame([("s", 5, 10, "reader", "R"), ("s", 5, 11, "app", "R"), ("s", 5, 12, "bob", "S")],
                               "server string, database_id int, principal_id int, name string, type string")
    drm = spark.createDataFrame([("s", 5, 10, 11), ("s", 5, 11, 12)], "server string, database_id int, role_principal_id int, member_principal_id int")
    got = {(r.scope, r.role_name, r.member_name) for r in catalog.role_memberships(srm, sp, drm, dp).collect()}
    assert got == {("SERVER", "sysadmin", "alice"), ("DATABASE", "reader", "app"), ("DATABASE", "app", "bob")}


def test_sid_drift(spark):
    logins = spark.createDataFrame(
        [("a", "u1", "01"), ("a", "u2", "02"), ("a", "u3", None), ("b", "u1", "01"), ("b", "u2", "FF"), ("b", "u3", None)],
        "server string, login_name string, sid string")
    pairs = spark.createDataFrame([("a", "b"), ("b", "c")], "source_server string, target_server string")
    got = {(r.source_server, r.login_name, r.issue) for r in catalog.login_sid_drift(logins, pairs).collect()}
    assert got == {("a", "u2", "different sid"), ("b", "u1", "missing on target"), ("b", "u2", "missing on target"),
                   ("b", "u3", "missing on target")}


def test_orphans_are_keyed_by_folder(spark):
    dbs = spark.createDataFrame([("a", 10, "x_snap", 9), ("a", 9, "x", None), ("b", 5, "y", None)],
                                "server string, database_id int, name string, source_database_id int")
    master = spark.createDataFrame([("a", 10, "S:\\snap\\x_snap.ss")], "server string, database_id int, physical_name string")
    files = spark.createDataFrame(
        [("a", "S:\\snap\\x_snap.ss"), ("a", "S:\\snap\\old.ss"), ("a", "S:\\other\\x_snap.ss"), ("b", "D:\\snaps\\z.ss"),
         ("b", "E:\\elsewhere\\q.ss")], "server string, path string")
    got = {(r.server, r.path) for r in operations.orphan_snapshot_files(files, dbs, master, "D:\\snaps").collect()}
    assert got == {("a", "S:\\snap\\old.ss"), ("b", "D:\\snaps\\z.ss")}


def test_settings_fall_back_from_database_to_server_to_default(spark):
    ents = spark.createDataFrame([("a", "d1"), ("a", "d2"), ("b", "d3")], "server string, database_name string")
    ctl = spark.createDataFrame([("a", "folder", None, "A"), ("a", "folder", "d1", "A1"), ("a", "other", None, "Z")],
                                "server string, subject string, key string, value string")
    got = {(r.database_name, r.value, r.source) for r in operations.resolve_settings(ents, ctl, "folder", "DEF").collect()}
    assert got == {("d1", "A1", "database"), ("d2", "A", "server"), ("d3", "DEF", "default")}


def test_deploy_average_uses_every_request(spark):
    rows = [
        ("s", 1, "p", "db", "Completed", T0, T0 + dt.timedelta(minutes=10)),
        ("s", 2, "p", "db", "Completed", T0, T0 + dt.timedelta(minutes=20)),
        ("s", 3, "p", "db", "Pending", T0 + dt.timedelta(minutes=50), None),
    ]
    df = spark.createDataFrame(rows, "server string, request_id long, process string, database_name string, status string, "
                                     "start_time timestamp_ntz, modified_time timestamp_ntz")
    out = operations.deploy_queue_status(df, "2026-03-02 11:00:00").collect()
    assert [(r.request_id, r.elapsed_minutes, r.avg_minutes) for r in out] == [(3, 10, 13)]


def test_tempdb_uses_task_space_when_awake(spark):
    reqs = spark.createDataFrame([("s", T0, 60, 0), ("s", T0, 61, None)], "server string, snapshot_ts timestamp_ntz, session_id int, request_id int")
    tasks = spark.createDataFrame([("s", T0, 60, 0, 5, 5, 2, 1), ("s", T0, 60, 0, 1, 0, 0, 0)],
                                  "server string, snapshot_ts timestamp_ntz, session_id int, request_id int, user_alloc long, internal_alloc long, user_dealloc long, internal_dealloc long")
    sess = spark.createDataFrame([("s", T0, 61, 3, 0, 9, 0)],
                                 "server string, snapshot_ts timestamp_ntz, session_id int, user_alloc long, internal_alloc long, user_dealloc long, internal_dealloc long")
    got = {(r.session_id, r.tempdb_allocations, r.tempdb_current) for r in operations.tempdb_usage(reqs, tasks, sess).collect()}
    assert got == {(60, 11, 8), (61, 3, 0)}


def test_restore_chain_can_include_the_spanning_log(spark):
    from dbtrail.operators.backups import restore_chain

    def b(i, typ, first, last):
        return (i, "s", "db", typ, "FULL", i, 1_000_000, Decimal(first), Decimal(last), None, T0, T0, False)

    rows = [b(1, "D", 100, 200), b(2, "L", 150, 250), b(3, "L", 250, 300), b(4, "L", 90, 140)]
    backups = spark.createDataFrame(rows, SCHEMAS["backups"])
    media = spark.createDataFrame([("s", i, 1, f"dev{i}", 2) for i in range(1, 5)], SCHEMAS["media"])
    plain = {r.backup_set_id for r in restore_chain(backups, media).collect()}
    spanning = {r.backup_set_id for r in restore_chain(backups, media, include_spanning_log=True).collect()}
    assert plain == {1, 3} and spanning == {1, 2, 3}


def test_idle_roots_can_be_left_out(spark):
    from dbtrail.operators.blocking import blocking_chains

    cols = [f.split()[0] for f in SCHEMAS["blocking_history"].split(", ")]

    def row(session, blocker):
        r = dict.fromkeys(cols)
        r.update(server="s", snapshot_ts=T0, session_id=session, blocker_session_id=blocker)
        return tuple(r[c] for c in cols)

    hist = spark.createDataFrame([row(60, None), row(61, 60), row(70, 0), row(71, 70)], SCHEMAS["blocking_history"])
    both = {(r.root_session_id, r.session_id) for r in blocking_chains(hist).collect()}
    requests_only = {(r.root_session_id, r.session_id) for r in blocking_chains(hist, idle_roots=False).collect()}
    assert both == {(60, 61), (70, 71)} and requests_only == {(70, 71)}


def test_interval_report_between_two_times(spark):
    from dbtrail.operators.waits import wait_stats_report

    rows = [
        ("s", T0, "A", 10, 1000, 0, 100), ("s", T0, "B", 5, 10, 0, 1),
        ("s", T0 + dt.timedelta(seconds=30), "A", 20, 1900, 0, 150), ("s", T0 + dt.timedelta(seconds=30), "B", 6, 110, 0, 2),
        ("s", T0 + dt.timedelta(seconds=60), "A", 30, 9000, 0, 900),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["wait_stats"])
    rep = wait_stats_report(df, start="2026-03-02 10:00:10", end="2026-03-02 10:00:40").collect()
    got = {r.wait_type: (r.wait_s, r.pct) for r in rep}
    assert got == {"A": (Decimal("0.90"), Decimal("90.00")), "B": (Decimal("0.10"), Decimal("10.00"))}
