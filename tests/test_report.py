"""The activity report and the troubleshooting bundle."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from dbtrail.plans import activity, operations, performance, report


def test_report_keeps_blockers_of_selected_sessions(spark):
    root = data_dir("sf0.001")
    rep = report.activity_report(spark, root, format_mode=0)
    members = activity.include_blockers(spark, root)
    got = {(r.server, r.snapshot_ts, r.session_id, r.is_selected) for r in rep.select("server", "snapshot_ts", "session_id", "is_selected").collect()}
    exp = {(r.server, r.snapshot_ts, r.session_id, r.is_selected) for r in members.collect()}
    assert got == exp


def test_report_filters_and_formats(spark):
    root = data_dir("sf0.001")
    rep = report.activity_report(spark, root, include={"login": "svc_%"}, find_blockers=False, format_mode=1)
    assert rep.filter(~F.col("login_name").startswith("svc_")).count() == 0
    widths = rep.groupBy("server", "snapshot_ts").agg(F.countDistinct(F.length("cpu")).alias("n"))
    assert widths.filter("n > 1").count() == 0  # padded to the widest value of the snapshot
    elapsed = rep.select("elapsed").first()
    assert elapsed is None or len(elapsed.elapsed.strip().split(" ")[0]) >= 2


@pytest.mark.parametrize("bad", [dict(sort="nope"), dict(show_sleeping=3), dict(format_mode=5), dict(include={"color": "x"})])
def test_report_rejects_invalid_options(spark, bad):
    with pytest.raises(ValueError):
        report.activity_report(spark, data_dir("sf0.001"), **bad)


def test_bundle_has_every_section(spark):
    root = data_dir("sf0.01")
    pack = report.troubleshoot_pack(spark, root)
    assert pack.columns == ["section", "server", "subject", "figure", "details"]
    found = Counter((r.section, r.server, r.subject, r.figure) for r in pack.collect())

    def latest(name, rows):
        times = {r.server: r.t for r in spark.read.parquet(f"{root}/{name}.parquet").groupBy("server").agg(F.max("snapshot_ts").alias("t")).collect()}
        return [r for r in rows.collect() if r.snapshot_ts == times[r.server]]

    expected = [
        *[("deadlocks", r.server, str(r.file_offset), r.victim_count) for r in operations.deadlock_events(spark, root).collect()],
        *[("requests", r.server, str(r.session_id), r.seconds) for r in latest("processes", activity.running_requests(spark, root))],
        *[("transactions", r.server, str(r.session_id), r.age_minutes) for r in latest("locks", report.open_transactions(spark, root))],
        *[("waits", r.server, r.wait_type, r.wait_time_ms) for r in latest("wait_stats", performance.wait_ranking(spark, root))],
        *[("queries", r.server, r.sql_handle, r.total_cpu) for r in performance.top_queries(spark, root).collect()],
    ]
    assert found == Counter(expected) and len({x[0] for x in expected}) == 5


def test_report_optional_details_and_columns(spark):
    root = data_dir("sf0.001")
    rep = report.activity_report(
        spark, root, format_mode=0, get_task_info=True, get_locks=True, get_outer_command=True, get_plans=2,
        get_additional_info=True, columns=["session_id", "*wait*", "locks", "plan_*", "outer_command", "additional_info"],
    )
    assert rep.columns[:3] == ["server", "snapshot_ts", "session_id"]
    assert {"wait_info", "task_wait_info", "locks", "plan_handle", "plan_status", "outer_command", "additional_info"} <= set(rep.columns)
    base = report.activity_report(spark, root, format_mode=0)
    assert rep.count() == base.count()  # details never add or drop sessions


@pytest.mark.parametrize("key, mode", [("login_name", 0), ("cpu", 1), ("cpu", 0)])
def test_report_is_sorted_whatever_its_format(spark, key, mode):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = report.activity_report(spark, data_dir("sf0.001"), sort=key, format_mode=mode).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    def place(r):
        v = r[key]
        if key == "cpu":
            v = None if v is None else -int(str(v).replace(",", ""))
        return (r.server, r.snapshot_ts, v is None, v or 0 if key == "cpu" else v or "", r.session_id)

    assert len(rows) > 1
    assert [place(r) for r in rows] == sorted(place(r) for r in rows)


def test_report_lists_each_session_once(spark):
    rep = report.activity_report(spark, data_dir("odd"))
    assert rep.count() == rep.select("server", "snapshot_ts", "session_id").distinct().count()
