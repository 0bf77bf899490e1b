"""Continuous jobs equal their batch twins, across a restart and a replayed file."""

import datetime as dt
import random
from dbtrail.operators.waits import wait_stats_delta
from dbtrail.sources.schemas import SCHEMAS
from dbtrail.sources.sinks import scratch_dir
from dbtrail.streaming.connections import start_connection_counts
from dbtrail.streaming.waits import start_wait_deltas


def _rows(table):
    return [f.split()[0] for f in SCHEMAS[table].split(", ")]


def _wait_rows():
    rnd = random.Random(3)
    out = []
    for server in ("s1", "s2"):
        counters = {w: [0, 0, 0] for w in ("A", "B", "C")}
        for k in range(12):
            ts = dt.datetime(2026, 3, 2, 0, 0) + dt.timedelta(minutes=3 * k)
            if k == 6:
                counters = {w: [0, 0, 0] for w in counters}  # a restart resets the counters
            for w, c in counters.items():
                c[0] += rnd.randint(0, 3)
                c[1] += rnd.randint(0, 50)
                c[2] += rnd.randint(0, 5)
                out.append((server, ts, w, c[0], c[1], 0, c[2]))
    return out


def _write(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)


def _heartbeat(schema_ddl, when):
    names = [f.split()[0] for f in schema_ddl.split(", ")]
    return [tuple(when if n == "snapshot_ts" else None for n in names)]


def test_wait_deltas_stream_equals_batch(spark):
    work = scratch_dir(spark, "stream-waits")
    schema = SCHEMAS["wait_stats"]
    rows = _wait_rows()
    cut = dt.datetime(2026, 3, 2, 0, 20)
    early = [r for r in rows if r[1] < cut]
    late = [r for r in rows if r[1] >= cut]
    for part in (early, late):
        random.Random(1).shuffle(part)  # rows of a file arrive in any order
    _write(spark, early, schema, f"{work}/in/a")
    q = start_wait_deltas(spark, f"{work}/in/*/*.parquet", f"{work}/out", f"{work}/ck")
    q.awaitTermination()
    # restart from the checkpoint with the rest, a replayed file and a heartbeat
    _write(spark, late, schema, f"{work}/in/b")
    _write(spark, early[:10], schema, f"{work}/in/c")  # a replayed file: behind the watermark
    start_wait_deltas(spark, f"{work}/in/*/*.parquet", f"{work}/out", f"{work}/ck").awaitTermination()
    _write(spark, _heartbeat(schema, dt.datetime(2026, 3, 3)), schema, f"{work}/in/d")
    start_wait_deltas(spark, f"{work}/in/*/*.parquet", f"{work}/out", f"{work}/ck").awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{work}/out").collect())
    exp = sorted(tuple(r) for r in wait_stats_delta(spark.createDataFrame(rows, schema)).collect())
    assert got == exp and len(got) > 0


def test_episode_stream_survives_a_restart(spark):
    from conftest import data_dir
    from pyspark.sql import functions as F

    from dbtrail.operators.blocking import blocking_episodes
    from dbtrail.sources.telemetry import read_table
    from dbtrail.streaming.blocking import start_blocking_episodes

    work = scratch_dir(spark, "stream-episodes")
    hist = read_table(spark, data_dir("sf0.001"), "blocking_history")
    cut = F.lit("2026-03-05 00:00:00").cast("timestamp_ntz")
    hist.filter(F.col("snapshot_ts") < cut).write.parquet(f"{work}/in/a")
    start_blocking_episodes(spark, f"{work}/in/*/*.parquet", f"{work}/out", f"{work}/ck").awaitTermination()
    hist.filter(F.col("snapshot_ts") >= cut).write.parquet(f"{work}/in/b")
    schema = SCHEMAS["blocking_history"]
    _write(spark, _heartbeat(schema, dt.datetime(2026, 3, 12)), schema, f"{work}/in/c")
    start_blocking_episodes(spark, f"{work}/in/*/*.parquet", f"{work}/out", f"{work}/ck", max_files_per_trigger=1).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{work}/out").collect())
    exp = sorted(tuple(r) for r in blocking_episodes(hist).collect())
    assert got == exp and len(got) > 0


def test_early_alerts_come_once_and_are_confirmed(spark):
    from conftest import data_dir
    from pyspark.sql import functions as F

    from dbtrail.operators.blocking import blocking_alerts
    from dbtrail.sources.telemetry import read_table
    from dbtrail.streaming.blocking import start_early_alerts

    work = scratch_dir(spark, "stream-early")
    hist = read_table(spark, data_dir("sf0.001"), "blocking_history")
    for part in range(2):  # every snapshot arrives in two files
        hist.filter(F.pmod(F.xxhash64("session_id"), F.lit(2)) == part).write.parquet(f"{work}/in/{part}")
        start_early_alerts(spark, f"{work}/in/*/*.parquet", f"{work}/out", f"{work}/ck", point=3).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{work}/out").select("server", "snapshot_ts").collect())
    exp = sorted(tuple(r) for r in blocking_alerts(hist, point=3).filter("point_alert").select("server", "snapshot_ts").collect())
    assert len(got) == len(set(got)) and set(got) <= set(exp) and got


def test_episodes_join_at_the_gap_and_part_beyond_it(spark):
    from dbtrail.operators.blocking import blocking_episodes
    from dbtrail.streaming.blocking import start_blocking_episodes

    names = _rows("blocking_history")
    start = dt.datetime(2026, 3, 2)
    rows = []
    for us in (0, 150_000_000, 300_000_001, 600_000_000, 750_000_000):
        rec = dict.fromkeys(names) | {"server": "s", "snapshot_ts": start + dt.timedelta(microseconds=us), "session_id": 60, "blocker_session_id": 61}
        rows.append(tuple(rec[n] for n in names))
    schema, work = SCHEMAS["blocking_history"], scratch_dir(spark, "stream-gap")
    for part, data in enumerate((rows, _heartbeat(schema, dt.datetime(2026, 3, 3)))):
        _write(spark, data, schema, f"{work}/in/{part}")
        start_blocking_episodes(spark, f"{work}/in/*/*.parquet", f"{work}/out", f"{work}/ck").awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{work}/out").collect())
    exp = sorted(tuple(r) for r in blocking_episodes(spark.createDataFrame(rows, schema)).collect())
    assert got == exp and len(got) == 3


def test_request_delta_stream_equals_batch(spark):
    from conftest import data_dir
    from pyspark.sql import functions as F

    from dbtrail.operators.activity import request_deltas
    from dbtrail.sources.telemetry import read_table
    from dbtrail.streaming.waits import start_request_deltas

    work = scratch_dir(spark, "stream-requests")
    rows = read_table(spark, data_dir("sf0.001"), "processes")
    cut = F.lit("2026-03-05 00:00:00").cast("timestamp_ntz")
    rows.filter(F.col("snapshot_ts") < cut).write.parquet(f"{work}/in/a")
    start_request_deltas(spark, f"{work}/in/*/*.parquet", f"{work}/out", f"{work}/ck").awaitTermination()
    rows.filter(F.col("snapshot_ts") >= cut).write.parquet(f"{work}/in/b")
    schema = SCHEMAS["processes"]
    _write(spark, _heartbeat(schema, dt.datetime(2026, 3, 12)), schema, f"{work}/in/c")
    start_request_deltas(spark, f"{work}/in/*/*.parquet", f"{work}/out", f"{work}/ck", max_files_per_trigger=1).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{work}/out").collect())
    exp = sorted(tuple(r) for r in request_deltas(rows).collect())
    assert got == exp and len(got) > 0


def test_point_alert_stream_equals_batch_across_a_restart(spark):
    from conftest import data_dir
    from pyspark.sql import functions as F

    from dbtrail.operators.blocking import blocking_alerts
    from dbtrail.sources.telemetry import read_table
    from dbtrail.streaming.blocking import start_point_alerts

    work = scratch_dir(spark, "stream-point-alerts")
    hist = read_table(spark, data_dir("sf0.001"), "blocking_history")
    cut = F.lit("2026-03-05 00:00:00").cast("timestamp_ntz")
    hist.filter(F.col("snapshot_ts") < cut).write.parquet(f"{work}/in/a")
    start_point_alerts(spark, f"{work}/in/*/*.parquet", f"{work}/out", f"{work}/ck", point=3).awaitTermination()
    hist.filter(F.col("snapshot_ts") >= cut).write.parquet(f"{work}/in/b")
    start_point_alerts(spark, f"{work}/in/*/*.parquet", f"{work}/out", f"{work}/ck", point=3).awaitTermination()
    _write(spark, _heartbeat(SCHEMAS["blocking_history"], dt.datetime(2026, 3, 12)), SCHEMAS["blocking_history"], f"{work}/in/c")
    start_point_alerts(spark, f"{work}/in/*/*.parquet", f"{work}/out", f"{work}/ck", point=3).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{work}/out").collect())
    exp = sorted(tuple(r) for r in blocking_alerts(hist, point=3).drop("continuous_alert").collect())
    assert got == exp and {r[3] for r in got} == {True, False}
