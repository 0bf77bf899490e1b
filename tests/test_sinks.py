"""History sinks: idempotent append, purge by day, quoted CSV."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from dbtrail.sources.day_table import DayTable
from dbtrail.sources.sinks import append_history, export_report, purge_history, scratch_dir, with_snapshot_date

KEY = ["server", "snapshot_ts", "session_id"]


def _rows(spark):
    d1, d2 = dt.datetime(2026, 3, 2, 23, 59), dt.datetime(2026, 3, 3, 0, 1)
    data = [("a", d1, 51, "x"), ("a", d1, 51, "x"), ("a", d2, 52, "y"), ("b", d2, 51, None)]
    return spark.createDataFrame(data, "server string, snapshot_ts timestamp_ntz, session_id int, note string")


def test_append_is_idempotent(spark):
    path = scratch_dir(spark, "append-test")
    rows = _rows(spark)
    assert append_history(spark, rows, path, KEY) == 3
    assert append_history(spark, rows, path, KEY) == 0  # a retried batch adds nothing
    more = spark.createDataFrame(
        [("a", dt.datetime(2026, 3, 3, 0, 1), 52, "y"), ("c", dt.datetime(2026, 3, 4), 60, "z")],
        rows.schema,
    )
    assert append_history(spark, more, path, KEY) == 1
    stored = spark.read.parquet(path)
    assert stored.count() == 4
    assert sorted(r.snapshot_date.isoformat() for r in stored.select("snapshot_date").distinct().collect()) == [
        "2026-03-02", "2026-03-03", "2026-03-04"]


def test_null_keys_compare_equal(spark):
    path = scratch_dir(spark, "append-null")
    rows = spark.createDataFrame([("a", dt.datetime(2026, 3, 2), None, "x")], "server string, snapshot_ts timestamp_ntz, session_id int, note string")
    assert append_history(spark, rows, path, KEY) == 1
    assert append_history(spark, rows, path, KEY) == 0


def _files(path):
    return {p: p.stat().st_mtime_ns for p in Path(path.removeprefix("file://")).rglob("part-*.parquet")}


def test_purge_drops_days_without_touching_later_ones(spark):
    path = scratch_dir(spark, "purge-test")
    days = spark.createDataFrame([("old", dt.datetime(2026, 2, 1, 5), 1, "x"), ("z", dt.datetime(2026, 3, 9), 9, "x")], _rows(spark).schema)
    with_snapshot_date(_rows(spark).unionByName(days)).write.partitionBy("snapshot_date").parquet(path)
    before = _files(path)
    kept = purge_history(spark, path, "2026-04-01 23:59:00", 30)
    # the cut-off is 2026-03-02 23:59, so its day is written anew without a row
    assert sorted((r.server, r.session_id) for r in kept.collect()) == [("a", 52), ("b", 51), ("z", 9)]
    assert {p: t for p, t in _files(path).items() if p in before} == before
    assert kept.filter("snapshot_date = '2026-03-09'").inputFiles()[0].endswith(next(p.name for p in before if "03-09" in str(p)))


def test_dropped_rows_stay_away_when_their_day_is_written_again(spark):
    path = scratch_dir(spark, "purge-late")
    assert append_history(spark, _rows(spark), path, KEY) == 3
    purge_history(spark, path, "2026-04-02 00:00:00", 30)
    late = spark.createDataFrame([("late", dt.datetime(2026, 3, 2, 1), 5, None)], _rows(spark).schema)
    assert append_history(spark, late, path, KEY) == 1
    assert append_history(spark, late, path, KEY) == 0
    table = DayTable(spark, path)
    expected = [("a", 52), ("b", 51), ("late", 5)]
    assert sorted((r.server, r.session_id) for r in table.read().collect()) == expected
    # a session that has never met the table finds the same rows
    spark.sql(f"DROP TABLE {table.name}")
    assert sorted((r.server, r.session_id) for r in DayTable(spark, path).read().collect()) == expected
    assert [Path(f).name for f in DayTable(spark, path).unused_folders()] == ["snapshot_date=2026-03-02"]


def test_appended_input_is_computed_once(spark):
    runs = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            runs.add(batch.num_rows)
            yield batch

    rows = _rows(spark).coalesce(1)
    assert append_history(spark, rows.mapInArrow(counted, rows.schema), scratch_dir(spark, "append-once"), KEY) == 3
    assert runs.value == 4


def test_csv_export_quotes_every_field(spark):
    path = scratch_dir(spark, "csv")
    df = spark.createDataFrame([('say "hi"', 3)], "statement string, n int").coalesce(1)
    export_report(df, path)
    text = spark.read.text(path).filter(~F.col("value").startswith('"statement"')).first().value
    assert text == '"say ""hi""","3"'


def test_range_scan_prunes_dated_partitions(spark):
    from conftest import data_dir
    from dbtrail.sources.telemetry import read_table, read_telemetry

    work = scratch_dir(spark, "dated")
    rows = read_table(spark, data_dir("sf0.001"), "processes")
    with_snapshot_date(rows).write.partitionBy("snapshot_date").parquet(f"{work}/processes.parquet")
    df = read_telemetry(spark, work, "processes", "2026-03-03 00:00:00", "2026-03-05 00:00:00", clean=True)
    assert df.columns == rows.columns
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan
    flat = read_telemetry(spark, data_dir("sf0.001"), "processes", "2026-03-03 00:00:00", "2026-03-05 00:00:00", clean=True)
    assert sorted(tuple(r) for r in df.collect()) == sorted(tuple(r) for r in flat.collect())
