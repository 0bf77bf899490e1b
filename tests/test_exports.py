"""Exported lines are read one by one, so a broken one costs only itself."""

import datetime as dt
from pathlib import Path

import pytest

from dbtrail.sources.sinks import scratch_dir
from dbtrail.sources.telemetry import read_export

# made up for the test: a line that was cut off, one with text for a number, and a blank one
JSON = [
    '{"server":"a","snapshot_ts":"2026-03-02T10:00:00.5","wait_type":"X","waiting_tasks_count":1}', '{"server":"a","snapshot_ts":"2026-03-02T10:0',
    '{"server":"b","snapshot_ts":"2026-03-02 10:00:00.5","wait_type":"Y","waiting_tasks_count":"many"}', "",
    '{"server":"c","snapshot_ts":"2026-03-02 10:00:00.5","wait_type":"Z","waiting_tasks_count":3}',
]
CSV = [
    "server,snapshot_ts,wait_type,waiting_tasks_count,wait_time_ms,max_wait_time_ms,signal_wait_time_ms",
    "a,2026-03-02T10:00:00.5,X,1,,,", "a,2026-03-02T10:0", "b,2026-03-02T10:00:00.5,Y,many,,,", "", "c,2026-03-02T10:00:00.5,Z,3,,,",
]


@pytest.mark.parametrize("kind, lines", [("json", JSON), ("csv", CSV)])
def test_broken_lines_are_set_aside(spark, kind, lines):
    folder = Path(scratch_dir(spark, "export-test").removeprefix("file://"))
    folder.mkdir(parents=True)
    (folder / f"rows.{kind}").write_text("\n".join(lines))
    rows, broken = read_export(spark, str(folder), "wait_stats", kind)
    at = dt.datetime(2026, 3, 2, 10, 0, 0, 500_000)
    assert [tuple(r)[:4] for r in rows.collect()] == [("a", at, "X", 1), ("c", at, "Z", 3)]
    assert rows.select("server").count() == 2  # whichever columns are asked for
    assert [r.record for r in broken.collect()] == [lines[-4], lines[-3]]
