"""Continuous deltas against each server's previous snapshot.

Rows of a snapshot may arrive in any order, in several files, and repeated.
Once the watermark has passed a snapshot no more of its rows can arrive, so
each of its counters is compared with the one of the snapshot before.  The
state keeps one entry per server and counter: the value that counter had in
the last finished snapshot.  Beside it stand only the rows of snapshots inside
the watermark delay, and a timer wakes the server when the next of them is
finished.  Which changes count is decided afterwards, by plain column
expressions.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from dbtrail.session import ship_package
from dbtrail.streaming.common import DEFAULT_WATERMARK, EVENT_TIME, epoch_micros, from_micros, read_stream, watermarked, with_trigger

#: Keyed state with timers needs this store.
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}
WITH_PREVIOUS = "server string, us long, previous_us long, item string, value string, before string"


class WithPrevious(StatefulProcessor):
    """Adds to each row of a finished snapshot its value in the server's snapshot before.

    Rows have ``us`` (the snapshot's time), ``item`` and ``value``, which is
    not looked into.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", "us long, item string, value string")
        self.last = handle.getMapState("last", "item string", "value string")
        self.previous = handle.getValueState("previous", "us long")

    def _wake(self, us: int) -> None:
        self.handle.registerTimer(-(-us // 1000))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        first = None
        for part in rows:
            self.waiting.appendList(list(part[["us", "item", "value"]].itertuples(index=False, name=None)))
            first = min(int(part["us"].min()), first or 1 << 62)
        self._wake(first)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        passed = timerValues.getCurrentWatermarkInMs() * 1000
        rows = pd.DataFrame([tuple(r) for r in self.waiting.get()], columns=["us", "item", "value"])
        done = rows[rows["us"] <= passed].drop_duplicates(["us", "item"], keep="last")
        later = rows[rows["us"] > passed]
        self.waiting.put(list(later.itertuples(index=False, name=None))) if len(later) else self.waiting.clear()
        if len(later):
            self._wake(int(later["us"].min()))
        held = self.previous.get()
        if held is not None:
            done = done[done["us"] > held[0]]
        if done.empty:
            return
        times = sorted(done["us"].unique())
        before = dict(zip(times, [held[0] if held else None, *times], strict=False))
        known = pd.DataFrame([(held[0], k[0], v[0]) for k, v in self.last.iterator()] if held else [], columns=["us", "item", "value"])
        both = pd.concat([known, done]).sort_values(["item", "us"], kind="stable")
        earlier = both.groupby("item")[["us", "value"]].shift()
        both["previous_us"] = both["us"].map(before).astype("Int64")
        both["before"] = earlier["value"].where(earlier["us"].astype("Int64") == both["previous_us"], None)
        self.last.clear()
        for row in done[done["us"] == times[-1]].itertuples():
            self.last.updateValue((row.item,), (row.value,))
        self.previous.update((int(times[-1]),))
        found = both[both["us"] > held[0]] if held else both
        yield found.assign(server=key[0])[["server", "us", "previous_us", "item", "value", "before"]]


def with_previous(rows: DataFrame, item: str, values: list[str], delay: str) -> DataFrame:
    """(server, snapshot_ts, prev_snapshot_ts, ``item``, now, before) of all finished snapshots.

    ``now`` and ``before`` are structs of the ``values``; ``before`` is NULL
    where the previous snapshot doesn't hold the item.
    """
    kind = {f.name: f.dataType.simpleString() for f in rows.schema}
    found = (
        watermarked(rows, delay)
        .select("server", EVENT_TIME, epoch_micros(F.col("snapshot_ts")).alias("us"), F.col(item).cast("string").alias("item"), F.to_json(F.struct(*values)).alias("value"))
        .groupBy("server").transformWithStateInPandas(WithPrevious(), WITH_PREVIOUS, "append", "EventTime")
    )
    struct = ", ".join(f"{v} {kind[v]}" for v in values)
    return found.select(
        "server", from_micros(F.col("us")).alias("snapshot_ts"), from_micros(F.col("previous_us")).alias("prev_snapshot_ts"),
        F.col("item").cast(kind[item]).alias(item), F.from_json("value", struct).alias("now"), F.from_json("before", struct).alias("before"),
    )


def _append_to(out: DataFrame, sink: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Start the query with the state store it needs; other queries of the session keep theirs."""
    conf = out.sparkSession.conf
    before = {k: conf.get(k, None) for k in STATE_STORE}
    for k, v in STATE_STORE.items():
        conf.set(k, v)
    try:
        writer = out.writeStream.outputMode("append").format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
        return with_trigger(writer, trigger).start()
    finally:
        for k, v in before.items():
            conf.unset(k) if v is None else conf.set(k, v)


def wait_deltas(rows: DataFrame, delay: str = DEFAULT_WATERMARK) -> DataFrame:
    """What :func:`dbtrail.operators.waits.wait_stats_delta` returns, as a stream.

    A wait type that the previous snapshot lacks counts in full if it has
    waited; others only if their tasks and wait time both grew, as a restart
    resets the counters.
    """
    counters = ["waiting_tasks_count", "wait_time_ms", "signal_wait_time_ms"]
    found = with_previous(rows, "wait_type", counters, delay)
    tasks, wait, signal = (F.col(f"now.{c}") - F.coalesce(f"before.{c}", F.lit(0)) for c in counters)
    counts = F.when(F.col("before").isNull(), F.col("now.wait_time_ms") > 0).otherwise((tasks > 0) & (wait > 0))
    return found.filter(F.col("prev_snapshot_ts").isNotNull() & counts).select(
        "server", "snapshot_ts", "prev_snapshot_ts", "wait_type", wait.alias("wait_ms"), signal.alias("signal_ms"), tasks.alias("tasks")
    )


def start_wait_deltas(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Compute wait deltas as wait snapshots arrive; append them to a table."""
    ship_package(spark)
    return _append_to(wait_deltas(read_stream(spark, source, "wait_stats", max_files_per_trigger)), sink, checkpoint, trigger)


def request_deltas_stream(rows: DataFrame, delay: str = DEFAULT_WATERMARK) -> DataFrame:
    """What :func:`dbtrail.operators.activity.request_deltas` returns, as a stream.

    Only main-thread rows are kept (before the watermark, heartbeats pass);
    a server's snapshots are the ones that carry main rows.
    """
    rows = rows.filter(F.col("server").isNull() | (F.col("ecid") == 0))
    found = with_previous(rows, "session_id", ["login_time", "cpu", "physical_io", "memory_usage"], delay)

    def grown(column: str) -> Column:
        delta = F.col(f"now.{column}") - F.col(f"before.{column}")
        return F.when((F.col("now.login_time") == F.col("before.login_time")) & (delta >= 0), delta)

    return found.select(
        "server", "snapshot_ts", "session_id",
        grown("cpu").alias("cpu_delta"), grown("physical_io").alias("io_delta"), grown("memory_usage").alias("memory_delta"),
        F.timestamp_diff("MILLISECOND", F.col("prev_snapshot_ts"), F.col("snapshot_ts")).alias("interval_ms"),
    )


def start_request_deltas(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Compute session deltas as thread snapshots arrive; append them to a table."""
    ship_package(spark)
    return _append_to(request_deltas_stream(read_stream(spark, source, "processes", max_files_per_trigger)), sink, checkpoint, trigger)
