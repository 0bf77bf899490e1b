"""History sinks: idempotent append, retention purge and CSV export.

History tables are Parquet directories partitioned by ``snapshot_date``, so
readers prune whole days and writers touch only the days in their batch.
Nothing here deletes data it was pointed at: a purge takes expired dates out
of the table, and their files stay until an administrator removes them.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from dbtrail.sources.day_table import DayTable

DATE_COL = "snapshot_date"


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate tables under the session's checkpoint
    folder (``spark.checkpoint.dir``).  Only when that setting is missing
    and Spark runs in local mode is a local temporary folder used and set as
    the checkpoint folder; a cluster must name a shared one."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="dbtrail-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def with_snapshot_date(df: DataFrame) -> DataFrame:
    return df.withColumn(DATE_COL, F.to_date("snapshot_ts"))


def _null_safe_key_join(left: DataFrame, right: DataFrame, keys: list[str]):
    r = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
    cond = [left[k].eqNullSafe(r[f"_k_{k}"]) for k in keys]
    return r, cond


def append_history(spark: SparkSession, df: DataFrame, path: str, keys: list[str]) -> int:
    """Append ``df`` to the history at ``path``, skipping stored keys.

    Keys compare NULL equal to NULL.  Repeated keys inside the batch are
    reduced to the row that comes first in the batch.  Stored keys are read
    only for the batch's dates and, within them, its snapshot-time range, so
    the check does not grow through the day, and the write adds files under
    those dates only.  A retried or replayed batch changes nothing.  Returns
    the number of rows written.
    """
    order = Window.partitionBy(*keys).orderBy("_seq")
    batch = (
        with_snapshot_date(df)
        .withColumn("_seq", F.monotonically_increasing_id())
        .withColumn("_first", F.row_number().over(order))
        .filter(F.col("_first") == 1)
        .drop("_seq", "_first")
        .persist()  # its bounds are needed before it is written
    )
    try:
        bounds = batch.agg(
            F.collect_set(DATE_COL).alias("dates"), F.min("snapshot_ts").alias("lo"), F.max("snapshot_ts").alias("hi")
        ).first()
        new, known = batch, DayTable.exists(spark, path)
        table = DayTable(spark, path, batch.schema)
        if known and bounds.lo is not None:
            lo, hi = (F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz") for t in (bounds.lo, bounds.hi))
            stored = table.read().filter(F.col(DATE_COL).isin(bounds.dates) & F.col("snapshot_ts").between(lo, hi))
            r, cond = _null_safe_key_join(batch, stored.select(*keys), keys)
            new = batch.join(r, cond, "left_anti")
        written = Observation()
        table.append(new.observe(written, F.count(F.lit(1)).alias("n")), bounds.dates)
        return written.get["n"]
    finally:
        batch.unpersist()


def purge_history(spark: SparkSession, path: str, as_of: str, days: int = 30) -> DataFrame:
    """Drop the history's rows at or before ``as_of - days`` and return the rest.

    Whole expired dates are dropped without being read; only the boundary
    date is written anew, and files of later dates stay as they are.
    """
    table = DayTable(spark, path)
    table.drop_before(dt.datetime.fromisoformat(as_of) - dt.timedelta(days=days))
    return table.read()


def export_report(df: DataFrame, path: str) -> None:
    """CSV export with every field quoted and inner quotes doubled."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quoteAll", True)
        .option("quote", '"')
        .option("escape", '"')
        .csv(path)
    )
