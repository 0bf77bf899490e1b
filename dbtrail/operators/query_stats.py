"""Cached query statistics: per-statement figures, top queries and deltas.

A statement is (sql_handle, plan_handle, start_offset, end_offset) on one
server.  Its text is cut from the batch text of ``sql_text`` by UTF-16 byte
offsets.  Top-n queries use ``row_number() <= n`` per server, which Spark
plans with a window group limit so each partition keeps only its local top
rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbtrail.functions.numeric import ratio_half_up
from dbtrail.functions.text import add_recorded_statement, bmp_flag, idiv, name_like
from dbtrail.operators.activity import snapshot_sequence
from dbtrail.operators.common import S
from dbtrail.operators.waits import latest_snapshot

STATEMENT_KEY = ["sql_handle", "plan_handle", "start_offset", "end_offset"]


def _texts(sql_text: DataFrame) -> DataFrame:
    return sql_text.dropDuplicates(["server", "sql_handle"]).select(
        "server", "sql_handle", "text", "encrypted", F.col("database_id").alias("text_database_id"),
        bmp_flag(F.col("text")).alias("_bmp"),
    )


def cached_query_stats(query_stats: DataFrame, sql_text: DataFrame, pattern: str | None = None) -> DataFrame:
    """Per cached unencrypted statement at each server's latest snapshot:
    recompiles, wait, CPU, I/O and duration figures."""
    latest = latest_snapshot(query_stats)
    texts = _texts(sql_text).filter((F.col("encrypted") == F.lit(False)) & F.col("text").isNotNull())
    j = latest.join(texts, ["server", "sql_handle"])
    j = add_recorded_statement(j, "text", "start_offset", "end_offset", "statement", bmp="_bmp")
    if pattern is not None:
        j = j.filter(name_like(F.lower(F.col("statement")), f"%{pattern.lower()}%"))
    ex = F.col("execution_count")
    return j.select(
        "server",
        *STATEMENT_KEY,
        "statement",
        F.col("plan_generation_num").alias("recompiles"),
        (F.col("total_elapsed_time") - F.col("total_worker_time")).alias("total_wait_us"),
        "execution_count",
        idiv(F.col("total_worker_time"), 1000).alias("total_cpu_ms"),
        ratio_half_up(F.col("total_worker_time"), ex * 1000, 4, 19).alias("avg_cpu_ms"),
        ratio_half_up(F.col("total_logical_reads").cast("decimal(20,0)") + F.col("total_logical_writes"), ex, 4, 19).alias("avg_io"),
        ratio_half_up(F.col("total_elapsed_time"), ex * 1000, 4, 19).alias("avg_duration_ms"),
        idiv(F.col("last_elapsed_time"), 1000).alias("last_duration_ms"),
        "last_execution_time",
        "creation_time",
    )


def top_queries(
    query_stats: DataFrame, sql_text: DataFrame, database_catalog: DataFrame, n: int = 10
) -> DataFrame:
    """Union of the top ``n`` statements by CPU and by logical reads per
    server at its latest snapshot, with both ranks (NULL beyond ``n``)."""
    latest = latest_snapshot(query_stats)
    ties = [F.col("sql_handle").asc(), F.col("plan_handle").asc(), F.col("start_offset").asc()]
    by_cpu = Window.partitionBy("server").orderBy(F.col("total_worker_time").desc(), *ties)
    by_reads = Window.partitionBy("server").orderBy(F.col("total_logical_reads").desc(), *ties)
    key = ["server", *STATEMENT_KEY]
    cpu = latest.withColumn("cpu_rank", F.row_number().over(by_cpu)).filter(F.col("cpu_rank") <= n)
    reads = latest.withColumn("reads_rank", F.row_number().over(by_reads)).filter(F.col("reads_rank") <= n)
    metrics = ["execution_count", "total_logical_reads", "total_worker_time", "total_elapsed_time"]
    top = cpu.select(*key, *metrics, "cpu_rank").join(
        reads.select(*key, *[F.col(m).alias(f"_r_{m}") for m in metrics], "reads_rank"), key, "full"
    )
    for m in metrics:
        top = top.withColumn(m, F.coalesce(F.col(m), F.col(f"_r_{m}"))).drop(f"_r_{m}")
    dbs = database_catalog.select(
        "server", F.col("database_id").alias("text_database_id"), F.col("name").alias("database_name")
    ).dropDuplicates(["server", "text_database_id"])
    j = top.join(_texts(sql_text), ["server", "sql_handle"], "left").join(dbs, ["server", "text_database_id"], "left")
    j = add_recorded_statement(j, "text", "start_offset", "end_offset", "statement", bmp="_bmp")
    ex = F.col("execution_count")
    duration_s = idiv(F.col("total_elapsed_time"), 1_000_000)

    def per_exec(c):
        return F.when(ex != 0, idiv(c, ex))

    return j.select(
        *key,
        "database_name",
        "statement",
        F.col("cpu_rank").cast("int").alias("cpu_rank"),
        F.col("reads_rank").cast("int").alias("reads_rank"),
        ex.alias("executions"),
        F.col("total_logical_reads").alias("total_reads"),
        F.col("total_worker_time").alias("total_cpu"),
        duration_s.cast("bigint").alias("duration_s"),
        per_exec(F.col("total_logical_reads")).cast("bigint").alias("avg_reads"),
        per_exec(F.col("total_worker_time")).cast("bigint").alias("avg_cpu"),
        per_exec(duration_s).cast("bigint").alias("avg_duration_s"),
    )


def query_stats_delta(query_stats: DataFrame) -> DataFrame:
    """Work done by each cached statement between consecutive snapshots of
    its server.  A recompiled (new creation time) or newly cached statement
    counts from zero; rows with a negative difference are dropped."""
    rows = query_stats.select(
        *S,
        *STATEMENT_KEY,
        "creation_time",
        "execution_count",
        "total_worker_time",
        "total_elapsed_time",
        "total_logical_reads",
    )
    seq = snapshot_sequence(rows).filter(F.col("prev_snapshot_ts").isNotNull())
    prev = rows.select(
        "server",
        F.col("snapshot_ts").alias("prev_snapshot_ts"),
        *STATEMENT_KEY,
        F.col("creation_time").alias("_created"),
        F.col("execution_count").alias("_ex"),
        F.col("total_worker_time").alias("_cpu"),
        F.col("total_elapsed_time").alias("_el"),
        F.col("total_logical_reads").alias("_rd"),
    )
    j = rows.join(seq, S).join(prev, ["server", "prev_snapshot_ts", *STATEMENT_KEY], "left")
    same = F.coalesce(F.col("_created") == F.col("creation_time"), F.lit(False))

    def d(c, p):
        return F.when(same, F.col(c) - F.col(p)).otherwise(F.col(c))

    out = j.select(
        *S,
        *STATEMENT_KEY,
        d("execution_count", "_ex").alias("executions"),
        d("total_worker_time", "_cpu").alias("worker_us"),
        d("total_elapsed_time", "_el").alias("elapsed_us"),
        d("total_logical_reads", "_rd").alias("logical_reads"),
    )
    return out.filter(
        (F.col("executions") >= 0)
        & (F.col("worker_us") >= 0)
        & (F.col("elapsed_us") >= 0)
        & (F.col("logical_reads") >= 0)
    )
