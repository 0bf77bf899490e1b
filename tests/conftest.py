import decimal
import math
import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

REPO = Path(__file__).resolve().parents[1]
if str(REPO) not in sys.path:
    sys.path.insert(0, str(REPO))

DATA_DIR = os.environ["TEST_DATA_DIR"]

TABLES = [
    "processes", "blocking_history", "connection_history", "wait_stats", "query_stats", "sql_text",
    "database_catalog", "backups", "media", "jobs", "job_history", "event_log",
    "scheduler_monitor", "tasks", "locks", "objects",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = tmp_path_factory.mktemp("checkpoint")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(ckpt))
        .getOrCreate()
    )
    session.sparkContext.setCheckpointDir(str(ckpt))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def data_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def _cell(v):
    if v is None:
        return "NULL"
    if isinstance(v, float):
        if math.isnan(v):
            return "NULL"
        return str(int(v)) if v.is_integer() else repr(round(v, 9))
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v)
    return str(v)


def normalise(rows):
    return sorted(tuple(_cell(v) for v in r) for r in rows)


def duckdb_rows(sql: str, folder: str, columns: list[str]):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    idx = [rel.columns.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def assert_same_rows(df, sql: str, folder: str):
    got = normalise(tuple(r) for r in df.collect())
    exp = normalise(duckdb_rows(sql, folder, df.columns))
    if got != exp:
        only_got = sorted(set(got) - set(exp))[:3]
        only_exp = sorted(set(exp) - set(got))[:3]
        raise AssertionError(f"{len(got)} rows vs {len(exp)} expected; only ours {only_got}; only expected {only_exp}")
