"""Readers for the exported telemetry tables.

A table lives at ``<root>/<name>.parquet``: either one Parquet file or a
directory of files, possibly partitioned by ``snapshot_date`` when it was
written by :func:`dbtrail.sources.sinks.append_history`.  Every read declares
the schema, and time-range filters are written as plain column predicates so
Catalyst pushes them into the Parquet scan (row-group min/max skipping, and
partition pruning on date-partitioned history).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dbtrail.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def _as_ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, (dt.datetime, dt.date)):
        value = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
    return F.lit(value).cast("timestamp_ntz")


def trim_spaces(col: Column) -> Column:
    """Strip leading and trailing U+0020 only; tabs and other blanks stay."""
    return F.trim(col)


def rtrim_spaces(col: Column) -> Column:
    """Strip trailing U+0020 (fixed-width padding), nothing else."""
    return F.rtrim(col)


def clean_text_columns(df: DataFrame) -> DataFrame:
    """Trim every string column of blank padding and lower-case ``status``."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            c = trim_spaces(c)
            if field.name == "status":
                c = F.lower(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_telemetry(
    spark: SparkSession,
    root: str,
    table: str,
    start=None,
    end=None,
    clean: bool = False,
) -> DataFrame:
    """Typed scan of a snapshot table over ``start <= snapshot_ts < end``.

    The bounds reach the Parquet scan as pushed filters; a table stored
    partitioned by ``snapshot_date`` also has whole dates outside the range
    pruned before any file is opened.

    Either bound may be omitted.  With ``clean`` every string is trimmed of
    blank padding and ``status`` is lower-cased, which is what the session and
    blocking jobs expect of collector output.
    """
    df = read_table(spark, root, table)
    declared = [f.split()[0] for f in SCHEMAS[table].split(", ")]
    dated = "snapshot_date" in df.columns
    if start is not None:
        df = df.filter(F.col("snapshot_ts") >= _as_ts(start))
        if dated:
            df = df.filter(F.col("snapshot_date") >= F.to_date(_as_ts(start)))
    if end is not None:
        df = df.filter(F.col("snapshot_ts") < _as_ts(end))
        if dated:
            df = df.filter(F.col("snapshot_date") <= F.to_date(_as_ts(end)))
    df = df.select(*declared)
    return clean_text_columns(df) if clean else df


def read_event_log(spark: SparkSession, path_glob: str, event_name: str | None = None) -> DataFrame:
    """Events of one name from every exported event file matching a glob.

    The name filter is a pushed-down predicate on ``event_name``, so the XML
    payload of other events is never parsed.  Rollover files are found by
    the glob (e.g. ``/logs/*/event_log*.parquet``).
    """
    df = spark.read.schema(SCHEMAS["event_log"]).parquet(path_glob)
    if event_name is not None:
        df = df.filter(F.col("event_name") == F.lit(event_name))
    return df


BROKEN = "_broken_record"


def read_export(spark: SparkSession, path: str, table: str, kind: str = "json", **options: str) -> tuple[DataFrame, DataFrame]:
    """Rows of a table exported as JSON lines or CSV, and the lines that can't be read.

    A line that is no record of the table, such as one that was cut off or
    holds text in place of a number, costs only itself: it stands in the
    second table (``server`` if it could be read, ``record``) and not in the
    first.  CSV files may start with the column names.  ``options`` are those
    of Spark's reader for the kind.
    """
    if kind not in ("json", "csv"):
        raise ValueError("kind must be json or csv")
    settings = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": BROKEN} | ({"escape": '"'} if kind == "csv" else {}) | options
    read = F.from_json if kind == "json" else F.from_csv
    header = ",".join(f.split()[0] for f in SCHEMAS[table].split(", "))
    # each line is read whole, whichever columns are asked for later
    lines = spark.read.text(path).filter((F.trim("value") != "") & (F.replace("value", F.lit('"'), F.lit("")) != header))
    found = lines.select(read("value", f"{SCHEMAS[table]}, {BROKEN} string", settings).alias("_row")).select("_row.*")
    sound = F.col(BROKEN).isNull()
    return found.filter(sound).drop(BROKEN), found.filter(~sound).select("server", F.col(BROKEN).alias("record"))
