"""Tables stored by day, in which a day is dropped or replaced without touching the others.

The rows of a day lie in one folder, and the session catalog knows which one.
Dropping a day or putting another folder in its place only changes that entry:
no file of any day is read, copied, changed or deleted.  Plain readers go
through the catalog (``spark.table(table.name)``), so they never see a day
twice.

New days lie in ``<path>/<column>=<day>``.  Each later change is also noted
under ``<path>/_changes``, so a session whose catalog doesn't know the table
finds the same state again.  Folders that are no longer in use stay on disk
until someone removes them; :meth:`DayTable.unused_folders` lists them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHANGES = "version long, day date, folder string"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class DayTable:
    """The table at ``path``, by the date column ``day``.

    ``schema`` is needed only where nothing has been stored yet.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | None = None, day: str = "snapshot_date"):
        self.spark, self.path, self.day = spark, path.rstrip("/"), day
        self.name = f"days_{hashlib.md5(self.path.encode()).hexdigest()}"
        if not spark.catalog.tableExists(self.name):
            self._open(schema)

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return _found(spark, path.rstrip("/")) is not None

    def _open(self, schema: StructType | None) -> None:
        stored = _found(self.spark, self.path)
        schema = stored.schema if stored is not None else schema
        columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema if f.name != self.day]
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({', '.join([*columns, f'`{self.day}` date'])}) "
            f"USING parquet PARTITIONED BY (`{self.day}`) LOCATION {_text(self.path)}"
        )
        if stored is not None:
            self.spark.catalog.recoverPartitions(self.name)
        self._apply({r.day: r.folder for r in self._latest().collect()})

    def _changes(self) -> DataFrame:
        try:
            return self.spark.read.schema(CHANGES).json(f"{self.path}/_changes")
        except AnalysisException as e:
            if "PATH_NOT_FOUND" not in str(e):
                raise
            return self.spark.createDataFrame([], CHANGES)

    def _latest(self) -> DataFrame:
        """The folder of each day that was changed; NULL where it was dropped."""
        return self._changes().groupBy("day").agg(F.max_by("folder", "version").alias("folder"))

    def _partition(self, day: dt.date) -> str:
        return f"PARTITION (`{self.day}` = DATE {_text(day.isoformat())})"

    def _apply(self, folders: dict[dt.date, str | None]) -> None:
        known = set(self.days())
        for day, folder in sorted(folders.items()):
            part = self._partition(day)
            if folder is None:
                self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {part}")
            elif day in known:
                self.spark.sql(f"ALTER TABLE {self.name} {part} SET LOCATION {_text(f'{self.path}/{folder}')}")
            else:
                self.spark.sql(f"ALTER TABLE {self.name} ADD {part} LOCATION {_text(f'{self.path}/{folder}')}")
        self.spark.catalog.refreshTable(self.name)

    def _change(self, folders: dict[dt.date, str | None]) -> None:
        """Note where days lie from now on, all of them at once, and tell the catalog."""
        if folders:
            rows = [(time.time_ns(), day, folder) for day, folder in folders.items()]
            self.spark.createDataFrame(rows, CHANGES).coalesce(1).write.mode("append").json(f"{self.path}/_changes")
            self._apply(folders)

    def days(self) -> list[dt.date]:
        """All days that hold rows or did so when they were stored."""
        values = [r.partition.split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()]
        return sorted(dt.date.fromisoformat(v) for v in values if v[:1].isdigit())

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, rows: DataFrame, days: list[dt.date]) -> None:
        """Add rows, all of them of the given ``days``, to those days' folders."""
        dropped = {r.day for r in self._latest().filter("folder IS NULL").collect()}
        # what was dropped must not come back with the new rows
        self._change({d: f"_days/{uuid.uuid4().hex}" for d in days if d in dropped})
        rows.select(*self.read().columns).write.insertInto(self.name)

    def replace(self, rows: DataFrame, days: list[dt.date] | None = None) -> None:
        """Put ``rows`` in the place of what the days they belong to held.

        ``days`` names the days to replace, also those for which no row is
        left; by default they are those of the rows.  A day is either as it
        was or wholly new for every reader.
        """
        folder = f"_days/{uuid.uuid4().hex}"
        if days is not None:
            rows = rows.filter(F.col(self.day).isin(days)) if days else rows.limit(0)
        # few files per day, but a large day is still written by many tasks
        rows.hint("rebalance", self.day).write.partitionBy(self.day).parquet(f"{self.path}/{folder}")
        new = _found(self.spark, f"{self.path}/{folder}")
        made = {r[0] for r in new.select(self.day).distinct().collect()} if new is not None else set()
        self._change({d: f"{folder}/{self.day}={d}" if d in made else None for d in made.union(days or [])})

    def drop_before(self, cutoff: dt.datetime, time_col: str = "snapshot_ts") -> None:
        """Drop all rows at or before ``cutoff``.

        Earlier days go as a whole.  The cutoff's own day is written anew,
        and only if it holds such rows.  Later days are not looked at.
        """
        gone = {d: None for d in self.days() if d < cutoff.date()}
        own = self.read().filter(F.col(self.day) == F.lit(cutoff.date()))
        late = F.col(time_col) > F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
        if not own.filter(~late).isEmpty():
            self.replace(own.filter(late), [cutoff.date()])
        self._change(gone)

    def unused_folders(self) -> list[str]:
        """Folders whose rows were dropped or replaced, for an administrator to remove."""
        used = self._latest().select("day", F.col("folder").alias("now"))
        old = self._changes().join(used, "day").filter("folder IS NOT NULL AND NOT folder <=> now").select("folder")
        first = self._latest().select(F.concat(F.lit(f"{self.day}="), F.col("day").cast("string")))
        return sorted(f"{self.path}/{r[0]}" for r in old.union(first).distinct().collect())


def _found(spark: SparkSession, path: str) -> DataFrame | None:
    """What is stored at ``path``, or None."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise
