"""Removing boilerplate lines, with an index that can be taken back.

The index is a table of reference counts, one row per distinct line with the
number of documents that hold it.  Documents can be added to it and deleted
from it at any time, and the lines to drop follow from the counts alone.
Beside the counts stand cuckoo filters, one per shard of line keys, that hold
the lines which are common enough to drop; as documents come and go, keys are
inserted and deleted in place.  Texts are checked against the filters first, so
only the few lines that may be common are shuffled to the exact counts, which
have the last word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbtrail.llm.common import id_and_text, map_arrow, partitions, stored

SLOTS = 4  # fingerprints per bucket
KICKS = 500
FILTER_BYTES = 32 << 20  # of filters sent to the executors; lines of other shards go to the counts unfiltered


def line_key(line: str) -> bytes:
    """128-bit key of a line without white space around it, ASCII case folded;
    empty for a blank line."""
    bare = line.encode("utf-8", "surrogatepass").strip().lower()
    return xxhash.xxh3_128_digest(bare) if bare else b""


class CuckooFilter:
    """Set of 16-byte keys with deletion; now and then it holds a key it was never given.

    A key leaves a 16-bit mark in one of two buckets; either bucket follows
    from the other and the mark.
    """

    def __init__(self, table: np.ndarray):
        self.table = table  # (buckets, SLOTS) marks, 0 for a free slot; buckets is a power of two

    @classmethod
    def of(cls, keys: list[bytes]) -> CuckooFilter:
        buckets = 1 << max(1, int(np.ceil(np.log2(len(keys) / SLOTS / 0.85 + 1))))
        while True:
            made = cls(np.zeros((buckets, SLOTS), np.uint16))
            if all(made.insert(k) for k in keys):
                return made
            buckets *= 2

    def _marks(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2)
        marks = (words[:, 1] % np.uint64(0xFFFF) + np.uint64(1)).astype(np.uint16)
        first = (words[:, 0] & np.uint64(len(self.table) - 1)).astype(np.int64)
        return marks, first, self._other(first, marks)

    def _other(self, bucket, mark):
        return (bucket ^ (np.int64(mark) if np.isscalar(mark) else mark.astype(np.int64)) * 0x5BD1E995) & (len(self.table) - 1)

    def contains(self, keys: list[bytes]) -> np.ndarray:
        marks, first, second = self._marks(keys)
        return (self.table[first] == marks[:, None]).any(axis=1) | (self.table[second] == marks[:, None]).any(axis=1)

    def insert(self, key: bytes) -> bool:
        """False when no place was found; the filter must then be made anew."""
        marks, first, second = self._marks([key])
        mark, bucket = marks[0], first[0]
        for b in (first[0], second[0]):
            if (free := np.flatnonzero(self.table[b] == 0)).size:
                self.table[b, free[0]] = mark
                return True
        for turn in range(KICKS):
            slot = (int(mark) + turn) % SLOTS
            mark, self.table[bucket, slot] = self.table[bucket, slot], mark
            bucket = self._other(bucket, mark)
            if (free := np.flatnonzero(self.table[bucket] == 0)).size:
                self.table[bucket, free[0]] = mark
                return True
        return False

    def delete(self, key: bytes) -> None:
        """Take out a key that was inserted before."""
        marks, first, second = self._marks([key])
        for b in (first[0], second[0]):
            if (held := np.flatnonzero(self.table[b] == marks[0])).size:
                self.table[b, held[0]] = 0
                return


def count_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(key, docs): in how many rows each line stands.  Blank lines don't count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for text in batch.column("text"):
                seen.update({line_key(x) for x in (text.as_py() or "").split("\n")})
            seen.pop(b"", None)
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["key", "docs"])

    found = map_arrow(docs.select(F.col(text_col).cast("string").alias("text")), run, "key binary, docs long")
    return found.groupBy("key").agg(F.sum("docs").alias("docs"))


def add_lines(counts: DataFrame, docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The counts after ``docs`` came in."""
    return counts.unionByName(count_lines(docs, text_col)).groupBy("key").agg(F.sum("docs").alias("docs"))


def remove_lines(counts: DataFrame, docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The counts after ``docs``, which were counted before, were deleted."""
    gone = count_lines(docs, text_col).select("key", (-F.col("docs")).alias("docs"))
    return counts.unionByName(gone).groupBy("key").agg(F.sum("docs").alias("docs")).filter("docs > 0")


def _shard(shards: int):
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard")


def make_filters(counts: DataFrame, min_docs: int, shards: int | None = None) -> DataFrame:
    """(shard, shards, filter): a cuckoo filter of the common lines of each shard."""
    return _filters(counts, min_docs, shards or partitions(counts.sparkSession))


def _filters(counts: DataFrame, min_docs: int, shards: int, only: DataFrame | None = None) -> DataFrame:
    def make(group: pa.Table) -> pa.Table:
        made = CuckooFilter.of(group["key"].to_pylist())
        return pa.table({"shard": group["shard"][:1], "shards": pa.array([shards], pa.int32()), "filter": [made.table.tobytes()]})

    common = counts.filter(F.col("docs") >= min_docs).select("key", _shard(shards))
    common = common if only is None else common.join(only, "shard", "left_semi")
    return common.groupBy("shard").applyInArrow(make, "shard int, shards int, filter binary")


def update_filters(filters: DataFrame, before: DataFrame, after: DataFrame, min_docs: int) -> DataFrame:
    """Filters after the counts changed: lines that became common are inserted,
    lines that no longer are get deleted."""
    shards = filters.agg(F.max("shards")).first()[0] or partitions(filters.sparkSession)
    old, new = F.coalesce("old", F.lit(0)) >= min_docs, F.coalesce("new", F.lit(0)) >= min_docs
    changed = (
        before.withColumnRenamed("docs", "old").join(after.withColumnRenamed("docs", "new"), "key", "full")
        .filter(old != new).select("key", new.alias("common"), _shard(shards))
    )

    def change(held: pa.Table, changes: pa.Table) -> pa.Table:
        table = np.frombuffer(held["filter"][0].as_py(), np.uint16) if len(held) else np.zeros(SLOTS * 2, np.uint16)
        made = CuckooFilter(table.reshape(-1, SLOTS).copy())
        shard = (held if len(held) else changes)["shard"][:1]
        for key, common in sorted(zip(changes["key"].to_pylist(), changes["common"].to_pylist(), strict=True), key=lambda x: x[1]):
            if not common:
                made.delete(key)
            elif not made.insert(key):  # full: to be made anew
                return pa.table({"shard": shard, "shards": pa.array([shards], pa.int32()), "filter": pa.array([None], pa.binary())})
        return pa.table({"shard": shard, "shards": pa.array([shards], pa.int32()), "filter": [made.table.tobytes()]})

    found = filters.groupBy("shard").cogroup(changed.groupBy("shard")).applyInArrow(change, "shard int, shards int, filter binary")
    found = stored(found, "changed-filters")
    full = found.filter("filter IS NULL").select("shard")
    # full filters are made from the exact counts of their shards
    return found.filter("filter IS NOT NULL").unionByName(_filters(after, min_docs, shards, full))


def _loaded(filters: DataFrame) -> tuple[int, dict[int, bytes | None]]:
    """Filters for the executors, FILTER_BYTES at most; a shard left out maps to None."""
    sizes = filters.select("shard", "shards", F.length("filter").alias("size")).orderBy("size", "shard").collect()
    fits = [r.shard for r, total in zip(sizes, accumulate(r["size"] for r in sizes), strict=True) if total <= FILTER_BYTES]
    loaded = {r.shard: bytes(r["filter"]) for r in filters.filter(F.col("shard").isin(fits)).select("shard", "filter").collect()}
    return (sizes[0].shards if sizes else 1), {r.shard: loaded.get(r.shard) for r in sizes}


def drop_common_lines(
    docs: DataFrame, counts: DataFrame, filters: DataFrame, min_docs: int, id_col: str = "doc_id", text_col: str = "text", keep_first: bool = False
) -> DataFrame:
    """Each input row as struct ``row`` with ``kept``, ``n_lines`` and ``n_dropped``.

    ``kept`` is the text without the lines that at least ``min_docs`` counted
    documents hold.  A NULL or empty text is one blank line and stays empty.
    Blank lines are never dropped; rows that repeat get equal results.  With
    ``keep_first``, such a line stays in the document with the smallest id
    that holds it, so nothing is lost altogether.
    """
    spark = docs.sparkSession
    shards, loaded = _loaded(filters)
    shared = spark.sparkContext.broadcast(loaded)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {s: f and CuckooFilter(np.frombuffer(f, np.uint16).reshape(-1, SLOTS)) for s, f in shared.value.items()}
        for batch in batches:
            rows = [
                (i, digest, n, key)
                for i, digest, text in zip(batch.column("doc_id").to_pylist(), batch.column("digest").to_pylist(), batch.column("text"), strict=True)
                for n, key in enumerate(map(line_key, (text.as_py() or "").split("\n")))
                if key
            ]
            if not rows:
                continue
            shard = np.array([_signed_hash(r[3]) for r in rows], np.int64) % shards
            maybe = np.zeros(len(rows), bool)
            for s in np.unique(shard).tolist():
                at = np.flatnonzero(shard == s)
                if s in held:
                    maybe[at] = held[s].contains([rows[i][3] for i in at]) if held[s] else True
            ids, digests, lines, keys = zip(*[r for r, m in zip(rows, maybe, strict=True) if m], strict=True) if maybe.any() else ([],) * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(digests, pa.int64()), pa.array(lines, pa.int32()), pa.array(keys, pa.binary())],
                ["doc_id", "digest", "line", "key"],
            )

    texts = id_and_text(docs, id_col, text_col).withColumn("digest", F.xxhash64("text"))
    candidates = map_arrow(texts, run, "doc_id long, digest long, line int, key binary")
    common = counts.filter(F.col("docs") >= min_docs).select("key")
    if keep_first:
        candidates = stored(candidates, "common-lines")
        first = candidates.groupBy("key").agg(F.min(F.struct("doc_id", "digest")).alias("first"))
        common = common.join(first, "key")
    hits = candidates.join(common, "key")
    if keep_first:
        hits = hits.filter(~F.struct("doc_id", "digest").eqNullSafe(F.col("first")))
    dropped = (
        hits.groupBy(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"))
        .agg(F.collect_set("line").alias("dropped"))
    )
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(id_col).cast("long").alias("_i"), F.xxhash64(F.col(text_col).cast("string")).alias("_d"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"),
    )
    lines = F.split("_text", "\n")
    kept = F.filter(lines, lambda x, i: ~F.array_contains("dropped", i))
    n_dropped = F.coalesce(F.size("dropped"), F.lit(0))
    # the list of dropped lines has no bound, so texts meet it by a shuffle at every size
    dropped = stored(dropped, "dropped-lines").hint("merge")
    return rows.join(dropped, F.col("_i").eqNullSafe(F.col("_id")) & (F.col("_d") == F.col("_digest")), "left").select(
        "row",
        F.when(F.col("dropped").isNull(), F.col("_text")).otherwise(F.array_join(kept, "\n")).alias("kept"),
        F.size(lines).cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(n_dropped).cast("long").alias("n_dropped"),
    )


def _signed_hash(key: bytes) -> int:
    """Spark's ``xxhash64`` of a binary column."""
    h = xxhash.xxh64_intdigest(key, 42)
    return h - (1 << 64) if h >> 63 else h


def deduplicate_lines(
    docs: DataFrame, min_docs: int = 10, id_col: str = "doc_id", text_col: str = "text", keep_first: bool = False
) -> DataFrame:
    """Index ``docs`` and drop the lines that ``min_docs`` or more of them share;
    columns as in ``drop_common_lines``."""
    counts = stored(count_lines(docs, text_col), "line-counts")
    filters = stored(make_filters(counts, min_docs), "line-filters")
    return drop_common_lines(docs, counts, filters, min_docs, id_col, text_col, keep_first)
