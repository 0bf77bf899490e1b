"""Exact search for the vectors with the largest inner products.

Vectors are laid out so that like ones stand together: they are sorted by the
cells of a few centres, and then of centres of what is left.  The sorted table
is cut into regions, and those into blocks that hold, beside their vectors,
the smallest and largest value of each component.  These give an upper bound
of a query's inner product with any vector of a block.

A query first visits the region with the highest bound, which tells what its
k-th best score is at least.  Only regions whose bound reaches that are
visited then.  Within a region, blocks are scored from the highest bound down
until the bounds fall below the k-th best score so far.  The centres come from
a bounded sample, but they only decide the order; results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbtrail.llm.common import map_arrow, stored
from dbtrail.llm.ranking import LEAST, Best, best_rows

SAMPLE = 10_000  # vectors that the centres are fitted on
CENTRES, LEVELS = 64, 3
REGION = 8_192  # vectors of a region, until there are REGIONS of them
REGIONS = 4_096
BLOCK = 512
SHARD = 64  # blocks of a region that one task reads
TILE = 4_096  # queries that meet a shard at once
SAFE = 1 << 53  # up to here doubles hold all whole numbers


def fit_centres(sample: np.ndarray, seed: int = 7) -> list[np.ndarray]:
    """Centres of the sample, then of the differences to the nearest centre, and so on."""
    random, levels = np.random.default_rng(seed), []
    for _ in range(LEVELS if len(sample) else 0):
        centres = sample[random.choice(len(sample), min(CENTRES, len(sample)), replace=False)]
        for _ in range(5):
            cell = _nearest(sample, centres)
            sums = np.zeros_like(centres)
            np.add.at(sums, cell, sample)
            counts = np.bincount(cell, minlength=len(centres))[:, None]
            centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
        levels.append(centres)
        sample = sample - centres[_nearest(sample, centres)]
    return levels


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)


def _cells(vectors: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    cell = np.zeros(len(vectors), np.int64)
    for centres in levels:
        near = _nearest(vectors, centres)
        cell, vectors = cell * CENTRES + near, vectors - centres[near]
    return cell


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of whole-number vectors, exact and cut to 64 bits."""
    out = np.empty((len(a), len(b)), np.int64)
    large = [np.abs(x).max(axis=1, initial=0) ** 2 * max(1, x.shape[1]) >= SAFE for x in (a, b)]
    small = [np.flatnonzero(~x) for x in large]
    out[np.ix_(*small)] = a[small[0]] @ b[small[1]].T
    for i, j in ((np.flatnonzero(large[0]), np.arange(len(b))), (small[0], np.flatnonzero(large[1]))):
        if len(i) and len(j):  # Python's integers have no limit
            x, y = (np.array([[int(v) for v in row] for row in m], object).reshape(len(m), -1) for m in (a[i], b[j]))
            out[np.ix_(i, j)] = np.clip(x.dot(y.T), LEAST + 1, np.iinfo(np.int64).max).astype(np.int64)
    return out


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """At least the inner product of each query with anything between ``low`` and ``high``."""
    most = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    return most + np.abs(most) * 1e-9


def _lay_out(rows: DataFrame, size: int) -> DataFrame:
    """(region, shard, ids, vectors, low, high): one row per block of like vectors."""
    n = rows.count()
    picked = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()
    shared = rows.sparkSession.sparkContext.broadcast(fit_centres(_matrix(picked["vector"].combine_chunks(), size) if size else np.empty((0, 0))))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cell = _cells(_matrix(batch.column("vector"), size), shared.value) if size else np.zeros(len(batch), np.int64)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], ["vec_id", "vector", "cell"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = 0
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                vectors = _matrix(part.column("vector"), size) if size else np.empty((len(part), 0))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("region").slice(0, 1), pa.array([made // SHARD], pa.int32()),
                        *(pa.array([x], t) for x, t in (
                            (part.column("vec_id").to_numpy(), pa.list_(pa.int64())), (vectors.ravel(), pa.list_(pa.float64())),
                            (vectors.min(axis=0), pa.list_(pa.float64())), (vectors.max(axis=0), pa.list_(pa.float64())),
                        )),
                    ],
                    ["region", "shard", "ids", "vectors", "low", "high"],
                )
                made += 1

    regions = min(REGIONS, 1 + n // REGION)
    placed = stored(map_arrow(rows, place, "vec_id long, vector array<double>, cell long"), "cells")
    # equal vectors share a cell, so their ids part them
    ordered = placed.repartitionByRange(regions, "cell", F.xxhash64("vec_id")).sortWithinPartitions("cell")
    blocks = map_arrow(
        ordered.select("vec_id", "vector", F.spark_partition_id().alias("region")), pack,
        "region int, shard int, ids array<long>, vectors array<double>, low array<double>, high array<double>",
    )
    return stored(blocks, "vector-blocks")


def _envelopes(blocks: DataFrame, size: int) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
    """Of each region: its number, how many shards it has, and the limits of its components.  There are REGIONS at most."""

    def cover(group: pa.Table) -> pa.Table:
        low, high = (_matrix(group[c].combine_chunks(), size) if size else np.empty((1, 0)) for c in ("low", "high"))
        shards = max(group["shard"].to_pylist()) + 1
        return pa.table({
            "region": group["region"][:1], "shards": pa.array([shards], pa.int32()),
            "low": pa.array([low.min(axis=0)], pa.list_(pa.float64())), "high": pa.array([high.max(axis=0)], pa.list_(pa.float64())),
        })

    limits = blocks.select("region", "shard", "low", "high").groupBy("region")
    rows = limits.applyInArrow(cover, "region int, shards int, low array<double>, high array<double>").collect()
    return [(r.region, r.shards, np.array(r.low, float), np.array(r.high, float)) for r in rows]


def _score(visits: DataFrame, blocks: DataFrame, size: int, k: int) -> DataFrame:
    """(query_id, vec_id, score): the best of each region that a query visits."""
    visits = stored(visits, "visits")
    # one row per region, of which there are REGIONS at most
    tiles = F.broadcast(visits.groupBy("region", "shards").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles")))
    asked = (
        visits.join(tiles.drop("shards"), "region").withColumn("tile", F.pmod(F.xxhash64("query_id"), F.col("tiles")).cast("int"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
        .select("region", "shard", "tile", "query_id", "vector", "floor")
    )
    held = blocks.join(tiles.drop("shards"), "region").withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).drop("tiles")

    def meet(queries: pa.Table, parts: pa.Table) -> pa.Table:
        ids = queries["query_id"].to_numpy()
        best = Best(len(ids), k, queries["floor"].to_numpy())
        if len(ids) and len(parts):
            vectors, low, high = (
                _matrix(t[c].combine_chunks(), size) if size else np.empty((len(t), 0)) for t, c in ((queries, "vector"), (parts, "low"), (parts, "high"))
            )
            bounds = _bounds(vectors, low, high)
            order = np.argsort(-bounds, axis=1)
            for turn in range(len(parts)):
                block = order[:, turn]
                live = bounds[np.arange(len(ids)), block] >= best.floor
                if not live.any():
                    break
                for b in np.unique(block[live]).tolist():
                    who, other = np.flatnonzero(live & (block == b)), np.array(parts["ids"][b].as_py(), np.int64)
                    those = np.array(parts["vectors"][b].as_py(), float).reshape(len(other), size)
                    scores = inner_products(vectors[who], those)
                    scores[ids[who][:, None] == other] = LEAST
                    best.offer(who, scores, other)
        query, found, score = best.rows()
        return pa.table({"query_id": ids[query], "vec_id": found, "score": score})

    keys = ["region", "shard", "tile"]
    return asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(meet, "query_id long, vec_id long, score long")


def _search(rows: DataFrame, queries: DataFrame, size: int, k: int) -> DataFrame:
    blocks = _lay_out(rows, size)
    shared = rows.sparkSession.sparkContext.broadcast(_envelopes(blocks, size))

    def visits(first: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            region, shards, low, high = (np.array(x) for x in zip(*shared.value, strict=True)) if shared.value else ((),) * 4
            for batch in batches if len(region) else ():
                vectors = _matrix(batch.column("vector"), size) if size else np.empty((len(batch), 0))
                bounds = _bounds(vectors, low, high)
                top = bounds.argmax(axis=1)[:, None] == np.arange(len(region))
                floor = batch.column("floor").to_numpy()
                query, at = (top if first else ~top & (bounds >= floor[:, None])).nonzero()
                for i in range(0, len(query), TILE):
                    q, r = query[i : i + TILE], at[i : i + TILE]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(region[r].astype(np.int32)), pa.array(shards[r].astype(np.int32)), *(batch.column(c).take(pa.array(q)) for c in ("query_id", "vector", "floor"))],
                        ["region", "shards", "query_id", "vector", "floor"],
                    )

        return run

    schema = "region int, shards int, query_id long, vector array<double>, floor long"
    near = stored(best_rows(_score(map_arrow(queries.withColumn("floor", F.lit(LEAST)), visits(True), schema), blocks, size, k), "query_id", "vec_id", k), "nearest")
    floors = near.filter(F.col("rank") == k).select("query_id", F.col("score").alias("floor"))
    known = queries.join(floors, "query_id", "left").withColumn("floor", F.coalesce("floor", F.lit(LEAST))).select("query_id", "vector", "floor")
    others = _score(map_arrow(known, visits(False), schema), blocks, size, k)
    return best_rows(near.drop("rank").unionByName(others), "query_id", "vec_id", k)


def largest_products(
    table: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors of ``table`` with the largest inner product with each query.

    Components are multiplied by ``scale`` and rounded down first, so scores
    are whole numbers; they are cut to 64 bits.  Equal scores go by smaller
    id.  Both tables have the same two columns, and rows with the query's id
    are left out of its result.  Vectors that are NULL or hold NULL or
    non-finite components take no part, nor do NULL ids, and only vectors of
    one length are compared.  Rows that repeat an id in ``table`` are vectors
    of their own; of those in ``queries`` the smallest vector is asked for.
    """

    def sound(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
        rows = rows.filter(F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
        limit = float(1 << 62)  # larger components would not fit into 64 bits
        # floor() of a double is a long, too small for large ones, which have no fraction anyway
        whole = F.transform("vector", lambda x: F.greatest(F.lit(-limit), F.least(F.lit(limit), x * scale)))
        return rows.select("vec_id", F.transform(whole, lambda x: F.floor(x).cast("double")).alias("vector"))

    rows = sound(table)
    asked = stored(sound(queries).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector")), "queries")
    sizes = [r[0] for r in asked.select(F.size("vector")).distinct().collect()]
    found = [_search(rows.filter(F.size("vector") == n), asked.filter(F.size("vector") == n), n, k) for n in sorted(sizes)]
    if not found:
        return asked.select("query_id", F.lit(0).alias("rank"), F.col("query_id").alias("vec_id"), F.lit(0).cast("long").alias("score")).limit(0)
    return reduce(DataFrame.unionByName, found).select("query_id", "rank", "vec_id", "score")
