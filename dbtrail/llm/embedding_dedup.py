"""Near-duplicate embeddings found with a forest of random-projection trees.

Each tree splits the vectors at the median of a random direction, again and
again; vectors near a split go to both sides, so close ones are rarely parted,
and several trees make up for those that are.  The trees are fitted on a
bounded sample, but every vector is led down each of them.  Vectors that share
a leaf are compared exactly.  A pair that meets in several leaves is counted in
the first of them only, so links are summed without listing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbtrail.llm.common import map_arrow, stored
from dbtrail.llm.components import connected_components

SAMPLE = 20_000  # vectors that the trees are fitted on
TREES = 6
LEAF = 1_000  # vectors of the whole table that a leaf should hold
OVERLAP = 0.5  # of the typical distance of a linked pair along a direction, on each side of a split
TILE = 2_000  # vectors compared at once; larger leaves are compared tile by tile


class Split(NamedTuple):
    direction: np.ndarray
    at: float
    left: Split | int  # a number is a leaf
    right: Split | int


def fit_forest(
    sample: np.ndarray, leaf: float, threshold: float, leaves: Iterator[int], trees: int = TREES, seed: int = 7
) -> tuple[list, float]:
    """Trees over unit vectors, their leaves numbered from ``leaves``, and the overlap of their splits."""
    random = np.random.default_rng(seed)
    overlap = OVERLAP * np.sqrt(2 * (1 - threshold) / max(1, sample.shape[1]))

    def grow(rows: np.ndarray) -> Split | int:
        if len(rows) > max(leaf, 8):
            direction = random.normal(size=sample.shape[1])
            direction /= np.linalg.norm(direction)
            along = sample[rows] @ direction
            at = float(np.median(along))
            left, right = rows[along <= at + overlap], rows[along >= at - overlap]
            if max(len(left), len(right)) < 0.9 * len(rows):  # else one dense group, which no split parts
                return Split(direction, at, grow(left), grow(right))
        return next(leaves)

    return [grow(np.arange(len(sample))) for _ in range(trees)], overlap


def leaves_of(vectors: np.ndarray, forest: list, overlap: float) -> list[np.ndarray]:
    """The leaves of each vector, ascending."""
    rows, leaves = [], []

    def lead(node: Split | int, here: np.ndarray) -> None:
        if isinstance(node, int):
            rows.append(here)
            leaves.append(np.full(len(here), node, np.int32))
        elif len(here):
            along = vectors[here] @ node.direction
            lead(node.left, here[along <= node.at + overlap])
            lead(node.right, here[along >= node.at - overlap])

    for tree in forest:
        lead(tree, np.arange(len(vectors)))
    row, leaf = np.concatenate(rows), np.concatenate(leaves)
    order = np.lexsort((leaf, row))
    return np.split(leaf[order], np.cumsum(np.bincount(row, minlength=len(vectors)))[:-1])


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Unit vectors in double precision; all must have the same length."""
    m = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def _by_length(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length of vectors, which have it and their matrix."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        yield length, at, _matrix(vectors.take(pa.array(at)))


def _met_before(leaves: list[np.ndarray], a: np.ndarray, b: np.ndarray, leaf: int) -> np.ndarray:
    """For rows ``a`` and ``b`` whether each two share a leaf below ``leaf``."""
    both = np.concatenate((a, b))
    earlier = [leaves[i][leaves[i] < leaf] for i in both]
    values, place = np.unique(np.concatenate(earlier), return_inverse=True)
    member = np.zeros((len(both), len(values)), np.float32)
    member[np.repeat(np.arange(len(both)), [len(x) for x in earlier]), place] = 1
    return member[: len(a)] @ member[len(a) :].T > 0


def _smallest_joined(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest one that links ``a``-``b`` lead to."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def link_vectors(
    table: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(vec_id, n_links, component_id), one row per input row.

    Two vectors link when their cosine is ``threshold`` or more.  ``n_links``
    counts the other vectors linked directly, ``component_id`` is the smallest
    id that links lead to, the vector's own included.  Vectors that are NULL,
    zero, or hold NULL or non-finite components link with nothing, and neither
    do those with a NULL id.  Vectors link with others of their own length
    only; each length has a forest.  Equal vectors are compared once, however
    many there are.
    """
    spark = table.sparkSession
    rows = table.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    sound = rows.filter(F.col("vec_id").isNotNull() & finite)
    classes = stored(sound.groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "vectors")
    n = classes.count()

    picked = classes.select("vector", "first_id").orderBy(F.xxhash64("first_id"), "first_id").limit(SAMPLE).select("vector").toArrow()
    leaf, numbers = LEAF * len(picked) / max(n, 1), count()
    sample = _by_length(picked["vector"].combine_chunks()) if n else ()
    shared = spark.sparkContext.broadcast({length: fit_forest(m, leaf, threshold, numbers) for length, _, m in sample})

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = [None] * len(batch)
                for length, at, m in _by_length(batch.column("vector")):
                    # a length too rare for the sample has one leaf, whose number is negative
                    leaves = leaves_of(m, *shared.value[length]) if length in shared.value else [[-length]] * len(at)
                    for i, x in zip(at, leaves, strict=True):
                        found[i] = x
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int32()))], [*batch.schema.names, "leaves"])

    placed = stored(map_arrow(classes, lead, "vector array<double>, first_id long, copies long, leaves array<int>"), "placed")
    # one row per leaf of the forest, which the sample bounds
    sizes = F.broadcast(
        placed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles"))
    )
    tile = F.pmod(F.xxhash64("first_id"), F.col("tiles")).cast("int")
    tiles = (
        placed.select("*", F.explode("leaves").alias("leaf")).join(sizes, "leaf").withColumn("tile", tile)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("leaf", F.least("tile", "other").alias("one"), F.greatest("tile", "other").alias("two"), "tile", "first_id", "copies", "vector", "leaves")
    )

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("first_id").combine_chunks()
        ids, copies = group["first_id"].to_numpy(), group["copies"].to_numpy()
        vectors = _matrix(group["vector"].combine_chunks())
        side, same = group["tile"].to_numpy(), group["one"][0] == group["two"][0]
        a, b = (np.arange(len(ids)),) * 2 if same else (np.flatnonzero(side == side.min()), np.flatnonzero(side != side.min()))
        near = vectors[a] @ vectors[b].T >= threshold
        if same:
            near &= a[:, None] != b
        links, low = np.zeros(len(ids), np.int64), np.arange(len(ids))
        if near.any():
            x, y = near.nonzero()
            low = _smallest_joined(len(ids), a[x], b[y])
            in_a, in_b = np.unique(x), np.unique(y)
            leaves = [np.array(v, np.int32) for v in group["leaves"].to_pylist()]
            new = near[np.ix_(in_a, in_b)] & ~_met_before(leaves, a[in_a], b[in_b], group["leaf"][0].as_py())
            links[a[in_a]] += new @ copies[b[in_b]]
            if not same:
                links[b[in_b]] += new.T @ copies[a[in_a]]
        told = (links > 0) | (low != np.arange(len(ids)))
        return pa.table({"first_id": ids[told], "links": links[told], "low": ids[low[told]]})

    found = stored(tiles.groupBy("leaf", "one", "two").applyInArrow(compare, "first_id long, links long, low long"), "links")
    links = found.groupBy(F.col("first_id").alias("_id")).agg(F.sum("links").alias("links"))
    joined = connected_components(found, "first_id", "low")
    summed = (
        classes.join(links, classes.first_id == links._id, "left").join(joined, classes.first_id == joined.node, "left")
        .select(
            F.col("vector").alias("_vector"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "first_id").alias("component"),
        )
    )
    return rows.join(summed, (rows.vector == F.col("_vector")) & rows.vec_id.isNotNull(), "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )
