"""Keeping the best few of many scored rows, in a task and over a whole table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST, LAST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
GROUPS = 1024  # parts in which the rows of one key are ranked first


def best_places(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``k`` best rows of each group, and their ranks from 0."""
    order = np.lexsort((ids, ~score, group))
    heads = np.concatenate(([True], np.diff(group[order]) != 0))[: len(order)]
    rank = np.arange(len(order)) - np.maximum.accumulate(np.where(heads, np.arange(len(order)), 0))
    return order[rank < k], rank[rank < k]


class Best:
    """The ``k`` highest scores of each of ``n`` queries; equal ones by smaller id."""

    def __init__(self, n: int, k: int, floor: np.ndarray | int = LEAST):
        self.k = k
        self.scores, self.ids = np.full((n, k), LEAST), np.full((n, k), LAST)
        self.floor = np.full(n, floor) if np.isscalar(floor) else floor.copy()  # what a row needs to come in

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Scores of all rows ``ids`` for the queries at the given places, one line per query."""
        fits = scores >= np.maximum(self.floor[queries], LEAST + 1)[:, None]
        if fits.sum() > 4 * self.k * len(queries) and scores.shape[1] > self.k:
            fits &= scores >= np.partition(scores, -self.k, axis=1)[:, -self.k, None]
        line, row = fits.nonzero()
        if not len(line):
            return
        met, line = np.unique(line, return_inverse=True)
        who = queries[met]
        group = np.concatenate((np.repeat(np.arange(len(met)), self.k), line))
        score = np.concatenate((self.scores[who].ravel(), scores[met[line], row]))
        held = np.concatenate((self.ids[who].ravel(), ids[row]))
        kept, rank = best_places(group, score, held, self.k)
        self.scores[who[group[kept]], rank] = score[kept]
        self.ids[who[group[kept]], rank] = held[kept]
        self.floor[who] = np.maximum(self.floor[who], self.scores[who, -1])

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query places, ids and scores of all that came in."""
        query, rank = (self.scores > LEAST).nonzero()
        return query, self.ids[query, rank], self.scores[query, rank]


def best_rows(found: DataFrame, query: str, row: str, k: int) -> DataFrame:
    """The ``k`` rows of each ``query`` with the highest ``score``, numbered by ``rank`` from 1.

    The rows of a query are ranked in parts first, so none of them has to fit
    into a task.
    """
    order = [F.desc("score"), F.asc(row)]
    part = F.pmod(F.xxhash64(row), F.lit(GROUPS))
    few = found.withColumn("_r", F.row_number().over(Window.partitionBy(query, part).orderBy(*order))).filter(F.col("_r") <= k)
    return few.drop("_r").withColumn("rank", F.row_number().over(Window.partitionBy(query).orderBy(*order))).filter(F.col("rank") <= k)
