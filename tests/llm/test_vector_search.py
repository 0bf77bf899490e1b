"""Largest inner products against all of them."""

import math

import numpy as np
from pyspark.sql import functions as F

from dbtrail.llm import vector_search
from dbtrail.llm.vector_search import inner_products, largest_products


def plain_search(rows, queries, k):
    whole = lambda v: None if v is None or any(x is None or not math.isfinite(x) for x in v) else [math.floor(256 * x) for x in v]
    rows = [(i, whole(v)) for i, v in rows]
    out = []
    for q, v in queries:
        if q is None or (v := whole(v)) is None:
            continue
        scores = [(-sum(a * b for a, b in zip(v, w, strict=True)), i) for i, w in rows if i is not None and i != q and w is not None and len(w) == len(v)]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_search_matches_all_products(spark, monkeypatch):
    rng = np.random.default_rng(4)
    # made up for the test: groups of like vectors, many copies, and broken ones
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + rng.normal(size=8) * 0.2).tolist()) for i in range(900)]
    rows += [(1000 + i, rows[0][1]) for i in range(300)] + [(2000, [0.0] * 8), (2001, None), (2002, [1.0, None] * 4), (2003, [math.nan] * 8)]
    rows += [(2004, [math.inf] * 8), (2005, [1.0, 2.0]), (2050, [3.0, -1.0]), (2006, []), (2100, []), (None, [9.0] * 8), (3, rows[3][1])]
    rows += [(2150, [1e12] * 8), (2151, [-1e12] + [3.0] * 7)]
    queries = [r for r in rows if r[0] is None or r[0] % 50 == 0]
    expected = plain_search(rows, queries, 5)
    for name, value in (("REGION", 200), ("BLOCK", 20), ("SHARD", 3), ("TILE", 7)):
        monkeypatch.setattr(vector_search, name, value)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("clash"))
    found = largest_products(table, table.filter("vec_id % 50 = 0 or vec_id is null"))
    assert sorted(map(tuple, found.collect())) == expected
    assert largest_products(table, table.limit(0)).count() == 0
    assert largest_products(table.limit(0), table.filter("vec_id = 0")).count() == 0


def test_products_beyond_doubles_are_exact():
    a = np.array([[2.0**40, 1, 3], [1, 2, 3]])
    b = np.array([[2.0**21 + 1, 1, 1], [5, -1, 0], [2.0**60, 0, 0]])
    exact = [[min(sum(int(x) * int(y) for x, y in zip(r, s, strict=True)), 2**63 - 1) for s in b] for r in a]
    assert inner_products(a, b).tolist() == exact
