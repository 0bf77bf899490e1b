"""Embedding links and connected components against plain versions."""

import numpy as np

from dbtrail.llm import embedding_dedup
from dbtrail.llm.components import connected_components


def _low(n, links):
    low = list(range(n))
    for _ in range(n):
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(50, i) for i in range(51, 90)] + [(95, 95), (97, 96), (96, 97)]
    rows = [*links, (None, 3), (4, None)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(rows, "a long, b long")).collect()}
    low = _low(98, links)
    assert found == {i: low[i] for i in {x for a, b in links if a != b for x in (a, b)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "LEAF", 100)
    monkeypatch.setattr(embedding_dedup, "TILE", 60)
    r = np.random.default_rng(3)
    base = r.normal(size=(400, 32))
    group = base[7] + r.normal(size=(150, 32)) * 0.2  # one crowd of near copies, more than a tile holds
    pairs = base[20:60] + r.normal(size=(40, 32)) * 0.25
    m = np.concatenate((base, group, pairs, base[:3])).astype(np.float32)
    bad = [None, [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] * 32, [1.0, 2.0], []]
    rows = [(i, v.tolist()) for i, v in enumerate(m)] + [(1000 + i, v) for i, v in enumerate(bad)]
    found = {x.vec_id: (x.n_links, x.component_id) for x in embedding_dedup.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = m.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    low = _spread(near)
    assert all(found[1000 + i] == (0, 1000 + i) for i in range(len(bad)))
    exact = [found[i] == (int(near[i].sum()), low[i]) for i in range(len(m))]
    assert np.mean(exact) >= 0.98  # a forest may part a pair; it must never invent one
    assert all(found[i][0] <= near[i].sum() for i in range(len(m)))


def _spread(near):
    low = np.arange(len(near))
    while True:
        new = np.minimum(low, np.where(near, low[None, :], len(near)).min(axis=1))
        if (new == low).all():
            return low.tolist()
        low = new


def test_each_length_of_vectors_is_compared(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "SAMPLE", 50)
    r = np.random.default_rng(4)
    rows = [(i, r.normal(size=16).tolist()) for i in range(200)]
    rows += [(300 + i, r.normal(size=8).tolist()) for i in range(100)] + [(500, [1.0, 2.0]), (501, [1.0, 2.1]), (502, [2.0, -1.0]), (503, [1.0, 2.0])]
    rows += [(600, rows[5][1]), (601, rows[210][1])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, vector int")
    found = {x.vec_id: (x.n_links, x.component_id) for x in embedding_dedup.link_vectors(table).collect()}
    assert [found[i] for i in (500, 501, 502, 503)] == [(2, 500), (2, 500), (0, 502), (2, 500)]
    assert found[600][1] == 5 and found[601][1] == 310 and len(found) == len(rows)


def test_no_vectors(spark):
    assert embedding_dedup.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
