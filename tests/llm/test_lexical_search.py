"""Ranked search against a plain loop over all texts and queries."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from dbtrail.llm import lexical_search
from dbtrail.llm.lexical_search import SharedSums, rank_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(UPPER))


def plain_ranking(docs, items, k):
    docs = [(i, terms(t)) for i, t in docs if i is not None]
    docs = [(i, t) for i, t in docs if t]
    total, df = sum(len(t) for _, t in docs), Counter(term for _, t in docs for term in set(t))
    out = []
    for item, text in items:
        scores = []
        for i, words in docs:
            m = 10 + 90 * len(words) * len(docs) // total
            score = 0
            for term in set(terms(text)):
                tf = words.count(term)
                weight = math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df[term] + 1)))
                score += weight * (1000000000 * tf // (1000 * tf + 8 * m))
            scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return sorted(out)


def sample(rng, n, words):
    return " ".join(rng.choice(words) for _ in range(n))


def test_ranking_matches_a_plain_loop(spark, monkeypatch):
    rng = random.Random(3)
    # made up for the test
    words = [f"w{i}" for i in range(40)] + ["Über", "über", "ÜBER", "x-y", "A1", "a1", "the", "the", "THE"]
    docs = [(i, sample(rng, rng.randrange(1, 40), words)) for i in range(150)]
    docs += [(200 + i, "same text of many") for i in range(30)] + [(300, None), (301, ""), (302, "-- !"), (None, "w1 w2"), (7, docs[7][1])]
    docs += [(303, "w1 " * 30000)]
    items = [(i, sample(rng, 12, words)) for i in range(25)] + [(30, None), (31, "..."), (32, "same same text"), (32, "w3"), (None, "w4"), (33, "unheard")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("clash"))
    asked = spark.createDataFrame(items, "item_id long, text string").withColumn("rank", F.lit("clash"))
    key = lambda r: tuple(-1 if x is None else x for x in r)
    expected = sorted(map(key, plain_ranking(docs, [(-1 if i is None else i, t) for i, t in items], 10)))
    assert sorted(map(key, rank_texts(table, asked).collect())) == expected
    monkeypatch.setattr(lexical_search, "GROUP_BYTES", 400)  # several groups of queries
    assert sorted(map(key, rank_texts(table, asked).collect())) == expected
    assert rank_texts(table.limit(0), asked).count() == 0
    assert rank_texts(table, asked.limit(0)).count() == 0


def test_shared_parts_are_added_once():
    rng = np.random.default_rng(1)
    sets = [sorted({*range(8), *rng.integers(8, 60, 10).tolist()}) for _ in range(30)] + [[], [5]]
    sums = SharedSums([list(s) for s in sets], 60)
    values = rng.integers(0, 1000, (60, 7))
    assert (sums.add_up(values) == [values[s].sum(axis=0) for s in sets]).all()
    additions = sum(map(len, sums.rounds)) + sum(max(0, len(s) - 1) for s in sums.sets)
    assert additions < 0.7 * sum(max(0, len(s) - 1) for s in sets)
