"""Runs of repeated words against a search of every start and period."""

import random

import pytest
from pyspark.sql import functions as F

from dbtrail.llm.periodic_runs import find_runs


def plain_runs(words, periods=4, least=6):
    n, found = len(words), []
    for p in range(1, n // periods + 1):
        i = 0
        while i + p < n:
            if words[i] != words[i + p]:
                i += 1
                continue
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            stretch = words[i : j + p]
            if len(stretch) >= max(least, periods * p) and all(stretch[q:] != stretch[:-q] for q in range(1, p)):
                found.append((i, len(stretch), p))
            i = j
    return sorted(found, key=lambda r: (r[0], r[2]))


def plain_collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def texts():
    rng = random.Random(5)
    # made up for the test: few different words, so that runs of all periods occur and overlap
    for _ in range(150):
        words = [rng.choice("abc") for _ in range(rng.randrange(30))]
        for _ in range(rng.randrange(4)):
            words += [rng.choice("abcdefg") for _ in range(rng.randrange(1, 20))] * rng.randrange(1, 7) + ["a"] * rng.randrange(8)
        yield " ".join(words)
    yield from [None, "", " \t\n", "one", "x " * 5, "x " * 6, "X x X x X x X x", "long " * 20000, "é é " * 6 + "\v\fend", "x " * 6]


def test_runs_match_a_plain_search(spark):
    rows = list(enumerate(texts()))
    # a column that clashes with one of the result
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("clash"))
    found = {r.doc_id: r for r in find_runs(docs).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        words = [w for w in (text or "").replace("\t", " ").replace("\n", " ").replace("\v", " ").replace("\f", " ").split(" ") if w]
        runs = [(0, 20000, 1)] if len(words) == 20000 else plain_runs(words)
        assert [tuple(r) for r in found[i].runs] == runs, text
        assert found[i].n_words == len(words)
        assert found[i].collapsed == plain_collapse(words, runs)


def test_neighbouring_texts_stay_apart(spark):
    docs = spark.createDataFrame([(1, "a a a"), (2, "a a a a"), (None, "a a a a a a a"), (2, "a a a a")], "doc_id long, text string").coalesce(1)
    assert sorted((r.doc_id or 0, len(r.runs)) for r in find_runs(docs).collect()) == [(0, 1), (1, 0), (2, 0), (2, 0)]


def test_other_limits_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b a b a b c c c")], "doc_id long, text string")
    assert [tuple(r) for r in find_runs(docs, periods=3, least=3).first().runs] == [(0, 6, 2), (6, 3, 1)]
    assert find_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        find_runs(docs, periods=2)
