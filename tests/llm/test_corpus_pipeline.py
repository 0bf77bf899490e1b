"""Every stage of the pipeline on odd rows, and all of them on a text with many copies."""

import os
import random

import numpy as np
import pytest
import tokenizers

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed, n=120):
    r = random.Random(seed)
    words = ["".join(r.choice("abcdefghijklmnoprstu") for _ in range(r.randint(2, 9))) for _ in range(n)]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, n, 12))


def _rows():
    # made up for the test
    rows = [(i, _text(i)) for i in range(60)] + [(100 + i, _text("copied")) for i in range(12)]
    rows += [(200, None), (201, ""), (202, " \n"), (None, _text("no id")), (3, _text(3))]
    return [(i, t, "en", "web", len(t or "")) for i, t in rows]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_takes_odd_rows(spark, name, stage):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    found = stage(spark, docs, "").collect()
    assert stage(spark, docs.limit(0), "").count() == 0
    if name == "packing":
        assert {r.doc_id for r in found} == {r[0] for r in _rows()}
        return
    own = {i: _text(i) for i in range(60)} | {None: _text("no id")}
    assert {(r.doc_id, r.text) for r in found} >= set(own.items())  # clean documents stay as they are
    assert len(found[0]) == 5 and all(r.n_chars == len(r.text) for r in found if r.text is not None)
    copies = [r.doc_id for r in found if r.text == _text("copied")]
    assert copies == [100] if name != "quality rules" else len(copies) == 12
    assert {r.doc_id for r in found} >= {200, 201} or name in ("quality rules", "near duplicates")


def test_one_copy_of_a_text_reaches_the_windows(spark):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    pieces = {}
    for r in sorted(docs.collect(), key=lambda r: r.start):
        pieces.setdefault(r.doc_id, []).append(np.frombuffer(r.ids, "<u4"))
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [library.decode(np.concatenate(p).tolist()[:-1]) for p in pieces.values()]
    assert texts.count(_text("copied")) == 1
    assert set(texts) >= {_text(i) for i in range(60)}
