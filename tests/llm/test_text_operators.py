"""Text operators against plain Python versions on rows made up for the tests."""

import os
import random
import re
import time
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
import xxhash
from pyspark.sql import functions as F

from dbtrail.llm import (
    language_model, license_scan, line_dedup, packing, quality_rules, sentencepiece_codec, simhash, substring_dedup, token_files, tokens,
)
from dbtrail.llm.common import stored
from dbtrail.sources.sinks import scratch_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, n_words string, kept int"
BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _texts():
    r = random.Random(5)
    words = ["the", "of", "Straße", "naïve", "日本語", "x", "house", "Running", "tion", "😀", "don't", "1,024", "\xa0"]
    some = [" ".join(r.choice(words) for _ in range(r.randint(1, 120))) for _ in range(30)]
    passage = " ".join(f"w{i}" for i in range(50))
    long = " ".join(f"word{i % 977} and" for i in range(30_000))
    return [
        None, "", " ", "\n\n", "one", "a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a", long,
        "lead " + passage + " tail", passage + " other end", passage, "Cc-By, CC BY. All rights\nreserved; all rights reserved",
        "Licensed under the GNU General Public License, version 3.", "  two  blanks \t\x0b\x00 end ", "menu\nmenu\n MENU \nbody",
        *some, *some[:5], *["shared line\nown " + str(i) for i in range(12)], "the " * 45, some[3].replace("the", "The"),
    ]


@pytest.fixture(scope="module")
def rows():
    texts = _texts()
    out = [(i, t, ["en", None, "fr"][i % 3], ["a", None][i % 2], len(t or ""), "r", "n", 1) for i, t in enumerate(texts)]
    return out + [out[20], (None, "no id here", None, None, None, None, None, None)]  # a repeated row and one without id


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _same(found, expected):
    assert sorted((tuple(r) for r in found), key=repr) == sorted(expected, key=repr)


def test_sentencepiece_ids_and_text(docs, rows, none):
    sp = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    found = sentencepiece_codec.encode_and_decode(docs, PIECES).collect()
    _same(found, [(r[0], sp.encode(r[1] or ""), sp.decode(sp.encode(r[1] or ""))) for r in rows])
    assert sentencepiece_codec.encode_and_decode(none, PIECES).count() == 0


def test_sentencepiece_on_random_texts():
    r, codec = random.Random(1), sentencepiece_codec.codec(PIECES)
    sp = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    parts = ["a", "aaaa", "the", " ", "  ", "\n", "é", "語", "😀", "\x00", "▁", "ing", "==", "1", "'"]
    for _ in range(3000):
        text = "".join(r.choice(parts) for _ in range(r.randint(0, 12)))
        assert codec.encode(text) == sp.encode(text)
        ids = [r.randrange(32_000 if r.random() < 0.5 else 259) for _ in range(5)]
        assert codec.decode(ids) == sp.decode(ids)


def test_license_phrases(docs, rows, none):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    expected = []
    for r in rows:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _low(r[1]))
        at = [(i, label) for p, label in phrases.items() for i in range(len(w)) if w[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in at]
        expected.append((r[0], len(w), len(at), min(starts, default=None), max(starts, default=None), sorted({x for _, x in at})))
    found = license_scan.scan_licenses(docs)
    _same(found.select("doc_id", "n_words", "n_exact", "first_word", "last_word", "exact_labels").collect(), expected)
    labels = {x for r in found.collect() for x in r.labels}
    assert labels == {"cc-by", "gpl", "gpl-3.0", "reserved"}
    assert license_scan.scan_licenses(none).count() == 0


def test_license_quoted_with_a_changed_word(spark):
    text = "x Permission is hereby granted, free of charge, to each and any person obtaining a copy of this software now"
    row = license_scan.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.labels == ["mit"] and 0.8 <= row.score < 1


def test_long_notices_are_found_whole(spark):
    r = random.Random(8)
    long = [f"{r.choice('abcdefgh')}{r.randrange(300)}" for _ in range(1000)]  # made up for the test
    notices = [*license_scan.PHRASES, license_scan.Notice("long", " ".join(long))]
    changed = [w for i, w in enumerate(long) if i != 500]
    texts = ["see " + " ".join(long).upper() + " end", " ".join(changed), " ".join(long[:700]), "Cc by " + " ".join(long[100:])]
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), notices)
    labels = {r.doc_id: (r.labels, round(r.score, 2)) for r in found.collect()}
    assert labels == {0: (["long"], 1.0), 1: (["long"], 1.0), 2: ([], 0.7), 3: (["cc-by", "long"], 1.0)}


def test_every_notice_is_found_in_its_own_text(spark):
    notices = license_scan.PHRASES + license_scan.NOTICES
    rows = [(i, n.words) for i, n in enumerate(notices)]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(notices) and all(notices[r.doc_id].label in r.labels and r.score == 1 for r in found)


def test_quality_counts(docs, rows, none):
    expected = []
    for r in rows:
        text, w = r[1] or "", _words(r[1])
        grams = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        covered = {j for i in range(len(w) - 7) if grams[tuple(w[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if _words(x)]
        failed = len(w) < 20 or 100 * len(covered) > 30 * len(w)
        expected.append((r[0], len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed))
    found = quality_rules.apply_rules(docs)
    counts = found.select("row.doc_id", found.n_words, "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    _same(counts.collect(), expected)
    assert found.filter(found.kept & found.base_failed).count() == 0
    assert quality_rules.apply_rules(none).count() == 0


def test_quality_limits_follow_the_group(spark):
    clean = [(i, " ".join(f"plain{j}" for j in range(i, i + 60)), "en", "a") for i in range(300)]
    loud = [(1000, " ".join(f"PLAIN{j}!!" for j in range(60)), "en", "a"), (1001, " ".join(f"plain{j}$$$" for j in range(60)), "en", "a")]
    found = quality_rules.apply_rules(spark.createDataFrame(clean + loud, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in found.filter("not kept").select("row.doc_id").collect()} == {1000, 1001}


def test_quality_limits_follow_the_spread(spark):
    shares = [(source, 0.15 + width * (i - 150) / 150) for source, width in (("narrow", 0.04), ("wide", 0.12)) for i in range(301)]
    measured = spark.createDataFrame(shares, "source string, share double").select(
        F.lit("en").alias("lang"), "source", *[F.col("share").alias(m) for m in quality_rules.MEASURES]
    )
    found = {r.source: r for r in quality_rules.limits(measured).collect()}
    for m in quality_rules.MEASURES:
        assert found["wide"][f"{m}_limit"] > found["narrow"][f"{m}_limit"] + 0.1


def test_quality_drops_unusual_repeats(spark):
    clean = [(i, "\n".join(f"plain{j} text{j}" for j in range(i, i + 60)), "en", "a") for i in range(300)]
    words = [f"w{j}" for j in range(160)]
    odd = [(1000, " ".join(words + words[:24]), "en", "a"), (1001, "\n".join(f"line{j} x" if j % 3 else "same" for j in range(60)), "en", "a")]
    found = quality_rules.apply_rules(spark.createDataFrame(clean + odd, "doc_id long, text string, lang string, source string"))
    dropped = found.filter("not kept and not base_failed").select("row.doc_id").collect()
    assert {r.doc_id for r in dropped} == {1000, 1001}


def test_quality_keeps_short_texts_with_one_repeat(spark):
    clean = [(i, "\n".join(f"plain{j} text{j}" for j in range(i, i + 60)), "en", "a") for i in range(300)]
    words = [f"w{j}" for j in range(60)]
    short = [(1000, " ".join(words + words[:9]), "en", "b"), (1001, "\n".join(["same old line", *map(" ".join, zip(words[::2], words[1::2])), "same old line"]), "en", "b")]
    found = quality_rules.apply_rules(spark.createDataFrame(clean + short, "doc_id long, text string, lang string, source string"))
    assert found.filter("not kept").count() == 0


def _simhash(text):
    w = _words(_low(text))
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def _components(n, links):
    low = list(range(n))
    for _ in range(n):
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_simhash_groups(docs, rows, none):
    rows = sorted((r for r in rows), key=lambda r: (r[0] is None, r[0]))
    prints = [_simhash(r[1]) for r in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    low = _components(len(rows), links)
    expected = [(r[0], p - (1 << 64) if p >> 63 else p, rows[k][0]) for r, p, k in zip(rows, prints, low, strict=True)]
    _same(simhash.near_duplicates(docs).collect(), expected)
    assert simhash.near_duplicates(none).count() == 0


@pytest.mark.parametrize("distance", [1, 2, 3, 4])
def test_close_fingerprints_join_every_close_pair(spark, distance):
    r = random.Random(distance)
    values = {r.getrandbits(64) for _ in range(12)}
    for v in list(values):
        for _ in range(6):
            v ^= sum(1 << b for b in r.sample(range(64), r.randint(1, distance + 1)))
            values.add(v)
    values = sorted(values)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), distance).collect()
    place = {v: i for i, v in enumerate(signed)}
    close = [(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= distance]
    assert _components(len(values), [(place[x.a], place[x.b]) for x in found]) == _components(len(values), close)


def test_common_lines_go(docs, rows, none):
    keys = [[_low(x.strip(" \t\n\v\f\r")) for x in (r[1] or "").split("\n")] for r in rows]
    seen = Counter(k for ks in keys for k in set(ks) if k)
    expected = []
    for r, ks in zip(rows, keys, strict=True):
        kept = [x for x, k in zip((r[1] or "").split("\n"), ks, strict=True) if seen[k] < 10]
        expected.append((r[0], "\n".join(kept), len(ks), len(ks) - len(kept)))
    found = line_dedup.deduplicate_lines(docs, min_docs=10).select("row.doc_id", F.col("kept"), "n_lines", "n_dropped")
    _same(found.collect(), expected)
    assert max(r.n_dropped for r in found.collect()) == 1
    assert line_dedup.deduplicate_lines(none).count() == 0


def test_line_index_can_be_taken_back(spark):
    first = spark.createDataFrame([(i, f"common\nold {i % 2}") for i in range(3)], "doc_id long, text string")
    more = spark.createDataFrame([(9, "old 1\nnew"), (10, "new")], "doc_id long, text string")
    counts = line_dedup.count_lines(first)
    grown = line_dedup.add_lines(counts, more)
    back = line_dedup.remove_lines(grown, more)

    def table(df):
        return {bytes(r.key): r.docs for r in df.collect()}

    assert table(back) == table(counts) and table(grown)[line_dedup.line_key("NEW ")] == 2
    filters = line_dedup.make_filters(counts, 2, shards=2)
    later = line_dedup.update_filters(filters, counts, grown, 2)
    kept = line_dedup.drop_common_lines(more, grown, later, 2).select("kept").collect()
    assert {r.kept for r in kept} == {""}
    again = line_dedup.update_filters(later, grown, back, 2)
    assert {r.kept for r in line_dedup.drop_common_lines(more, back, again, 2).select("kept").collect()} == {"old 1\nnew", "new"}


def test_line_index_survives_full_filters(spark):
    def texts(n, copies):
        return spark.createDataFrame([(i, "\n".join(f"line {k}" for k in range(n))) for i in range(copies)], "doc_id long, text string")

    counts = line_dedup.count_lines(texts(3, 2))
    filters = line_dedup.make_filters(counts, 2, shards=2)
    for n in (300, 3000):
        grown = line_dedup.add_lines(counts, texts(n, 2))
        filters, counts = line_dedup.update_filters(filters, counts, grown, 2), grown
        kept = line_dedup.drop_common_lines(texts(n + 1, 1), counts, filters, 2).first()
        assert (kept.kept, kept.n_dropped) == (f"line {n}", n)


def test_first_copies_can_stay(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    rows = [(3, f"menu\n{passage}"), (1, "menu\nown"), (2, "menu"), (5, f"x {passage} y"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    lines = line_dedup.deduplicate_lines(docs, min_docs=3, keep_first=True)
    assert {r.row.doc_id: r.kept for r in lines.collect()} == {1: "menu\nown", 2: "", 3: passage, 5: f"x {passage} y", None: ""}
    found = substring_dedup.remove_repeats(docs, window=35, keep_first=True)
    assert {r.row.doc_id: r.kept for r in found.collect()} == {1: "menu own", 2: "menu", 3: f"menu {passage}", 5: "x y", None: ""}
    twice = spark.createDataFrame([(1, f"{passage} and {passage}")], "doc_id long, text string")
    assert substring_dedup.remove_repeats(twice, window=35, keep_first=True).first().kept == f"{passage} and"


def test_cuckoo_filter_holds_and_forgets():
    keys = [xxhash.xxh3_128_digest(str(i)) for i in range(5000)]
    made = line_dedup.CuckooFilter.of(keys[:3000])
    assert made.contains(keys[:3000]).all() and made.contains(keys[3000:]).mean() < 0.01
    for k in keys[:1500]:
        made.delete(k)
    assert made.contains(keys[1500:3000]).all() and made.contains(keys[:1500]).mean() < 0.01


@cache
def _library():
    return tokenizers.Tokenizer.from_file(BYTE_BPE)


def _ids(text, end):
    return np.array([*_library().encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_token_ids_are_those_of_the_library():
    r = random.Random(2)
    parts = ["a", "the", "'s", "'", " ", "  ", "\n", "\t", "é", "語", "😀", "\x00", "\x1c", "\x85", "\xa0", "1", "!", "==", "<|endoftext|>", "<|endo"]
    some = ["".join(r.choice(parts) for _ in range(r.randint(0, 12))) for _ in range(3000)]
    for text in ["a <|endoftext|> b", "a" + " " * 1_200_000 + "b", "\n" * 1_200_000, *some]:
        assert np.array_equal(tokens.encode(text, BYTE_BPE, 2), _ids(text, 2))
    assert tokens.encode("a <|endoftext|> b", BYTE_BPE, 2).tolist() == [64, 220, 50256, 275, 2]


def test_token_ids_hold_where_words_are_cut():
    r = random.Random(3)
    parts = ["a", "B", "ll", "'", "'re", " ", "\n", "\n ", "\xa0", "7", "42", ",", "%%", "|", "<|endoftext|>", "é", "Ö", "ß", "×", "÷", "ɏ", "ɐ", "я", "\u3000", "\x7f"]
    some = ["".join(r.choice(parts) for _ in range(r.randint(1, 14))) for _ in range(5000)]
    for text, ids in zip(some, tokens.encode_all(pa.array(some), BYTE_BPE, 2), strict=True):
        assert np.array_equal(ids, _ids(text, 2)), text


def test_words_are_looked_up_without_their_punctuation():
    known = tokens._words(BYTE_BPE)
    known.clear()
    tokens.encode("naïve, naïve; naïve! été été\nété", BYTE_BPE, 2)
    assert {w.decode() for w in known} == {"naïve", " naïve", ",", ";", "!", " été", "\nété", "\n", "été"}


def test_packing_places_every_id_once(docs, rows, none):
    found = packing.pack(docs, BYTE_BPE, window=64).toPandas()
    expected = Counter((r[0], _ids(r[1], 0).tobytes()) for r in rows)
    pieces = found.assign(doc_id=found.doc_id.fillna(-1)).sort_values(["doc_id", "start"])
    for doc_id, own in pieces.groupby("doc_id"):
        wanted = b"".join(k[1] * n for k, n in expected.items() if (-1 if k[0] is None else k[0]) == doc_id)
        assert own.length.sum() * 4 == len(wanted) and len(b"".join(own.ids)) == len(wanted)
        if len(wanted) == own.doc_tokens.iloc[0] * 4:
            assert b"".join(own.ids) == wanted
            assert own.start.tolist() == (own.length.cumsum() - own.length).tolist()
    for _, own in found.sort_values(["sequence_id", "offset"]).groupby("sequence_id"):
        total = int(own.length.sum())
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist()
        assert total <= 64 and total.bit_count() == 1  # no padding
    assert packing.pack(none, BYTE_BPE).count() == 0


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_round_trip(spark, docs, rows, none, bits):
    path = scratch_dir(spark, "tokens")
    token_files.write_token_files(docs, path, BYTE_BPE, end_id=2, bits=bits)
    found = token_files.read_token_files(spark, path).orderBy("start").collect()
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    at = 0
    for r, e in zip(found, ordered, strict=True):
        assert (r.doc_id, r.start, zlib.crc32(r.ids)) == (e[0], at, zlib.crc32(_ids(e[1], 2).tobytes()))
        at += len(r.ids) // 4
    path = scratch_dir(spark, "no-tokens")
    token_files.write_token_files(none, path, BYTE_BPE, end_id=2)
    assert token_files.read_token_files(spark, path).count() == 0


def test_repeated_passages_go(docs, rows, none):
    seen = Counter(tuple(w[i : i + 35]) for w in (_words(r[1]) for r in rows) for i in range(len(w) - 34))
    expected = []
    for r in rows:
        w = _words(r[1])
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        expected.append((r[0], " ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)))
    found = substring_dedup.remove_repeats(docs)
    _same(found.select("row.doc_id", found.kept, found.n_words, "n_removed").collect(), expected)
    assert substring_dedup.remove_repeats(none).count() == 0


@pytest.mark.parametrize("order", [1, 2, 5])
def test_language_model_scores(docs, rows, none, order):
    split = [_words(r[1]) for r in rows]

    def count(ws):
        return Counter(tuple(ws[i : i + n]) for n in range(1, order + 1) for i in range(len(ws) - n + 1))

    each = [count(ws) for ws in split]
    everywhere = Counter()
    for own in each:
        everywhere.update(own)
    total, expected = sum(map(len, split)), []
    for r, ws, own in zip(rows, split, each, strict=True):
        score = 0.0
        for i in range(len(ws)):
            longest = min(order, i + 1)
            for n in range(longest, 0, -1):
                gram = tuple(ws[i - n + 1 : i + 1])
                known = everywhere[gram] - own[gram]
                if known or n == 1:
                    whole = everywhere[gram[:-1]] - own[gram[:-1]] if n > 1 else total - len(ws)
                    score += np.log(0.4 ** (longest - n) * max(known, 0.5) / whole)
                    break
        expected.append((r[0], len(ws), round(score, 5) if ws else None))
    found = language_model.score_texts(docs, order=order).collect()
    _same([(r.doc_id, r.n_words, r.log_score if r.log_score is None else round(r.log_score, 5)) for r in found], expected)
    assert language_model.score_texts(none, order=order).count() == 0


def test_language_model_sees_long_contexts(spark):
    texts = ["a b c d", "a b c d", "x b c e", "x b c e", "a b c e"]  # only the word three places back tells d from e
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score = {n: {r.doc_id: r.log_score for r in language_model.score_texts(docs, order=n).collect()} for n in (3, 4)}
    assert score[4][4] < score[3][4]


def test_language_model_asks_only_for_what_other_texts_may_have():
    real = np.array([False, False, True, True, True, True])
    pairs = np.packbits([False, True, True, False, True, True]).tobytes()
    assert language_model._asked(real, 2, None).tolist() == real.tolist()
    assert language_model._asked(real, 3, pairs).tolist() == [False, False, True, False, False, True]
    assert not language_model._asked(real, 4, pairs).any()


def test_language_model_on_texts_without_words(spark):
    docs = spark.createDataFrame([(1, None), (2, " ")], "doc_id long, text string")
    _same(language_model.score_texts(docs).collect(), [(1, 0, 0, None, None), (2, 0, 0, None, None)])


def test_stored_tables_leave_no_shuffle_files(spark):
    folders = [str(d) for d in spark._jsparkSession.sparkContext().env().blockManager().diskBlockManager().localDirs()]

    def files():
        return {f for d in folders for f in Path(d).rglob("shuffle_*.data")}

    before = files()
    assert len(stored(spark.range(1000).repartition(3, "id"), "kept").collect()) == 1000
    until = time.time() + 10
    while files() - before and time.time() < until:
        time.sleep(0.2)
    assert not files() - before
