"""Language-model scores from the corpus's own n-gram counts.

A text is scored by stupid backoff: a word has the share of the longest known
n-gram that ends at it among all places of the words before it; for each word
by which the context had to be shortened, a fixed part of that.  The counts
come from all other texts: a document's own n-grams are taken off first, else
every n-gram would be known.  The n-grams of each length are counted on their
own, spread over shards by hash, and the answers joined to the blocks of
texts; scores are summed per document.  An n-gram of three or more words can
only stand in another text if all its word pairs do, so the others are not sent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbtrail.llm.blocks import PRIME, Keys, count_keys, count_shards, make_blocks, mix, name_words, pack_rows, rows_of, texts_of, totals_of, words_of
from dbtrail.llm.common import id_and_text, map_arrow, stored

BACKOFF = 0.4


def _pack(rows: pa.RecordBatch) -> bytes:
    """The texts' ids, their numbers of words, and the words' names, each different one once."""
    words, ends = words_of(texts_of(rows))
    names = pa.array(name_words(words)).dictionary_encode()
    parts = [texts_of(rows, "doc_id"), pa.array(np.diff(ends, prepend=0)), names.indices, names.dictionary]
    return pack_rows(pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(x)], x) for x in parts], ["ids", "n", "places", "names"]))


def _unpack(packed: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' ids, their numbers of words, each word's name and its text."""
    ids, n, places, names = (column.flatten() for column in rows_of(packed).columns)
    return ids, n.to_numpy(), names.to_numpy()[places.to_numpy()], np.repeat(np.arange(len(n)), n.to_numpy())


def _ngrams(one: np.ndarray, text: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``order``: the names of the n-grams that end at
    each word, and whether the word's text has one there."""
    names, real = one, np.ones(len(one), bool)
    for n in range(1, order + 1):
        yield names, real
        names = np.concatenate((names[:1], mix(names[:-1] * np.uint64(PRIME) + one[1:])))
        real = np.concatenate((np.zeros(min(n, len(one)), bool), text[n:] == text[:-n]))


def _keys(names: np.ndarray) -> Keys:
    return names, mix(names) >> np.uint64(16)


def _own(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How often each key occurs in its own text."""
    _, key, counts = np.unique(keys, return_inverse=True, return_counts=True)
    own, often = np.ones(len(keys), np.int64), counts[key] > 1
    if often.any():
        _, place, counts = np.unique(key[often] * (int(text[-1]) + 1) + text[often], return_inverse=True, return_counts=True)
        own[often] = counts[place]
    return own


def _in_others(names: np.ndarray, asked: np.ndarray, text: np.ndarray, shards: int, answers: list[dict] | None) -> np.ndarray:
    """How often other texts have the n-gram at each place; 0 where none was ``asked`` for."""
    found = np.zeros(len(names), np.int64)
    if asked.any():
        found[asked] = totals_of(_keys(names[asked]), shards, answers) - _own(names[asked], text[asked])
    return found


def _asked(real: np.ndarray, n: int, pairs: bytes | None) -> np.ndarray:
    """Where an n-gram may stand in other texts too: where all its word pairs do."""
    if n < 3:
        return real
    known = np.unpackbits(np.frombuffer(pairs, np.uint8), count=len(real)).astype(bool)
    asked = real & known
    for back in range(1, n - 1):
        asked[back:] &= known[:-back]
    return asked


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = 5) -> DataFrame:
    """(doc_id, n_words, n_known_pairs, log_score, mean_log_score), one row per input row.

    N-grams of up to ``order`` words count.  ``log_score`` sums the natural
    logarithms of all words' scores, in which a word that no other text has
    counts as half a word; ``mean_log_score`` is per word.  Both are NULL for
    texts without words.  Rows that repeat are other texts to each other.
    """
    if order < 1:
        raise ValueError("order must be 1 or more")
    blocks = make_blocks(id_and_text(docs, id_col, text_col), pack=_pack)
    shards = count_shards(blocks)

    def keys_of(n: int) -> Callable[[dict], Keys]:
        def keys(row: dict) -> Keys:
            _, _, one, text = _unpack(row["rows"])
            *_, (names, real) = _ngrams(one, text, n)
            return _keys(names[_asked(real, n, row.get("pairs"))])

        return keys

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows, answers in zip(*batch.columns, strict=True):
                _, _, one, text = _unpack(rows.as_py())
                _, (names, real) = _ngrams(one, text, 2)
                known = _in_others(names, real, text, shards, answers.as_py()) > 0
                yield pa.RecordBatch.from_arrays([pa.array([block.as_py()]), pa.array([np.packbits(known).tobytes()])], ["block", "pairs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids, n, one, text = _unpack(batch.column("rows")[i].as_py())
                pairs = batch.column("pairs")[i].as_py() if order > 2 else None
                score, known = np.zeros(len(one)), np.zeros(len(one), bool)
                others = np.maximum(1, batch.column("all_words")[i].as_py() - n[text])
                shorter = np.empty(0, np.int64)
                for length, (names, real) in enumerate(_ngrams(one, text, order) if len(one) else (), 1):
                    found = _in_others(names, _asked(real, length, pairs), text, shards, batch.column(f"counts_{length}")[i].as_py())
                    if length == 1:
                        score = np.log(np.maximum(found, 0.5) / others)
                    else:
                        seen = found > 0
                        before = np.concatenate(([1], shorter[:-1]))
                        score[real] += np.log(BACKOFF)
                        score[seen] = np.log(found[seen] / before[seen])
                        known = seen if length == 2 else known
                    shorter = found
                total = np.bincount(text, score, minlength=len(n))
                empty = n == 0
                yield pa.RecordBatch.from_arrays(
                    [
                        ids, pa.array(n),
                        pa.array(np.bincount(text, known, minlength=len(n)).astype(np.int64)),
                        pa.array(total, mask=empty), pa.array(total / np.maximum(n, 1), mask=empty),
                    ],
                    ["doc_id", "n_words", "n_known_pairs", "log_score", "mean_log_score"],
                )

    words = _count_words(blocks)
    joined = blocks.withColumn("all_words", F.lit(words).cast("long"))
    asking = blocks.select("block", "rows")
    for length in range(1, order + 1):
        counts = count_keys(asking, keys_of(length), shards, f"counts_{length}")
        joined = joined.join(counts, "block", "left")
        if length == 2 < order:
            pairs = stored(map_arrow(asking.join(counts, "block", "left"), mark, "block long, pairs binary"), "pairs")
            asking, joined = asking.join(pairs, "block"), joined.join(pairs, "block")
    joined = joined.drop("block", "size")
    return map_arrow(joined, run, "doc_id long, n_words long, n_known_pairs long, log_score double, mean_log_score double")


def _count_words(blocks: DataFrame) -> int:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = sum(len(rows_of(r.as_py()).column("places").flatten()) for r in batch.column("rows"))
            yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64())], ["n"])

    return map_arrow(blocks.select("rows"), run, "n long").agg(F.sum("n")).first()[0] or 0
