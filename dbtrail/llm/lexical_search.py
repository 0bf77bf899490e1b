"""Ranking all texts for many queries at once.

Queries share many of their terms.  Terms that stand in several queries are
paired, then pairs with pairs, until no two parts occur together more than
once.  That gives a graph in which every part is a sum of two others and every
query a sum of a few parts.  For a block of texts, the score of each part is
worked out once and used by all queries that contain it.

A task keeps only the best texts of each query, and a text enters only if it
beats the last of them.  Queries are taken in groups whose size is bounded, so
their number may grow; each group reads the texts once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbtrail.llm.blocks import words_of
from dbtrail.llm.common import id_and_text, map_arrow, stored, text_slices
from dbtrail.llm.ranking import Best, best_rows

GROUP_BYTES = 1 << 20  # query text worked on at once
PARTS = 8 << 20  # scores of parts held at once; so many texts are scored together
#: Digits, letters and all that is not ASCII make up terms; the rest separates them.
FOLD = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of some texts in order, and where each text's terms end."""
    texts = pc.fill_null(texts, "")
    _, ends, data = texts.buffers()
    folded = pa.py_buffer(data.to_pybytes().translate(FOLD)) if data else data
    return words_of(pa.StringArray.from_buffers(len(texts), ends, folded, offset=texts.offset))


class SharedSums:
    """Sums over sets of terms, with each part that several sets share added up once.

    ``rounds`` holds pairs of parts to add, one round after the other, where
    the sums get the next free numbers; ``sets`` holds the parts of each set.
    """

    def __init__(self, sets: list[list[int]], n_terms: int):
        often = Counter(t for s in sets for t in s)
        # frequent terms first, so that sets with the same ones have them side by side
        self.sets = [sorted(s, key=lambda t: (-often[t], t)) for s in sets]
        self.rounds, self.size = [], n_terms
        while self._pair():
            pass

    def _pair(self) -> bool:
        together = Counter(p for s in self.sets for p in zip(s, s[1:], strict=False))
        made: dict[tuple[int, int], int] = {}

        def joined(parts: list[int]) -> list[int]:
            out, i = [], 0
            while i < len(parts):
                pair = tuple(parts[i : i + 2])
                if together[pair] > 1:
                    out.append(made.setdefault(pair, self.size + len(made)))
                out += [] if together[pair] > 1 else parts[i : i + 1]
                i += 2 if together[pair] > 1 else 1
            return out

        self.sets = [joined(s) for s in self.sets]
        if made:
            self.rounds.append(np.array(list(made)))
            self.size += len(made)
        return bool(made)

    def add_up(self, terms: np.ndarray) -> np.ndarray:
        """One line per set from one line per term."""
        parts = np.zeros((self.size, terms.shape[1]), terms.dtype)
        parts[: len(terms)] = terms
        at = len(terms)
        for pairs in self.rounds:
            parts[at : at + len(pairs)] = parts[pairs[:, 0]] + parts[pairs[:, 1]]
            at += len(pairs)
        return np.stack([parts[s].sum(axis=0) for s in self.sets])


def _count_terms(docs: DataFrame, terms: pa.Array) -> DataFrame:
    """(doc_id, n, terms, counts): of each text with terms, all of them and those among ``terms``, by place."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, ends = terms_of(batch.column("text"))
            n = np.diff(ends, prepend=0)
            coded = words.dictionary_encode()
            known = pc.fill_null(pc.index_in(coded.dictionary, value_set=shared.value), -1).to_numpy(zero_copy_only=False).astype(np.int64)
            term = known[coded.indices.to_numpy(zero_copy_only=False)] if len(words) else np.empty(0, np.int64)
            text = np.repeat(np.arange(len(n)), n)[term >= 0]
            pairs, counts = np.unique(text * len(shared.value) + term[term >= 0], return_counts=True)
            bounds = pa.array(np.searchsorted(pairs, np.arange(len(n) + 1) * len(shared.value)).astype(np.int32))
            found = pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(n.astype(np.int64)),
                    pa.ListArray.from_arrays(bounds, pa.array((pairs % len(shared.value)).astype(np.int32))),
                    pa.ListArray.from_arrays(bounds, pa.array(counts.astype(np.int64))),
                ],
                ["doc_id", "n", "terms", "counts"],
            )
            yield found.filter(pa.array(n > 0))

    return map_arrow(docs, run, "doc_id long, n long, terms array<int>, counts array<long>")


def _search(docs: DataFrame, queries: list[tuple[int, str]], k: int) -> DataFrame:
    """(query, doc_id, score) of the best texts that each task found; ``query`` is a place in ``queries``."""
    words, ends = terms_of(pa.array([text for _, text in queries], pa.string()))
    coded = words.dictionary_encode()
    terms = coded.dictionary if len(words) else pa.array([""])
    sets = [sorted(set(s.tolist())) for s in np.split(coded.indices.to_numpy(zero_copy_only=False), ends[:-1])]
    counted = stored(_count_terms(docs, terms), "term-counts")
    texts, total = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(terms), np.int64)
    for term, held in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * texts + 2) / (2 * held + 1)))
    shared = docs.sparkSession.sparkContext.broadcast((SharedSums(sets, len(terms)), weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, weight = shared.value
        best = Best(len(sums.sets), k, floor=1)
        block = max(1, PARTS // sums.size)
        for batch in batches:
            for at in range(0, len(batch), block):
                part = batch.slice(at, block)
                length = 10 + 90 * part.column("n").to_numpy() * texts // total
                n = pc.list_value_length(part.column("terms")).to_numpy(zero_copy_only=False)
                text = np.repeat(np.arange(len(part)), n)
                term, count = (part.column(c).flatten().to_numpy() for c in ("terms", "counts"))
                scores = np.zeros((len(weight), len(part)), np.int64)
                scores[term, text] = weight[term] * (1_000_000_000 * count // (1000 * count + 8 * length[text]))
                best.offer(np.arange(len(sums.sets)), sums.add_up(scores), part.column("doc_id").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best.rows()], ["query", "doc_id", "score"])

    return map_arrow(counted, run, "query long, doc_id long, score long")


def rank_texts(
    docs: DataFrame, queries: DataFrame, k: int = 10,
    id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text",
) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` texts that fit each query best.

    A text's score sums, over the different terms of the query, a weight that
    falls with the number of texts holding the term, times a share that rises
    with its count in the text and falls with the text's length.  All of it is
    64-bit integer arithmetic, so results don't depend on the order of
    additions.  Only scores above 0 are returned; equal ones go by smaller
    id.  Texts that are NULL or without terms are not counted, texts with a
    NULL id neither; queries without terms have no rows.  Rows that repeat are
    texts or queries of their own.
    """
    docs = id_and_text(docs, id_col, text_col).filter(F.col("doc_id").isNotNull())
    asked = queries.select(F.col(query_id_col).alias("item_id"), F.coalesce(F.col(query_text_col).cast("string"), F.lit("")).alias("text"))
    size = asked.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    groups = 1 + size // GROUP_BYTES
    group = F.pmod(F.xxhash64("text"), F.lit(groups))
    found = []
    for g in range(groups):
        held = [(r.item_id, r.text) for r in asked.filter(group == g).collect()]  # bounded by GROUP_BYTES
        if held:
            best = best_rows(_search(docs, held, k), "query", "doc_id", k)
            names = docs.sparkSession.createDataFrame(
                [(i, item) for i, (item, _) in enumerate(held)], f"query long, item_id {asked.schema['item_id'].dataType.simpleString()}"
            )
            found.append(best.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    if not found:
        return asked.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    return reduce(DataFrame.unionByName, found)
