"""Finding passages that repeat the same few words over and over.

A run is a stretch of words in which every word equals the one ``period``
places before it.  It is found from seeds: stretches of ``k`` words that stand
again a short way on in the same text.  For periods from ``k / 2`` up to
``k``, a run of three periods or more holds such a stretch at each of its
places, and the next equal one follows exactly one period later.  So it is
enough to index all stretches of 2, 4, 8, ... words and to pair each with its
next equal one, which gives at most one seed per word and length.

Seeds with the same lag lie on one diagonal.  Along it, a table of the
furthest word covered so far tells whether a seed belongs to the run before it
or opens a new one, so no run is followed twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dbtrail.llm.blocks import words_of
from dbtrail.llm.common import id_and_text, map_arrow, text_slices


def _seeds(words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For k = 2, 4, 8, ...: places whose k words stand again k / 2 to k - 1 places on, and how far on.

    ``words`` names each word; texts must not share names.
    """
    places, names, k = np.arange(len(words)), words, 1
    while len(places):
        # a stretch of twice the length can only stand twice if both of its halves do
        at = np.full(len(words) + k, -1)
        at[places] = np.arange(len(places))
        half = at[places + k]
        whole = half >= 0
        pairs = names[whole] * (int(names.max()) + 1) + names[half[whole]]
        _, names, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        twice = counts[names] > 1
        places, names, k = places[whole][twice], names[twice], 2 * k
        order = np.argsort(names, kind="stable")
        place, name = places[order], names[order]
        lag = np.diff(place)
        near = (np.diff(name) == 0) & (lag >= k // 2) & (lag < k)
        yield k, place[:-1][near], lag[near]


def _along_diagonals(k: int, place: np.ndarray, lag: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of the stretches that the seeds grow into."""
    order = np.lexsort((place, lag))
    place, lag = place[order], lag[order]
    covered = place + k  # the furthest on its diagonal, as seeds come in order
    opens = np.concatenate(([True], (lag[1:] != lag[:-1]) | (place[1:] > covered[:-1])))[: len(place)]
    closes = np.concatenate((opens[1:], [True]))[: len(place)]
    return place[opens], covered[closes] + lag[closes] - place[opens], lag[opens]


def runs_in(words: np.ndarray, periods: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs, by start and period."""
    found = [_along_diagonals(*seeds) for seeds in _seeds(words)] or [(np.empty(0, np.int64),) * 3]
    start, length, period = (np.concatenate(x) for x in zip(*found, strict=True))
    long = length >= np.maximum(least, periods * period)
    start, length, period = start[long], length[long], period[long]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def find_runs(
    docs: DataFrame, periods: int = 4, least: int = 6, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, n_words, runs, collapsed), one row per input row.

    ``runs`` lists ``start``, ``length`` and ``period`` of every stretch of
    words, as separated by ASCII white space, that repeats its first
    ``period`` words ``periods`` times or more (at least three), has at least
    ``least`` words and cannot be made longer; ``period`` is its smallest one.
    ``collapsed`` is the text with only the first period of each run, its
    words joined by single blanks.  A NULL or empty text has no words and no
    runs.  Rows that repeat get equal results.
    """
    if periods < 3:
        raise ValueError("periods must be 3 or more")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, ends = words_of(batch.column("text"))
            n = np.diff(ends, prepend=0)
            text = np.repeat(np.arange(len(n)), n)
            codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
            names = np.unique(codes * len(n) + text, return_inverse=True)[1]
            start, length, period = runs_in(names, periods, least)
            drops = np.zeros(len(words) + 1, np.int64)
            np.add.at(drops, start + period, 1)
            np.add.at(drops, start + length, -1)
            keep = np.cumsum(drops[:-1]) == 0
            kept = np.concatenate(([0], np.cumsum(keep)))[np.concatenate(([0], ends))]
            owner = text[start]
            places = pa.StructArray.from_arrays(
                [pa.array(x) for x in (start - np.concatenate(([0], ends))[owner], length, period)], ["start", "length", "period"]
            )
            bounds = np.searchsorted(owner, np.arange(len(n) + 1))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(n.astype(np.int64)), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), places),
                    pc.binary_join(pa.ListArray.from_arrays(pa.array(kept.astype(np.int32)), words.filter(pa.array(keep))), " "),
                ],
                ["doc_id", "n_words", "runs", "collapsed"],
            )

    schema = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return map_arrow(id_and_text(docs, id_col, text_col), run, schema)
