"""Removing passages that stand elsewhere, found by recompression.

Texts are rewritten in rounds.  The first names runs of one word, the others
pairs of neighbours, where a global coin per symbol says which may open a pair
and which may close one.  Names depend on content alone, so equal passages get the
same symbols except near their ends, and after a few rounds a symbol spans
several words.  Symbols are counted over the whole corpus.  A window that
contains a symbol which occurs once is unique itself; only windows whose
symbols are all shared are verified, by counting the names of the windows.
For every symbol the words that decided its making are known, and it only
speaks for windows that contain all of these, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from dbtrail.llm.blocks import PRIME, Keys, count_keys, count_shards, make_blocks, mix, name_words, rows_of, texts_of, totals_of, words_of
from dbtrail.llm.common import map_arrow

ROUNDS = 5
FAR = 1 << 40  # beyond any text


class Symbols:
    """Symbols of a block: names, texts, and the first and last word that decided each."""

    def __init__(self, names: np.ndarray, text: np.ndarray):
        self.names, self.text = names, text
        self.low = np.arange(len(names), dtype=np.int64)
        self.high = self.low.copy()

    def _joins(self) -> np.ndarray:
        """Whether each symbol has its next one in the same text."""
        return np.concatenate((self.text[1:] == self.text[:-1], [False]))[: len(self.text)]

    def _neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """What the symbol before each reaches down to and the one behind it up to."""
        joins = self._joins()
        below = np.where(np.concatenate(([False], joins[:-1])), np.concatenate(([0], self.low[:-1])), -FAR)
        above = np.where(joins, np.concatenate((self.high[1:], [0])), FAR)
        return below, above

    def _keep(self, heads: np.ndarray) -> None:
        """Join every symbol to the last head at or before it."""
        at = np.flatnonzero(heads)
        self.low, self.high = np.minimum.reduceat(self.low, at), np.maximum.reduceat(self.high, at)
        self.names, self.text = self.names[at], self.text[at]

    def name_runs(self) -> None:
        heads = np.concatenate(([True], ~self._joins()[:-1] | (self.names[1:] != self.names[:-1])))
        below, above = self._neighbours()  # a run, of one word too, ends because its neighbours differ
        self.low, self.high = np.minimum(self.low, below), np.maximum(self.high, above)
        length = np.diff(np.append(np.flatnonzero(heads), len(heads))).astype(np.uint64)
        self._keep(heads)
        self.names = np.where(length > 1, mix(self.names + length * np.uint64(PRIME)), self.names)

    def name_pairs(self, turn: int) -> None:
        closes = (mix(self.names + np.uint64(turn)) & np.uint64(1)).astype(bool)
        pair = self._joins()[:-1] & ~closes[:-1] & closes[1:]
        opened, closed = np.concatenate((pair, [False])), np.concatenate(([False], pair))
        below, above = self._neighbours()  # a symbol stays single because of the one it could have joined
        self.low = np.where(~closed & closes, np.minimum(self.low, below), self.low)
        self.high = np.where(~opened & ~closes, np.maximum(self.high, above), self.high)
        following = np.concatenate((self.names[1:], [np.uint64(0)]))
        self.names = np.where(opened, mix(self.names * np.uint64(PRIME) + following), self.names)
        self._keep(~closed)


class Passages:
    """The words of a block and the names of all stretches of them."""

    def __init__(self, texts: pa.Array, window: int):
        self.words, self.ends = words_of(texts)
        self.window = window
        names = name_words(self.words)
        self.n = len(names)
        self.text = np.repeat(np.arange(len(self.ends)), np.diff(self.ends, prepend=0))
        self.sums = [self._sums(names, np.uint64(p)) for p in (PRIME, 0xC2B2AE3D27D4EB4F)]
        self.symbols = Symbols(names, self.text)

    def _sums(self, names: np.ndarray, prime: np.uint64) -> tuple[np.ndarray, np.ndarray]:
        """Sums of the names times powers of an odd number, and its inverse powers."""
        inverse = np.uint64(pow(int(prime), -1, 1 << 64))
        powers = [np.concatenate(([np.uint64(1)], np.cumprod(np.full(self.n, p, np.uint64), dtype=np.uint64))) for p in (prime, inverse)]
        return np.concatenate(([np.uint64(0)], np.cumsum(names * powers[0][:-1], dtype=np.uint64))), powers[1]

    def name(self, low: np.ndarray, high: np.ndarray) -> Keys:
        """Two names of the words ``low`` to ``high`` (excluded)."""
        first, second = (mix((s[high] - s[low]) * inverse[low] + (high - low).astype(np.uint64)) for s, inverse in self.sums)
        return first, second

    def shared_symbols(self) -> tuple[np.ndarray, np.ndarray, Keys]:
        """Spans and names of the symbols that can speak for a window."""
        s = self.symbols
        if self.n:
            s.name_runs()
            for turn in range(ROUNDS):
                s.name_pairs(turn)
        fits = s.high - s.low < self.window
        low, high = s.low[fits], s.high[fits] + 1
        first, second = self.name(low, high)
        return low, high, (first, second)

    def candidates(self, shards: int, answers: list[dict] | None) -> np.ndarray:
        """Starts of the windows that no unique symbol rules out."""
        low, high, keys = self.shared_symbols()
        once = totals_of(keys, shards, answers) == 1
        starts = np.concatenate(([0], self.ends[:-1]))
        low, high = low[once], high[once]
        ruled = np.zeros(self.n + 1, np.int64)
        np.add.at(ruled, np.maximum(high - self.window, starts[self.text[low]]), 1)
        np.add.at(ruled, low + 1, -1)
        fits = np.arange(self.n) + self.window <= self.ends[self.text]
        return np.flatnonzero(fits & (np.cumsum(ruled[:-1]) == 0))


def remove_repeats(docs: DataFrame, window: int = 35, text_col: str = "text", keep_first: bool = False) -> DataFrame:
    """Each input row as struct ``row`` with ``kept``, ``n_words`` and ``n_removed``.

    A word is removed when it lies in ``window`` consecutive words of its text
    that also start anywhere else in ``docs``, the same text included; all
    copies go.  ``kept`` joins the other words by single blanks.  A NULL text
    has no words.  Rows that repeat are copies of each other.  With
    ``keep_first``, the copy that comes first in the table stays.
    """
    blocks = make_blocks(docs, text_col)
    shards = count_shards(blocks)
    blocks = blocks.select("block", "rows")

    def passages(row: dict) -> Passages:
        return Passages(texts_of(rows_of(row["rows"]), text_col), window)

    symbols = count_keys(blocks, lambda row: passages(row).shared_symbols()[2], shards, "symbols")

    def windows(found: Passages, row: dict) -> tuple[np.ndarray, Keys]:
        starts = found.candidates(shards, row["symbols"])
        return starts, found.name(starts, starts + window)

    known = blocks.join(symbols, "block", "left")
    copies = count_keys(known, lambda row: windows(passages(row), row)[1], shards, "windows", mark_first=keep_first)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {c: batch.column(c)[i].as_py() for c in ("rows", "symbols", "windows")}
                rows = rows_of(row["rows"])
                found = Passages(texts_of(rows, text_col), window)
                starts, keys = windows(found, row)
                totals = totals_of(keys, shards, row["windows"])
                again = np.abs(totals) > 1
                if keep_first:
                    _, once = np.unique(keys[0], return_index=True)
                    again[once] &= totals[once] > 0
                starts = starts[again]
                covered = np.zeros(found.n + 1, np.int64)
                covered[starts] += 1
                covered[starts + window] -= 1
                keep = np.cumsum(covered[:-1]) == 0
                ends = np.concatenate(([0], np.cumsum(keep)))[np.concatenate(([0], found.ends))]
                kept = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), found.words.filter(pa.array(keep)))
                n = np.diff(found.ends, prepend=0)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("row"), pc.binary_join(kept, " "), pa.array(n), pa.array(n - np.diff(ends))],
                    ["row", "kept", "n_words", "n_removed"],
                )

    schema = StructType([StructField("row", docs.schema)]).simpleString()[len("struct<") : -1]
    full = known.join(copies, "block", "left").select("rows", "symbols", "windows")
    return map_arrow(full, run, f"{schema.replace('row:', 'row ', 1)}, kept string, n_words long, n_removed long")
