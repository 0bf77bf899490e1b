"""Packing documents into training windows by the sum-of-squares rule.

Each task keeps an array that counts its partly filled windows at every fill
level.  The tail of a document goes to the level at which the sum of the
squared counts grows least, which keeps the levels varied, so later tails find
a window that they fill exactly.  Documents longer than a window are cut into
whole windows first.  When a task ends, or holds too many open windows, the
fullest ones are filled up with tokens cut from the emptiest, and what is left
at last is cut into sequences whose lengths are powers of two, which need no
padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from dbtrail.llm.common import id_and_text, map_arrow, text_slices
from dbtrail.llm.tokens import encode_all

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:n]), self._replace(start=self.start + n, ids=self.ids[n:])


class Packer:
    """Places pieces into windows of ``window`` tokens; ``done`` holds closed windows."""

    def __init__(self, window: int, max_open: int = 4096):
        self.window, self.max_open = window, max_open
        self.levels: list[list[list[Piece]]] = [[] for _ in range(window)]
        self.counts = np.zeros(window + 1, np.int64)  # the last level, full, stays 0
        self.done: list[list[Piece]] = []

    def add(self, document: Piece) -> None:
        while len(document.ids) >= self.window:
            whole, document = document.cut(self.window)
            self.done.append([whole])
        if len(document.ids):
            self._place(document)
        if self.counts.sum() > self.max_open:
            self.finish()

    def _place(self, tail: Piece) -> None:
        size = len(tail.ids)
        before = self.counts[: self.window - size + 1]
        after = self.counts[size:]
        grows = 2 * after + 1 - (2 * before - 1)
        grows[0] = 2 * after[0] + 1  # a new window leaves no level
        grows[-1] = 1 - 2 * before[-1]  # a full window enters none
        grows[1:][before[1:] == 0] = np.iinfo(np.int64).max
        level = int(np.argmin(grows))
        content = self.levels[level].pop() if level else []
        self.counts[level] -= bool(level)
        content.append(tail)
        if level + size == self.window:
            self.done.append(content)
        else:
            self.levels[level + size].append(content)
            self.counts[level + size] += 1

    def finish(self) -> None:
        """Close all open windows without padding."""
        left = [(fill, content) for fill, level in enumerate(self.levels) for content in level]
        spare: list[Piece] = []
        while left:
            fill, content = left.pop()
            while fill < self.window and (spare or left):
                if not spare:
                    spare = left.pop(0)[1]
                piece = spare.pop()
                if len(piece.ids) > self.window - fill:
                    piece, rest = piece.cut(self.window - fill)
                    spare.append(rest)
                content.append(piece)
                fill += len(piece.ids)
            self._close(content)
        while spare:
            content, fill = [], 0
            while spare and fill < self.window:
                piece = spare.pop()
                if len(piece.ids) > self.window - fill:
                    piece, rest = piece.cut(self.window - fill)
                    spare.append(rest)
                content.append(piece)
                fill += len(piece.ids)
            self._close(content)
        self.levels = [[] for _ in range(self.window)]
        self.counts[:] = 0

    def _close(self, content: list[Piece]) -> None:
        total = sum(len(p.ids) for p in content)
        queue = content[::-1]
        while total:
            room = self.window if total == self.window else 1 << (total.bit_length() - 1)
            total -= room
            sequence = []
            while room:
                piece = queue.pop()
                if len(piece.ids) > room:
                    piece, rest = piece.cut(room)
                    queue.append(rest)
                sequence.append(piece)
                room -= len(piece.ids)
            self.done.append(sequence)


def pack(
    docs: DataFrame, vocabulary: str, window: int = 1024, separator: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of a document: where its tokens lie.

    ``start`` and ``length`` say which of the document's ``doc_tokens`` ids
    (its text's and ``separator``) the piece holds, ``ids`` holds them as
    little-endian unsigned 32-bit integers, and ``sequence_id`` and ``offset``
    say where they go.  Pieces of a sequence follow one another from offset 0.
    A NULL or empty text has the separator alone; rows that repeat, or have a
    NULL id, are packed like others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, base, n = Packer(window), TaskContext.get().partitionId() << 36, 0

        def closed() -> Iterator[pa.RecordBatch]:
            nonlocal n
            rows = []
            for sequence in packer.done:
                offset = 0
                for p in sequence:
                    rows.append((p.doc_id, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens, base + n, offset))
                    offset += len(p.ids)
                n += 1
            packer.done.clear()
            if rows:
                types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
                names = [c.split()[0] for c in SCHEMA.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

        for batch in text_slices(batches):
            for i, ids in zip(batch.column("doc_id").to_pylist(), encode_all(batch.column("text"), vocabulary, separator), strict=True):
                packer.add(Piece(i, 0, ids, len(ids)))
                if len(packer.done) >= 2000:
                    yield from closed()
        packer.finish()
        yield from closed()

    return map_arrow(id_and_text(docs, id_col, text_col), run, SCHEMA)
