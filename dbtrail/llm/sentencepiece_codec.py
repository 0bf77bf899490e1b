"""SentencePiece BPE encoding with a table of every prefix's last token.

In BPE the encoding of a prefix ends in exactly one token, and a chain of
tokens is the encoding of its text if and only if each neighbouring pair is the
encoding of that pair's text.  So one pass over a word fills a table: among the
vocabulary's pieces that end at a character (found by an Aho-Corasick
automaton) the last token is the one that goes with the last token of the
prefix before it.  Reading the table backwards from the end gives the ids.
Pieces never continue over the start of a word, so words are encoded once and
remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from dbtrail.llm.common import id_and_text, map_arrow

SPACE = "▁"  # stands for a blank in pieces
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
REMEMBERED = 400_000  # words and pairs a process remembers before it starts anew
SHORT = 32  # characters up to which a word is remembered; text without blanks is one long word


class _Memory(dict):
    """A bounded dictionary that computes what it lacks."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value


class PieceCodec:
    """Encodes and decodes like the library does with the same BPE model file."""

    def __init__(self, model: str):
        sp = sentencepiece.SentencePieceProcessor(model_file=model)
        size = sp.get_piece_size()
        plain = [i for i in range(size) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self.ids = {sp.id_to_piece(i): i for i in plain}
        self.scores = {sp.id_to_piece(i): sp.get_score(i) for i in plain}
        self.bytes = {int(sp.id_to_piece(i)[1:-1], 16): i for i in range(size) if sp.is_byte(i)}
        self.surface = [b""] * size
        self.surface[sp.unk_id()] = " ⁇ ".encode()
        for piece, i in self.ids.items():
            self.surface[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            self.surface[i] = bytes([byte])
        self.blank_first = {i for piece, i in self.ids.items() if piece[0] == SPACE}
        self.pieces = ahocorasick.Automaton()
        for piece in self.ids:
            self.pieces.add_word(piece, piece)
        self.pieces.make_automaton()
        self.words = _Memory(lambda word: tuple(self._word(SPACE + word)))
        self.pairs = _Memory(lambda pair: self._merge(pair[0] + pair[1]) == [p for p in pair if p])

    def _merge(self, text: str) -> list[str]:
        """Plain BPE of a short text: join the best-scored pair, leftmost first."""
        parts = list(text)
        while True:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(scores, default=-np.inf)
            if best == -np.inf:
                return parts
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _word(self, word: str) -> Iterator[int]:
        matches = self.pieces.iter(word)
        if not self.ids.keys() >= set(word):  # characters without a piece end a prefix too
            bare = ((end, c) for end, c in enumerate(word) if c not in self.ids)
            matches = sorted(chain(matches, bare), key=itemgetter(0))
        last, pairs = [""] * (len(word) + 1), self.pairs
        for end, piece in matches:
            end += 1
            if not last[end] and pairs[last[end - len(piece)], piece]:
                last[end] = piece
        found, end = [], len(word)
        while end:
            found.append(last[end])
            end -= len(last[end])
        for piece in reversed(found):
            if piece in self.ids:
                yield self.ids[piece]
            else:
                yield from (self.bytes[b] for b in piece.encode())

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text; none for a NULL or empty one."""
        if not text:
            return []
        words = text.replace(SPACE, " ").split(" ")
        if "" in words:  # several blanks in a row, or some at an end
            words = [w[1:] for w in WORD.findall(SPACE + text.replace(" ", SPACE))]
        return list(chain.from_iterable(map(self.words.__getitem__, words)))

    def decode(self, ids: list[int]) -> str:
        """Text of ids; each byte that is not valid UTF-8 becomes U+FFFD."""
        first = next((i for i in ids if self.surface[i]), None)
        data = b"".join(map(self.surface.__getitem__, ids))[first in self.blank_first :]
        try:
            return data.decode()
        except UnicodeDecodeError:
            kept = data.decode(errors="surrogateescape")
            return re.sub("[\udc80-\udcff]", "�", kept)


@lru_cache(maxsize=1)
def codec(model: str) -> PieceCodec:
    """The model's codec, made once per process."""
    return PieceCodec(model)


def encode_and_decode(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids, decoded): every whole text's ids and the text they stand for.

    One row per input row.  A NULL or empty text has no ids and decodes to an
    empty text; a NULL id stays NULL.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(model)
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                ids = [c.encode(t.as_py()) for t in batch.column("text")]
                flat = np.fromiter(chain.from_iterable(ids), np.int32)
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.ListArray.from_arrays(ends, flat), pa.array([c.decode(x) for x in ids], pa.string())],
                    ["doc_id", "ids", "decoded"],
                )

    return map_arrow(id_and_text(docs, id_col, text_col), run, "doc_id long, ids array<int>, decoded string")
