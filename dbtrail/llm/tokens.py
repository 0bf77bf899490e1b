"""Token ids of a byte-level BPE vocabulary file."""

from __future__ import annotations

import json
import re
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

WORD_BYTES, WORDS = 40, 1 << 20  # length and number of the words whose ids are remembered, some 200 MB at most
PIECE = re.compile(r" ?(?:[A-Za-zÀ-ÖØ-öø-ɏ]+|[0-9]+|[!-&(-/:-@\[-`{-~]+)")  # words that byte-level vocabularies never split
HIDDEN = [*range(33), *range(127, 161), 173]
SIGNS = {byte: chr(256 + i) for i, byte in enumerate(HIDDEN)}  # what such vocabularies write for bytes that have no visible sign


def _cuts(whole: list[bytes]) -> np.ndarray:
    """Between which two bytes texts may be cut, by first and second byte.

    That is where a run of letters, digits or other visible ASCII characters
    ends and another, a blank or a line feed follows: no token of a byte-level
    vocabulary spans such a place, and what stands on one side never changes
    the ids of the other.  An apostrophe stays with the letters behind it, and
    ``whole`` names, those of special tokens, are not cut.
    """
    kinds = np.zeros(256, np.int8)
    kinds[33:127] = 1
    kinds[48:58] = 2
    kinds[65:91] = kinds[97:123] = 3
    after = kinds.copy()
    after[[10, 32]] = 4
    cuts = (kinds[:, None] > 0) & (after > 0) & (kinds[:, None] != after)
    cuts[ord("'"), kinds == 3] = False
    for name in whole:
        cuts[list(name[:-1]), list(name[1:])] = False
    return cuts


class _Words(dict):
    """The ids of UTF-8 words as bytes, by the ``tokenizers`` library when first asked for."""

    def __init__(self, vocabulary: str):
        self.encoder = Tokenizer.from_file(vocabulary)
        spec = json.loads(self.encoder.to_str())
        split, special = spec["pre_tokenizer"] or {}, spec["added_tokens"]
        apart = (
            split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
            and not any(spec[k] for k in ("normalizer", "truncation", "padding"))
            and not any(t["rstrip"] or t["single_word"] or re.search(r"[^!-~]", t["content"]) for t in special)
        )
        self.cuts = _cuts([t["content"].encode() for t in special]) if apart else np.zeros((256, 256), bool)
        self.model = self.encoder.model if apart and not any(PIECE.fullmatch(t["content"]) for t in special) else None

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if self.model and PIECE.fullmatch(text):  # nothing to split: the model alone gives the same ids sooner
            signs = text.replace(" ", SIGNS[32]) if text.isascii() else word.decode("latin-1").translate(SIGNS)
            ids = [t.id for t in self.model.tokenize(signs)]
            found = struct.pack(f"<{len(ids)}I", *ids)
        elif self.model and text[0] == "\n" and PIECE.fullmatch(text, 1):
            found = self[b"\n"] + self[word[1:]]
        else:
            ids = self.encoder.encode(text, add_special_tokens=False).ids
            found = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= WORD_BYTES:
            if len(self) >= WORDS:
                self.clear()
            self[word] = found
        return found


@lru_cache(maxsize=2)
def _words(vocabulary: str) -> _Words:
    return _Words(vocabulary)


def _split(texts: pa.Array, cuts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The texts' words, cut where ``cuts`` allows, and where each text's words end."""
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    cut = np.zeros(ends[-1] - ends[0] + 1, bool)
    if len(cut) > 1:
        chars = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]]
        pairs = chars[:-1].astype(np.uint16) << 8 | chars[1:]
        latin = (pairs >= 0xC380) & (pairs < 0xCA00) & (pairs != 0xC397) & (pairs != 0xC3B7)
        before = chars[:-1].copy()
        before[1:][latin[:-1]] = ord("a")  # À to ɏ but × and ÷: letters of two bytes
        cut[1:-1] = cuts[before, chars[1:]]
    cut[ends - ends[0]] = True
    bounds = (np.flatnonzero(cut) + ends[0]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), data or pa.py_buffer(b"")])
    return words, np.searchsorted(bounds, ends[1:])


def encode_all(texts: pa.Array, vocabulary: str, end_id: int) -> list[np.ndarray]:
    """Ids of each whole text and ``end_id`` behind them, as uint32.

    They are those of the ``tokenizers`` library without added special tokens;
    the name of a special token in a text gives that token's id.  NULL counts
    as empty.  Each different word is looked up once.
    """
    if not len(texts):
        return []
    known = _words(vocabulary)
    words, ends = _split(pc.fill_null(texts, ""), known.cuts)
    coded = words.dictionary_encode()
    found = [*map(known.__getitem__, coded.dictionary.to_pylist()), np.uint32(end_id).astype("<u4").tobytes()]
    lengths = np.array([len(ids) // 4 for ids in found])
    lists = pa.ListArray.from_arrays(
        pa.array(np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)), pa.array(np.frombuffer(b"".join(found), "<u4"))
    )
    places = np.insert(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), ends, len(found) - 1)
    stops = np.cumsum(lengths[places])[ends + np.arange(len(texts))]
    return np.split(lists.take(pa.array(places)).flatten().to_numpy(), stops[:-1])


def encode(text: str | None, vocabulary: str, end_id: int) -> np.ndarray:
    """The ids of one text, see :func:`encode_all`."""
    return encode_all(pa.array([text], pa.string()), vocabulary, end_id)[0]
