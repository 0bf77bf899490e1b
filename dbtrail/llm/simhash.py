"""SimHash near-duplicates, found by balls that meet in the middle.

Two fingerprints within ``r`` bits of each other have a word between them
that is within ``r // 2`` bits of one and the rest of the way from the other.
Every fingerprint therefore emits the words around it, the words are shuffled,
and fingerprints that meet at a word are close by the triangle inequality:

* all emit the words within ``k = r // 2`` bits (*near*), which joins
  everything up to ``2k`` bits apart;
* for an odd ``r``, pairs exactly ``r = 2k + 1`` bits apart remain.  One of
  them has an odd number of ones and the other an even number, and one half of
  the word holds at least ``k + 1`` of the bits that differ.  So only odd
  fingerprints also emit the words ``k + 1`` bits away, all in one half
  (*far*), and meet the even ones' near words there.

Whoever meets at a word is tied to one near fingerprint of it, not to all
others, so a crowd of copies costs links in proportion to its size.  The same
rule on half words first sets aside fingerprints that cannot have a
neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbtrail.llm.common import id_and_text, map_arrow, partitions, stored
from dbtrail.llm.components import connected_components

SEED = 42


def simhash(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles (ASCII case folded).

    Shingles count as often as they occur; a text shorter than one shingle is
    hashed whole, and one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[s:e], SEED) for s, e in zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist(), strict=True)],
        dtype=">u8",
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint) with the 64 bits as a signed long, one row per input row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return map_arrow(id_and_text(docs, id_col, text_col), run, "doc_id long, fingerprint long")


def _flips(width: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Bit masks of the near words and of the far words of odd fingerprints."""
    k = distance // 2
    near = [sum(1 << i for i in c) for n in range(k + 1) for c in combinations(range(width), n)]
    halves = (range(width // 2), range(width // 2, width))
    far = [sum(1 << i for i in c) for half in halves for c in combinations(half, k + 1)] if distance % 2 else []
    return np.array(near, np.uint64), np.array(far, np.uint64)


def _words_around(values: DataFrame, width: int, distance: int) -> DataFrame:
    """(fingerprint, part, word, near): the words each fingerprint emits.

    With ``width`` 64 the whole fingerprint is one part; with 32 its halves
    are treated apart.
    """
    near, far = _flips(width, distance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = batch.column("fingerprint").to_numpy().view(np.uint64)
            for at in range(0, len(every), 512):
                own = every[at : at + 512]
                for part in range(64 // width):
                    bits = (own >> np.uint64(part * width)) & np.uint64((1 << width) - 1)
                    odd = np.bitwise_count(bits) % 2 == 1
                    for mine, who, masks, is_near in ((bits, own, near, True), (bits[odd], own[odd], far, False)):
                        if not len(mine) or not len(masks):
                            continue
                        words = (mine[:, None] ^ masks[None, :]).ravel()
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(np.repeat(who, len(masks)).view(np.int64)),
                                pa.array(np.full(len(words), part, np.int32)),
                                pa.array(words.view(np.int64)),
                                pa.array(np.full(len(words), is_near)),
                            ],
                            ["fingerprint", "part", "word", "near"],
                        )

    return map_arrow(values, run, "fingerprint long, part int, word long, near boolean")


def close_fingerprints(values: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``distance`` bits.

    ``values`` holds distinct fingerprints.  Not every close pair is listed,
    but any two are joined through links of at most ``distance`` bits.
    """
    halves = stored(_words_around(values, 32, distance // 2).select("fingerprint", "part", "word"), "halves")
    met = halves.groupBy("part", "word").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).filter("low != high")
    crowded = stored(halves.join(met.select("part", "word"), ["part", "word"], "left_semi").select("fingerprint").distinct(), "crowded")
    # a word is met by at most as many fingerprints as lie around it, so these lists are bounded
    groups = (
        _words_around(crowded.repartition(partitions(values.sparkSession), "fingerprint"), 64, distance)
        .groupBy("word")
        .agg(F.min(F.when(F.col("near"), F.col("fingerprint"))).alias("a"), F.collect_list("fingerprint").alias("all"))
        .filter((F.size("all") > 1) & F.col("a").isNotNull())
    )
    return groups.select("a", F.explode("all").alias("b")).filter(
        (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    )


def near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, fingerprint, component_id), one row per input row.

    ``component_id`` is the smallest id that can be reached over fingerprints
    at most ``distance`` bits apart.  Texts that are NULL or hold no word have
    fingerprint 0 and are linked like others.  Rows with a NULL id take part
    and get the smallest id of their component, NULL if it has none.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = connected_components(close_fingerprints(classes.select("fingerprint"), distance))
    classes = classes.join(links, classes.fingerprint == links.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    lowest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = stored(classes.join(lowest, "component").select("fingerprint", "component_id"), "classes")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
