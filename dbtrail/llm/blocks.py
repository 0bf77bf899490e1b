"""Counting keys over a whole corpus in packed blocks.

A corpus has more words than Spark should handle as single rows.  Texts are
therefore grouped into blocks of a few megabytes, one row each.  A block sends
every shard of keys one message with its distinct keys and how often it has
them; a shard adds up the messages and answers each with the totals of its
keys.  A key costs at most one entry per block, so frequent ones do not crowd
a task, and shards grow in number with the corpus, not in size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbtrail.llm.common import map_arrow, partitions, stored

BLOCK_BYTES = 4 << 20
SHARD_BYTES = 32 << 20  # text bytes per shard at most
PRIME = 0x9E3779B97F4A7C15
Keys = tuple[np.ndarray, np.ndarray]  # the keys and a second hash that picks their shards


def pack_rows(rows: pa.RecordBatch) -> bytes:
    """The rows as an Arrow stream, which ``rows_of`` reads."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(rows)
    return sink.getvalue().to_pybytes()


def make_blocks(docs: DataFrame, text_col: str = "text", pack: Callable[[pa.RecordBatch], bytes] = pack_rows) -> DataFrame:
    """(block, size, rows): the input's rows in order, packed by ``pack``.

    The stored table fixes which rows form a block.  A text larger than a
    block has one to itself.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(texts_of(batch, text_col)), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
            at = 0
            while at < len(batch):
                before = ends[at - 1] if at else 0
                to = max(at + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, "right")))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(ends[to - 1] - before)]), pa.array([pack(batch.slice(at, to - at))], pa.binary())], ["size", "rows"]
                )
                at = to

    blocks = map_arrow(packed, run, "size long, rows binary").withColumn("block", F.monotonically_increasing_id())
    return stored(blocks, "blocks")


def rows_of(packed: bytes) -> pa.RecordBatch:
    with pa.ipc.open_stream(packed) as source:
        return source.read_next_batch()


def texts_of(rows: pa.RecordBatch, text_col: str = "text") -> pa.Array:
    return pc.struct_field(rows.column("row"), [text_col])


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space, and where each text's words end."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, counts = split.flatten(), pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    before = np.concatenate(([0], np.cumsum(real)))
    return words.filter(pa.array(real)), before[np.cumsum(counts)]


def name_words(words: pa.Array) -> np.ndarray:
    """A 64-bit name of each word, the same everywhere."""
    coded = words.dictionary_encode()
    names = np.fromiter((xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    return names[coded.indices.to_numpy(zero_copy_only=False)] if len(names) else np.empty(0, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _in_shards(keys: Keys, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order of shard, their counts, each input key's place
    among them, and where the shards end."""
    ranks = np.argsort(keys[0])
    ranked = keys[0][ranks]
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(ranked)), bool), ranked[1:] != ranked[:-1])))
    shard = (keys[1][ranks[first]] % np.uint64(shards)).astype(np.min_scalar_type(shards))  # small numbers sort faster
    order = np.argsort(shard, kind="stable")
    moved, place = np.empty_like(order), np.empty_like(ranks)
    moved[order] = np.arange(len(order))
    counts = np.diff(first, append=len(ranks))
    place[ranks] = np.repeat(moved, counts)
    return ranked[first][order], counts[order], place, np.searchsorted(shard[order], np.arange(shards), "right")


def count_shards(blocks: DataFrame) -> int:
    """Shards for the keys of ``blocks``, in proportion to their texts."""
    total = blocks.agg(F.sum("size")).first()[0] or 0
    return max(2 * partitions(blocks.sparkSession), total // SHARD_BYTES)


def count_keys(frame: DataFrame, keys_of: Callable[[dict], Keys], shards: int, name: str, mark_first: bool = False) -> DataFrame:
    """(block, <name>): how often the keys of each block occur in all blocks.

    ``keys_of`` gets a row of ``frame`` as a dictionary and returns the keys;
    ``totals_of`` reads the answer.  Keys are compared within their shard, so
    the second hash makes equal keys of different things rarer as shards grow.
    With ``mark_first``, the first block that has a key gets its total as a
    negative number.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for i in range(len(batch)):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                distinct, counts, _, ends = _in_shards(keys_of(row), shards)
                starts = np.concatenate(([0], ends[:-1]))
                used = np.flatnonzero(ends > starts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(used.astype(np.int32)),
                        pa.array(np.full(len(used), row["block"], np.int64)),
                        pa.array([distinct[starts[s] : ends[s]].tobytes() for s in used], pa.binary()),
                        pa.array([zstd.compress(counts[starts[s] : ends[s]].tobytes()) for s in used], pa.binary()),
                    ],
                    ["shard", "block", "keys", "counts"],
                )

    def add(group: pa.Table) -> pa.Table:
        unpack, zstd = zstandard.ZstdDecompressor(), zstandard.ZstdCompressor(level=1)
        sent = group["keys"].to_pylist()
        counts = np.frombuffer(b"".join(unpack.decompress(c) for c in group["counts"].to_pylist()), np.int64)
        distinct, place = np.unique(np.frombuffer(b"".join(sent), np.uint64), return_inverse=True)
        totals = np.zeros(len(distinct), np.int64)
        np.add.at(totals, place, counts)
        told = totals[place]
        if mark_first:
            block = np.repeat(group["block"].to_numpy(), [len(k) // 8 for k in sent])
            first = np.full(len(distinct), np.iinfo(np.int64).max)
            np.minimum.at(first, place, block)
            told = np.where(block == first[place], -told, told)
        parts = np.split(told, np.cumsum([len(k) // 8 for k in sent])[:-1])
        return pa.table({"block": group["block"], "shard": group["shard"], "totals": [zstd.compress(p.tobytes()) for p in parts]})

    messages = map_arrow(frame, send, "shard int, block long, keys binary, counts binary")
    answers = messages.groupBy("shard").applyInArrow(add, "block long, shard int, totals binary")
    return stored(answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("shard", "totals"))).alias(name)), name)


def totals_of(keys: Keys, shards: int, answers: list[dict] | None) -> np.ndarray:
    """The total of each key, from the answers that its block got."""
    if not len(keys[0]):
        return np.empty(0, np.int64)
    unpack = zstandard.ZstdDecompressor()
    totals = np.frombuffer(b"".join(unpack.decompress(a["totals"]) for a in answers or []), np.int64)
    return totals[_in_shards(keys, shards)[2]]
