"""Token-id files: blocks of ids stored as compressed bit or byte planes.

A fixed number of ids is transposed so that equal bits (or bytes) of all ids
lie together, and each plane is compressed on its own with zstandard.  High
planes are almost constant and nearly vanish.  The files are a Parquet table
with one row per chunk of documents, written and read by Spark, so any store
that Spark reaches will do and a lost task leaves nothing behind.  The columns
beside the planes are the chunk's index: its documents, their lengths, the
first id's place and where each plane ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dbtrail.llm.common import id_and_text, map_arrow, partitions, text_slices
from dbtrail.llm.tokens import encode_all

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
SCHEMA = "part int, chunk int, part_start long, doc_ids array<long>, lengths array<int>, plane_ends array<int>, planes binary"


def to_planes(ids: np.ndarray, bits: bool) -> list[bytes]:
    """The 32 bit planes or 4 byte planes of a block, lowest first."""
    cells = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        return [p.tobytes() for p in np.packbits(np.unpackbits(cells, axis=1, bitorder="little").T, axis=1)]
    return [p.tobytes() for p in np.ascontiguousarray(cells.T)]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    cells = np.array([np.frombuffer(p, np.uint8) for p in planes])
    if len(planes) == 32:
        cells = np.packbits(np.unpackbits(cells, axis=1, count=n).T, axis=1, bitorder="little")
    else:
        cells = cells.T
    return np.ascontiguousarray(cells).view("<u4").ravel()


def compress(ids: np.ndarray, bits: bool, level: int = 3) -> tuple[bytes, list[int]]:
    """All planes of all blocks of ``ids`` behind one another, and their ends."""
    zstd = zstandard.ZstdCompressor(level=level)
    parts = [zstd.compress(p) for at in range(0, len(ids), BLOCK_IDS) for p in to_planes(ids[at : at + BLOCK_IDS], bits)]
    return b"".join(parts), np.cumsum([len(p) for p in parts]).tolist()


def decompress(data: bytes, ends: list[int], n: int) -> np.ndarray:
    zstd = zstandard.ZstdDecompressor()
    planes = [zstd.decompress(data[a:b]) for a, b in zip([0, *ends[:-1]], ends, strict=True)]
    per_block = len(planes) // max(1, -(-n // BLOCK_IDS))
    blocks = [
        from_planes(planes[i * per_block : (i + 1) * per_block], min(BLOCK_IDS, n - i * BLOCK_IDS)) for i in range(-(-n // BLOCK_IDS))
    ]
    return np.concatenate(blocks) if blocks else np.empty(0, "<u4")


def write_token_files(
    docs: DataFrame, path: str, vocabulary: str, end_id: int, bits: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write every text's ids, each followed by ``end_id``, in order of ids.

    A NULL text counts as empty.  Rows with a NULL id come first; rows that
    share an id follow one another in order of their texts.
    """
    rows = id_and_text(docs, id_col, text_col)
    rows = rows.repartitionByRange(partitions(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, chunk, start = TaskContext.get().partitionId(), 0, 0
        names, held, size = [], [], 0

        def full() -> pa.RecordBatch:
            data, ends = compress(np.concatenate(held), bits)
            row = {
                "part": part, "chunk": chunk, "part_start": start, "doc_ids": names,
                "lengths": [len(x) for x in held], "plane_ends": ends, "planes": data,
            }
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types, strict=True)], list(row))

        for batch in text_slices(batches):
            for i, ids in zip(batch.column("doc_id").to_pylist(), encode_all(batch.column("text"), vocabulary, end_id), strict=True):
                held.append(ids)
                names.append(i)
                size += len(held[-1])
                if size >= CHUNK_IDS:
                    yield full()
                    chunk, start, names, held, size = chunk + 1, start + size, [], [], 0
        if held:
            yield full()

    map_arrow(rows, run, SCHEMA).write.option("compression", "uncompressed").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids): each document's ids as little-endian unsigned
    32-bit integers, and how many ids lie before them in all files."""
    chunks = spark.read.schema(SCHEMA).parquet(path)
    totals = chunks.groupBy("part").agg(F.sum(F.expr("aggregate(lengths, 0L, (a, x) -> a + x)")).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per written partition, however many documents there are
    offsets = F.broadcast(totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    placed = chunks.join(offsets, "part").withColumn("first", F.col("before") + F.col("part_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                ids = decompress(row["planes"], row["plane_ends"], int(ends[-1]))
                starts = ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["first"] + starts),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )

    return map_arrow(placed.select("doc_ids", "lengths", "plane_ends", "planes", "first"), run, "doc_id long, start long, ids binary")
