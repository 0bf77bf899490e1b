"""The training-data operators applied to a folder of tables.

Each function takes a session and a folder that holds ``documents.parquet``,
``embeddings.parquet`` and ``benchmark.parquet`` and returns one row per
document, piece, vector or hit.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbtrail.llm import license_scan as licenses
from dbtrail.llm import embedding_dedup, language_model, lexical_search, substring_dedup as substrings
from dbtrail.llm import line_dedup as lines
from dbtrail.llm import packing, quality_rules as rules, sentencepiece_codec, simhash, token_files, vector_search
from dbtrail.sources.sinks import scratch_dir


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and its group of near-duplicates."""
    found = simhash.near_duplicates(_documents(spark, root), shingle=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in windows of 1,024 tokens."""
    pieces = packing.pack(_documents(spark, root), _vocabulary("byte_bpe_50k.json"), window=1024, separator=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token-id files, read them back and describe them."""
    path = scratch_dir(spark, "token-files")
    token_files.write_token_files(_documents(spark, root), path, _vocabulary("byte_bpe_50k.json"), end_id=2)
    ids = token_files.read_token_files(spark, path)
    return ids.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def sentencepiece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    found = sentencepiece_codec.encode_and_decode(_documents(spark, root), _vocabulary("piece_bpe_32k.model"))
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = licenses.scan_licenses(_documents(spark, root))
    return found.select(
        "doc_id", "n_words", F.col("n_exact").alias("n_base"), "first_word", "last_word",
        F.array_join("exact_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document and whether the corpus's own limits keep it."""
    found = rules.apply_rules(_documents(spark, root), keep=["doc_id"])
    return found.select("row.doc_id", "*").drop("row")


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that ten or more documents share."""
    found = lines.deduplicate_lines(_documents(spark, root), min_docs=10)
    return found.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How well every document is predicted by the n-grams of all others."""
    return language_model.score_texts(_documents(spark, root))


def substring_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 35 words that stand elsewhere too."""
    found = substrings.remove_repeats(_documents(spark, root).select("doc_id", "text"), window=35)
    return found.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links of every embedding to those with a cosine of 0.9 or more."""
    found = embedding_dedup.link_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), threshold=0.9)
    return found.select("*", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others."""
    table = spark.read.parquet(f"{root}/embeddings.parquet")
    return vector_search.largest_products(table, table.filter("vec_id % 50 = 0"), k=5, scale=256)


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return lexical_search.rank_texts(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"), k=10)
