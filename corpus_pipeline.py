"""From raw documents to packed training windows.

Each stage takes the documents that the one before it kept and returns them
with the same columns, the last one the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dbtrail.llm import line_dedup, packing, quality_rules, simhash, substring_dedup
from dbtrail.llm.common import stored


def _with_text(found: DataFrame, text: Column) -> DataFrame:
    """The rows in column ``row`` with another text, and its length where they tell it."""
    row = F.col("row").withField("text", text)
    if "n_chars" in found.schema["row"].dataType.names:
        row = row.withField("n_chars", F.length(text).cast("long"))
    return found.select(row.alias("row")).select("row.*")


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules.  NULL, empty and very short texts do not; rows that repeat fare alike."""
    return quality_rules.apply_rules(docs).filter("kept").select("row.*")


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents; a line that ten or more of them share stays only in the one with the smallest id.

    NULL and empty texts stay as they are, and rows that repeat get equal texts.
    """
    found = line_dedup.deduplicate_lines(docs, min_docs=10, keep_first=True)
    return _with_text(found, F.when(F.col("n_dropped") > 0, F.col("kept")).otherwise(F.col("row.text")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates.

    Rows are numbered first, so rows that share an id, or have none, are told apart.
    NULL and empty texts form one group.
    """
    rows = stored(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.monotonically_increasing_id().alias("n")), "rows")
    found = simhash.near_duplicates(rows.select("n", "row.text"), shingle=3, distance=3, id_col="n")
    first = found.filter("doc_id = component_id").select(F.col("doc_id").alias("n"))
    return rows.join(first, "n", "left_semi").select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents; of a passage of 35 words or more that stands in several places only the first stays.

    A text that loses nothing keeps its layout; a NULL text stays NULL.
    """
    found = substring_dedup.remove_repeats(docs, window=35, keep_first=True)
    return _with_text(found, F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("row.text")))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, packed into windows of 1,024; a NULL or empty text has its separator alone."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), window=1024)


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_common_lines),
    ("near duplicates", keep_one_of_each_group),
    ("substring dedup", drop_repeated_passages),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each written before the next one starts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
