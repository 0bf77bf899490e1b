"""License notices found by votes on diagonals.

Every pair of neighbouring words in a text is joined to the places where the
same pair stands in a notice.  A text that quotes a notice has many such hits
with the same difference between the two positions: they lie on one diagonal.
Hits are gathered per diagonal; a word more or less in the quotation moves the
rest to a neighbouring diagonal, so neighbours are merged before the share of
the notice that was found is measured.  The hits carry their words, so equal
hashes of different words never count.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dbtrail.llm.common import LOWER, UPPER, id_and_text, let

#: What separates words: all of ASCII but digits and small letters.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
DRIFT = 3  # diagonals at most this far apart are merged
SHARE = 0.8  # of a notice's word pairs that must be found
PLACES = 64  # of a notice whose hits one integer holds


class Notice(NamedTuple):
    label: str
    words: str  # lower case, two words or more
    exact: bool = False  # all words must stand consecutively


PHRASES = [
    Notice("cc-by", "cc by", True),
    Notice("gpl", "general public license", True),
    Notice("reserved", "all rights reserved", True),
]
NOTICES = [
    Notice("apache-2.0", "licensed under the apache license version 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0"),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3"),
    Notice("mit", "released under the mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0"),
    # whole notices: texts that quote a later part of them are found too
    Notice(
        "apache-2.0",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license "
        "you may obtain a copy of the license at http www apache org licenses license 2 0 unless required by applicable law or agreed "
        "to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any "
        "kind either express or implied see the license for the specific language governing permissions and limitations under the license",
    ),
    Notice(
        "bsd",
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer "
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer "
        "in the documentation and or other materials provided with the distribution",
    ),
    Notice(
        "bsd",
        "this software is provided by the copyright holders and contributors as is and any express or implied warranties including but "
        "not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall "
        "the copyright holder or contributors be liable for any direct indirect incidental special exemplary or consequential damages "
        "including but not limited to procurement of substitute goods or services loss of use data or profits or business interruption "
        "however caused and on any theory of liability whether in contract strict liability or tort including negligence or otherwise "
        "arising in any way out of the use of this software even if advised of the possibility of such damage",
    ),
    Notice(
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as "
        "published by the free software foundation",
    ),
    Notice(
        "gpl",
        "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of "
        "merchantability or fitness for a particular purpose see the gnu general public license for more details",
    ),
    Notice(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided "
        "that the above copyright notice and this permission notice appear in all copies",
    ),
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
        "the software to deal in the software without restriction including without limitation the rights to use copy modify merge "
        "publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do "
        "so subject to the following conditions the above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the software the software is provided as is without warranty of any kind express or implied including "
        "but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the "
        "authors or copyright holders be liable for any claim damages or other liability whether in an action of contract tort or "
        "otherwise arising from out of or in connection with the software or the use or other dealings in the software",
    ),
    Notice(
        "unlicense",
        "this is free and unencumbered software released into the public domain anyone is free to copy modify publish use compile sell or "
        "distribute this software either in source code form or as a compiled binary for any purpose commercial or non commercial and by "
        "any means",
    ),
]


def words_of(text: Column) -> Column:
    folded = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.filter(F.split(folded, GAPS), lambda w: w != "")


def _pairs(words: Column) -> Column:
    """Hash and text of each two neighbouring words; none for fewer words."""

    def pair(w: Column, i: Column) -> Column:
        both = F.concat_ws(" ", F.get(w, i), F.get(w, i + 1))
        return F.struct(F.xxhash64(both).alias("hash"), both.alias("both"))

    return let(
        words,
        lambda w: F.when(F.size(w) > 1, F.transform(F.sequence(F.lit(0), F.size(w) - 2), lambda i: pair(w, i))).otherwise(
            F.array().cast("array<struct<hash:bigint,both:string>>")
        ),
    )


def _places(spark: SparkSession, notices: list[Notice]) -> DataFrame:
    """(notice, label, exact, pairs, hash, both, place): one row per word pair of a notice."""
    rows = [
        F.struct(
            F.lit(n).alias("notice"), F.lit(x.label).alias("label"), F.lit(x.exact).alias("exact"),
            F.lit(len(x.words.split()) - 1).alias("pairs"), F.lit(x.words).alias("words"),
        )
        for n, x in enumerate(notices)
    ]
    table = spark.range(1).select(F.inline(F.array(*rows)))
    table = table.select("notice", "label", "exact", "pairs", F.posexplode(_pairs(words_of(F.col("words")))).alias("place", "pair"))
    return table.select("notice", "label", "exact", "pairs", "place", "pair.hash", "pair.both")


def scan_licenses(
    docs: DataFrame, notices: list[Notice] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per input row, the notices in its text.

    Columns: ``doc_id``, ``n_words``, ``n_exact`` (places where an exact phrase
    stands), ``first_word`` and ``last_word`` (its first and last start,
    counted from 0), ``exact_labels`` and ``labels`` (sorted arrays) and
    ``score``, the largest share of a notice's word pairs found in order.
    A text that is NULL, empty or without words has counts 0, NULL positions,
    no labels and score 0.  Rows that repeat get equal results.
    """
    notices = PHRASES + NOTICES if notices is None else notices
    rows = id_and_text(docs, id_col, text_col).select("doc_id", F.xxhash64("text").alias("digest"), words_of(F.col("text")).alias("words"))
    # the list of notices is fixed, not taken from the data, so it can be broadcast
    places = F.broadcast(_places(docs.sparkSession, notices))
    masks = [f"found_{i}" for i in range(1 + max(len(n.words.split()) - 2 for n in notices) // PLACES)]
    hits = (
        rows.select("doc_id", "digest", F.posexplode(_pairs(F.col("words"))).alias("position", "pair"))
        .select("doc_id", "digest", "position", "pair.hash", "pair.both")
        .join(places, ["hash", "both"])
    )
    diagonals = hits.groupBy(
        "doc_id", "digest", "notice", "label", "exact", "pairs", (F.col("position") - F.col("place")).alias("start")
    ).agg(*[F.bit_or(F.when(F.floor(F.col("place") / PLACES) == i, F.expr(f"shiftleft(1L, place % {PLACES})"))).alias(m) for i, m in enumerate(masks)])
    near = Window.partitionBy("doc_id", "digest", "notice").orderBy("start").rangeBetween(-DRIFT, DRIFT)

    def total(found: list[Column]) -> Column:
        return reduce(Column.__add__, [F.coalesce(F.bit_count(x), F.lit(0)) for x in found])

    places_found = F.when(F.col("exact"), total([F.col(m) for m in masks])).otherwise(total([F.bit_or(m).over(near) for m in masks]))
    spans = diagonals.withColumn("share", places_found / F.col("pairs"))
    whole = F.col("exact") & (F.col("share") == 1)
    found = spans.groupBy("doc_id", "digest").agg(
        F.count(F.when(whole, 1)).alias("n_exact"),
        F.min(F.when(whole, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(whole, F.col("start"))).cast("long").alias("last_word"),
        F.sort_array(F.collect_set(F.when(whole, F.col("label")))).alias("exact_labels"),
        F.sort_array(F.collect_set(F.when(F.when(F.col("exact"), whole).otherwise(F.col("share") >= SHARE), F.col("label")))).alias("labels"),
        F.max("share").alias("score"),
    )
    counts = rows.select("doc_id", "digest", F.size("words").cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    return counts.join(found, counts.doc_id.eqNullSafe(found.doc_id) & (counts.digest == found.digest), "left").select(
        counts.doc_id,
        "n_words",
        F.coalesce("n_exact", F.lit(0)).cast("long").alias("n_exact"),
        "first_word",
        "last_word",
        F.coalesce("exact_labels", none).alias("exact_labels"),
        F.coalesce("labels", none).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
