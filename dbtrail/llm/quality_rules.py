"""Quality rules whose limits follow the corpus.

Each text is measured (symbols, capitals, repeated passages and lines), the
measures are summed up per language and source in quantile sketches, and a
text is rejected when a measure lies far outside its own group.  Sketches
merge, so a source leans on its language's limits, the more the fewer texts it
has, without a second pass over the texts, and a source with a third of all
rows is one more partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbtrail.llm.common import UPPER, let, stored

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Share of a text's words, letters or lines, and how many of them say nothing
#: about a text, however short: a few symbols, a short name in capitals, one short
#: repeated passage, two repeated lines.
MEASURES = {"symbol_share": 4, "capital_share": 8, "repeat_share": 3 * WINDOW, "dup_line_share": 2}
SPREADS = 3.0  # limit: median + this many times the distance from the median to the upper tenth
BORROWED = 200  # texts' weight that the language's limit has beside a source's own


def _covered(words: Column) -> Column:
    """Words in windows of WINDOW words that occur more than once in the text."""

    def repeated(seen: Column) -> Column:
        """Starts of repeated windows, from (hash, start) in order of hashes."""
        again = F.filter(
            seen, lambda x, i: (x.hash == F.get(seen, i - 1).hash) | (x.hash == F.get(seen, i + 1).hash)
        )
        return F.sort_array(F.transform(again, lambda x: x.start))

    def total(starts: Column) -> Column:
        gaps = F.transform(starts, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda a, g: a + g)

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(w) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(w, i, WINDOW)))

    def count(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(F.sort_array(pairs), lambda seen: let(repeated(seen), total))
        )

    return let(words, lambda w: F.when(F.size(w) > WINDOW, let(windows(w), count)).otherwise(F.lit(0).cast("long")))


def measures(text: Column) -> Column:
    """Counts of one text as a struct; a NULL text counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def without(letters: str) -> Column:
        return F.length(text) - F.length(F.translate(text, letters, ""))

    words = F.filter(F.split(text, r"[ \t\n\x0B\f\r]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    return F.struct(
        let(words, lambda w: F.struct(F.size(w).alias("n"), _covered(w).alias("repeated"))).alias("words"),
        (F.length(text) - without(SPACE)).cast("long").alias("word_chars"),
        without(SYMBOLS).cast("long").alias("n_symbols"),
        without(UPPER).cast("long").alias("n_capitals"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated"))).alias("lines"),
    )


def limits(measured: DataFrame) -> DataFrame:
    """(lang, source, <measure>_limit): how large each measure may be."""
    sketch = {m: F.kll_sketch_agg_double(m) for m in MEASURES}
    groups = measured.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *[s.alias(m) for m, s in sketch.items()])
    groups = stored(groups, "sketches")
    languages = groups.groupBy(F.col("lang").alias("_lang")).agg(*[F.kll_merge_agg_double(m).alias(f"_{m}") for m in MEASURES])
    joined = groups.join(languages, F.col("lang").eqNullSafe(F.col("_lang")))

    def far_out(sketch: str) -> Column:
        middle, high = (F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(q)) for q in (0.5, 0.9))
        return middle + SPREADS * (high - middle)

    def limit(measure: str) -> Column:
        both = F.col("n") * far_out(measure) + BORROWED * far_out(f"_{measure}")
        return (both / (F.col("n") + BORROWED)).alias(f"{measure}_limit")

    return stored(joined.select("lang", "source", *[limit(m) for m in MEASURES]), "limits")


def apply_rules(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", keep: list[str] | None = None
) -> DataFrame:
    """Each input row as struct ``row`` with its counts and the verdict ``kept``.

    ``row`` holds the columns named in ``keep``, all if it is not given.

    ``base_failed`` holds for texts under 20 words and for those with over 30 %
    of their words in repeated passages; they are never kept.  Others are kept
    unless they hold more than their group's share of something and the few
    that ``MEASURES`` allows besides.  Rows with a NULL language or source form
    groups of their own.  NULL texts fail.
    """
    m = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row"),
        F.col(lang_col).cast("string").alias("lang"),
        F.col(source_col).cast("string").alias("source"),
        measures(F.col(text_col)).alias("m"),
    )
    n_words = F.col("m.words.n").cast("long")

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(part / F.when(whole > 0, whole), F.lit(0.0))

    counted = stored(
        m.select(
            "row", "lang", "source", n_words.alias("n_words"), "m.word_chars", "m.n_symbols",
            F.col("m.lines.repeated").cast("long").alias("n_dup_lines"),
            F.col("m.words.repeated").alias("n_repeat_words"),
            share(F.col("m.n_symbols"), F.col("m.word_chars")).alias("symbol_share"),
            share(F.col("m.n_capitals"), F.col("m.word_chars")).alias("capital_share"),
            share(F.col("m.words.repeated"), n_words).alias("repeat_share"),
            share(F.col("m.lines.repeated"), F.col("m.lines.n")).alias("dup_line_share"),
            F.col("m.lines.n").alias("n_lines"),
        ),
        "measured",
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    # failed texts would widen the limits of the others; a group without others needs none
    bounds = limits(counted.filter(~failed)).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    usual = F.lit(True)
    for (measure, allowed), whole in zip(MEASURES.items(), ("word_chars", "word_chars", "n_words", "n_lines"), strict=True):
        usual &= (F.col(measure) - F.col(f"{measure}_limit")) * F.col(whole) < allowed + 0.5  # shares are rounded, counts are not
    return counted.join(bounds, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & usual).alias("kept"), *MEASURES,
    )
