"""Text expressions shared by the session, blocking and query-statistics jobs.

Statement offsets reported by the server are byte offsets into the batch text
encoded as UTF-16, so slicing is done on ``encode(text, 'UTF-16LE')`` rather
than on Spark's code-point strings; a character outside the Basic
Multilingual Plane then counts as two units, as it does on the server.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def idiv(a: Column, b) -> Column:
    """Integer division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", a, b if isinstance(b, Column) else F.lit(b))


def rtrim_blanks(col: Column) -> Column:
    """Remove trailing U+0020 padding (program names, job names)."""
    return F.rtrim(col)


def _as_regex(pattern: str, escape: str | None) -> str | None:
    """The regular expression of a LIKE pattern, None if nothing can match it."""
    out, i = "", 0
    while i < len(pattern):
        c = pattern[i]
        if c == escape and i + 1 < len(pattern):
            out += re.escape(pattern[i + 1])
            i += 2
        elif c == "[":
            end = pattern.find("]", i + 1)
            inner = pattern[i + 1 : end]
            negated = inner.startswith("^")
            parts = re.findall(r"(?s)(.)-(.)|(.)", inner[negated:])
            if end < 0 or not parts:
                return None
            members = (f"{re.escape(a)}-{re.escape(b)}" if a else f"\\{one}" if one in "[]^-&\\" else re.escape(one) for a, b, one in parts)
            out += f"[{'^' * negated}{''.join(members)}]"
            i = end + 1
        else:
            out += {"%": ".*", "_": "."}.get(c, re.escape(c))
            i += 1
    return out


def name_like(col: Column, pattern: str, escape: str | None = None) -> Column:
    """LIKE as database servers match names.

    ``%`` is any text and ``_`` any character; ``[abc]`` and ``[a-f]`` are one
    of some characters and ``[^x]`` any other one.  ``escape`` takes the
    meaning from the character behind it.  A backslash is part of the name,
    as in ``DOMAIN\\user``.  A bracket that is never closed matches nothing.
    """
    if escape is None and "[" not in pattern:
        return col.like(pattern.replace("\\", "\\\\"))
    regex = _as_regex(pattern, escape)
    return F.lit(False) if regex is None else F.regexp_like(col, F.lit(rf"\A(?s:{regex})\z"))


def norm_status(col: Column) -> Column:
    """Status as collected is blank-padded and sometimes upper case."""
    return F.lower(F.trim(col))


def is_zero_handle(col: Column) -> Column:
    """A handle of all zeros means the session runs nothing."""
    return F.regexp_like(col, F.lit(r"^0x0+$"))


def utf16(text: Column) -> Column:
    return F.encode(text, "UTF-16LE")


def _replacement_le() -> Column:
    return F.unhex(F.lit("FDFF"))


def _high_byte_in(b: Column, pos: Column, lo: int, hi: int) -> Column:
    byte = b.substr(pos, F.lit(1))
    return (byte >= F.lit(bytes([lo]))) & (byte <= F.lit(bytes([hi])))


def decode_utf16(b: Column) -> Column:
    """Decode UTF-16LE bytes; a surrogate half cut off at either end becomes
    U+FFFD instead of failing the task.  ``b`` should be a column reference:
    it is read several times."""
    size = F.octet_length(b)
    starts_low = (size >= 2) & _high_byte_in(b, F.lit(2), 0xDC, 0xDF)
    ends_high = (size >= 2) & _high_byte_in(b, size, 0xD8, 0xDB)
    inner = b.substr(F.when(starts_low, 3).otherwise(1), size)
    fixed = F.concat(
        F.when(starts_low, _replacement_le()).otherwise(F.lit(b"")),
        F.when(ends_high, inner.substr(F.lit(1), F.octet_length(inner) - 2)).otherwise(inner),
        F.when(ends_high, _replacement_le()).otherwise(F.lit(b"")),
    )
    return F.decode(fixed, "UTF-16LE")


def slice_units(b: Column, start_unit: Column, n_units: Column) -> Column:
    """Bytes of ``n_units`` UTF-16 units from 0-based unit ``start_unit``,
    clipped like a slice (past the end or a negative length: empty)."""
    nbytes = (F.greatest(n_units, F.lit(0)) * 2).cast("int")
    pos = (F.greatest(start_unit, F.lit(0)) * 2 + 1).cast("int")
    return b.substr(pos, nbytes)


def scrub_control_chars(col: Column) -> Column:
    """Drop NUL and turn other C0 controls except tab, CR and LF into '?'."""
    no_nul = F.regexp_replace(col, "\u0000", "")
    return F.regexp_replace(no_nul, "[\u0001-\u0008\u000b\u000c\u000e-\u001f]", "?")


def _tmp(df: DataFrame, prefix: str) -> list[str]:
    return [c for c in df.columns if c.startswith(prefix)]


def bmp_flag(text: Column) -> Column:
    """True when a text has no character outside the Basic Multilingual
    Plane, so that its UTF-16 units and its characters coincide.  Compute it
    once per batch text (on the text table), not once per session row."""
    return F.length(text) * 2 == F.octet_length(utf16(text))


def add_recorded_statement(
    df: DataFrame, text: str, start: str, end: str, out: str, max_units: int | None = None, bmp: str | None = None
) -> DataFrame:
    """Add the statement cut from its batch by UTF-16 byte offsets.

    Starts at unit ``start/2`` and runs ``(end - start)/2 + 1`` units, where
    an end of -1 or 0 stands for the end of the batch; clipped to the text
    and then to ``max_units``.  NULL without text.  Each step is its own
    column, so no step is recomputed.  With ``bmp`` (a column of
    :func:`bmp_flag`) texts whose units are characters are cut as strings
    and only the others are encoded to UTF-16.
    """
    t = F.col(text)
    fast = F.coalesce(F.col(bmp), F.lit(False)) if bmp else F.lit(False)
    df = df.withColumn("_rs_fast", fast)
    df = df.withColumn("_rs_b", F.when(~F.col("_rs_fast"), utf16(t)))
    df = df.withColumn(
        "_rs_n", F.when(F.col("_rs_fast"), F.length(t)).otherwise(idiv(F.octet_length("_rs_b"), 2))
    )
    end_bytes = F.when(F.col(end).isin(-1, 0), F.col("_rs_n") * 2).otherwise(F.col(end))
    n_units = idiv(end_bytes - F.col(start), 2) + 1
    if max_units is not None:
        n_units = F.least(n_units, F.lit(max_units))
    df = df.withColumn("_rs_len", F.greatest(n_units, F.lit(0)).cast("int"))
    df = df.withColumn("_rs_s", F.greatest(idiv(F.col(start), 2), F.lit(0)).cast("int"))
    df = df.withColumn("_rs_cut", F.when(~F.col("_rs_fast"), slice_units(F.col("_rs_b"), F.col("_rs_s"), F.col("_rs_len"))))
    df = df.withColumn(
        out,
        F.when(F.col("_rs_fast"), t.substr(F.col("_rs_s") + 1, F.col("_rs_len"))).otherwise(decode_utf16(F.col("_rs_cut"))),
    )
    return df.drop(*_tmp(df, "_rs_"))


def add_active_statement(
    df: DataFrame,
    text: str,
    start: str,
    end: str,
    cmd: str,
    out: str = "statement",
    whole_out: str = "whole_batch",
    bmp: str | None = None,
) -> DataFrame:
    """Add the running statement and whether the whole batch was returned.

    Units ``s = start/2`` through ``e = end/2`` (or the text length for an
    end of -1 or 0) are cut out; the whole batch is returned when the start
    is 0, the end overruns the text, the cut falls inside a word, or the
    command is an index build.  Control characters are scrubbed either way.
    ``bmp`` works as in :func:`add_recorded_statement`.
    """
    t = F.col(text)
    fast = F.coalesce(F.col(bmp), F.lit(False)) if bmp else F.lit(False)
    df = df.withColumn("_as_fast", fast)
    df = df.withColumn("_as_b", F.when(~F.col("_as_fast"), utf16(t)))
    df = df.withColumn(
        "_as_n", F.when(F.col("_as_fast"), F.length(t)).otherwise(idiv(F.octet_length("_as_b"), 2))
    )
    df = df.withColumn("_as_s", idiv(F.col(start), 2))
    df = df.withColumn(
        "_as_e", F.when(F.col(end).isin(-1, 0), F.col("_as_n")).otherwise(idiv(F.col(end), 2))
    )
    pair_start = F.greatest(F.col("_as_s") - 1, F.lit(0)).cast("int")
    df = df.withColumn(
        "_as_pair",
        F.when(F.col("_as_fast"), t.substr(pair_start + 1, F.lit(2))).otherwise(
            decode_utf16(slice_units(F.col("_as_b"), F.col("_as_s") - 1, F.lit(2)))
        ),
    )
    word = r"^[\p{L}\p{N}]{2}$"
    mid_word = (F.col("_as_s") >= 1) & (F.col("_as_s") < F.col("_as_n")) & F.regexp_like(F.col("_as_pair"), F.lit(word))
    has_text = t.isNotNull()
    whole = (
        F.coalesce(F.col(start) == 0, F.lit(False))
        | F.coalesce(F.upper(F.trim(F.col(cmd))) == "CREATE INDEX", F.lit(False))
        | (has_text & F.coalesce((F.col("_as_e") > F.col("_as_n")) | mid_word, F.lit(False)))
    )
    df = df.withColumn(whole_out, whole)
    length = F.greatest(F.col("_as_e") - F.col("_as_s") + 1, F.lit(0)).cast("int")
    start_unit = F.greatest(F.col("_as_s"), F.lit(0)).cast("int")
    cut = F.when(F.col("_as_fast"), t.substr(start_unit + 1, length)).otherwise(
        decode_utf16(slice_units(F.col("_as_b"), F.col("_as_s"), F.col("_as_e") - F.col("_as_s") + 1))
    )
    df = df.withColumn("_as_piece", F.when(F.col(whole_out), t).otherwise(cut))
    df = df.withColumn(out, scrub_control_chars(F.col("_as_piece")))
    return df.drop(*_tmp(df, "_as_"))
