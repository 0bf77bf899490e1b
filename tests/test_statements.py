"""Statement slicing by UTF-16 byte offsets equals the same slicing done in Python."""

from pyspark.sql import functions as F

from dbtrail.functions.text import add_active_statement, add_recorded_statement, bmp_flag

# Made-up batch texts: non-Latin letters, a character outside the BMP, line
# breaks, tabs and control characters.
TEXTS = [
    "SELECT 1;\r\nUPDATE t SET a = 1 WHERE b = 2;",
    "EXEC dbo.proc @x = N'Ünïcödé' -- 注释\n\tSELECT 'x'",
    "SELECT '\U0001F600' AS smile; SELECT 2",
    "DELETE FROM q\x00 WHERE c = '\x07';",
    "",
]
OFFSETS = [(0, -1), (2, 10), (4, 0), (22, 60), (6, 7), (10, 8), (200, 300), (18, 40), (16, -1)]


def _units(text):
    return text.encode("utf-16-le")


def _decode(b):
    return b.decode("utf-16-le", errors="replace")


def recorded(text, start, end, limit=None):
    if text is None:
        return None
    b = _units(text)
    n = len(b) // 2
    end_b = 2 * n if end in (-1, 0) else end
    length = int((end_b - start) / 2) + 1
    if limit is not None:
        length = min(length, limit)
    s = start // 2
    return _decode(b[2 * s: 2 * s + 2 * max(length, 0)])


def active(text, start, end, cmd):
    b = _units(text)
    n = len(b) // 2
    s = start // 2
    e = n if end in (-1, 0) else end // 2
    mid = 1 <= s < n and _decode(b[2 * s - 2: 2 * s + 2]).isalnum() and len(_decode(b[2 * s - 2: 2 * s + 2])) == 2
    whole = start == 0 or cmd == "CREATE INDEX" or e > n or mid
    piece = text if whole else _decode(b[2 * s: 2 * (e + 1)])
    piece = piece.replace("\x00", "")
    piece = "".join("?" if (ord(c) < 32 and c not in "\t\r\n") else c for c in piece)
    return piece, whole


def test_recorded_statement(spark):
    rows = [(t, s, e) for t in TEXTS for s, e in OFFSETS] + [(None, 0, -1)]
    df = spark.createDataFrame(rows, "text string, s int, e int").withColumn("bmp", bmp_flag(F.col("text")))
    for flag in (None, "bmp"):
        got = add_recorded_statement(df, "text", "s", "e", "out", 8, bmp=flag).collect()
        for r in got:
            assert r.out == recorded(r.text, r.s, r.e, 8), (flag, r.text, r.s, r.e)
        got = add_recorded_statement(df, "text", "s", "e", "out", bmp=flag).collect()
        for r in got:
            assert r.out == recorded(r.text, r.s, r.e), (flag, r.text, r.s, r.e)


def test_active_statement(spark):
    rows = [(t, s, e, c) for t in TEXTS for s, e in OFFSETS for c in ("SELECT", "CREATE INDEX")]
    df = spark.createDataFrame(rows, "text string, s int, e int, cmd string").withColumn("bmp", bmp_flag(F.col("text")))
    for flag in (None, "bmp"):
        for r in add_active_statement(df, "text", "s", "e", "cmd", bmp=flag).collect():
            assert (r.statement, r.whole_batch) == active(r.text, r.s, r.e, r.cmd), (flag, r.text, r.s, r.e, r.cmd)


def test_missing_text_gives_null_statement(spark):
    df = spark.createDataFrame([(None, 4, 10, "SELECT")], "text string, s int, e int, cmd string")
    r = add_active_statement(df, "text", "s", "e", "cmd").select("statement", "whole_batch").first()
    assert r.statement is None and r.whole_batch is False
    assert add_recorded_statement(df, "text", "s", "e", "o").select(F.col("o")).first().o is None
