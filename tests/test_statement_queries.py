"""Statement-bearing queries equal the same cut done in Python over the raw rows."""

import duckdb

from conftest import data_dir
from dbtrail.plans import performance
from dbtrail.plans import activity
from test_statements import active, recorded


def _rows(sql):
    return duckdb.sql(sql).fetchall()


def test_statement_text_matches_python(spark):
    root = data_dir("sf0.001")
    raw = _rows(
        f"SELECT DISTINCT p.server, p.snapshot_ts, p.session_id, p.stmt_start, p.stmt_end, p.cmd, t.text "
        f"FROM read_parquet('{root}/processes.parquet') p LEFT JOIN read_parquet('{root}/sql_text.parquet') t "
        f"USING (server, sql_handle) WHERE p.ecid = 0 AND NOT regexp_full_match(p.sql_handle, '0x0+')"
    )
    exp = {}
    for server, ts, session, start, end, cmd, text in raw:
        exp[(server, ts, session)] = (None, start == 0 or cmd.strip().upper() == "CREATE INDEX") if text is None else active(text, start, end, cmd.strip().upper())
    got = {(r.server, r.snapshot_ts, r.session_id): (r.statement, r.whole_batch) for r in activity.statement_text(spark, root).collect()}
    assert got == exp


def test_cached_statements_match_python(spark):
    root = data_dir("sf0.001")
    got = {(r.server, r.sql_handle, r.plan_handle, r.start_offset, r.end_offset): r.statement
           for r in performance.cached_query_stats(spark, root).collect()}
    raw = _rows(
        f"SELECT q.server, q.sql_handle, q.plan_handle, q.start_offset, q.end_offset, t.text "
        f"FROM read_parquet('{root}/query_stats.parquet') q JOIN read_parquet('{root}/sql_text.parquet') t USING (server, sql_handle) "
        f"WHERE q.snapshot_ts = (SELECT max(snapshot_ts) FROM read_parquet('{root}/query_stats.parquet') x WHERE x.server = q.server) "
        f"AND NOT t.encrypted AND t.text IS NOT NULL"
    )
    exp = {(s, h, p, a, b): recorded(text, a, b) for s, h, p, a, b, text in raw}
    assert got == exp and got


def test_top_queries_match_sql_and_python(spark):
    root = data_dir("sf0.001")
    got = {tuple(r[:5]): tuple(r) for r in performance.top_queries(spark, root).collect()}
    raw = _rows(f"""
        WITH q AS (SELECT * FROM read_parquet('{root}/query_stats.parquet') x
                   WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM read_parquet('{root}/query_stats.parquet') y WHERE y.server = x.server)),
        r AS (SELECT *, row_number() OVER (PARTITION BY server ORDER BY total_worker_time DESC, sql_handle, plan_handle, start_offset) AS cr,
                        row_number() OVER (PARTITION BY server ORDER BY total_logical_reads DESC, sql_handle, plan_handle, start_offset) AS rr
              FROM q)
        SELECT r.server, r.sql_handle, r.plan_handle, r.start_offset, r.end_offset, c.name, t.text,
               CASE WHEN cr <= 10 THEN cr END, CASE WHEN rr <= 10 THEN rr END, execution_count, total_logical_reads,
               total_worker_time, total_elapsed_time // 1000000,
               CASE WHEN execution_count <> 0 THEN total_logical_reads // execution_count END,
               CASE WHEN execution_count <> 0 THEN total_worker_time // execution_count END,
               CASE WHEN execution_count <> 0 THEN (total_elapsed_time // 1000000) // execution_count END
        FROM r LEFT JOIN read_parquet('{root}/sql_text.parquet') t USING (server, sql_handle)
        LEFT JOIN read_parquet('{root}/database_catalog.parquet') c ON c.server = r.server AND c.database_id = t.database_id
        WHERE cr <= 10 OR rr <= 10""")
    exp = {}
    for row in raw:
        server, handle, plan, start, end, db, text = row[:7]
        exp[(server, handle, plan, start, end)] = (server, handle, plan, start, end, db, recorded(text, start, end), *row[7:])
    assert got == exp and got


def test_running_requests_match_sql_and_python(spark):
    root = data_dir("sf0.001")
    got = {tuple(r[:3]): tuple(r) for r in activity.running_requests(spark, root).collect()}
    raw = _rows(f"""
        WITH p AS (SELECT DISTINCT * FROM read_parquet('{root}/processes.parquet')),
        m AS (SELECT * FROM p WHERE ecid = 0 AND session_id >= 51 AND lower(trim(status)) NOT IN ('sleeping', 'background')),
        th AS (SELECT server, snapshot_ts, session_id, count(DISTINCT ecid) AS threads FROM p GROUP BY ALL),
        wr AS (SELECT server, snapshot_ts, session_id,
                      string_agg(DISTINCT '(' || wait_resource || ')', ',' ORDER BY '(' || wait_resource || ')' COLLATE "C") AS res
               FROM p WHERE wait_resource <> '' AND NOT starts_with(wait_resource, 'exchangeEvent') GROUP BY ALL),
        j AS (SELECT m.*, th.threads, wr.res, t.text,
                     CAST(floor((epoch_us(m.snapshot_ts) - epoch_us(m.last_batch)) / 1000000) AS BIGINT) AS seconds
              FROM m JOIN th USING (server, snapshot_ts, session_id) LEFT JOIN wr USING (server, snapshot_ts, session_id)
              LEFT JOIN read_parquet('{root}/sql_text.parquet') t USING (server, sql_handle))
        SELECT server, snapshot_ts, session_id, threads, seconds, stmt_start, stmt_end, cmd, text, sql_handle, res,
               row_number() OVER (PARTITION BY server, snapshot_ts ORDER BY coalesce(upper(trim(cmd)) = 'WAITFOR', false),
                                  threads DESC, seconds DESC, session_id) AS position
        FROM j""")
    exp = {}
    for server, ts, session, threads, seconds, start, end, cmd, text, handle, res, pos in raw:
        zero = handle.startswith("0x") and set(handle[2:]) == {"0"}
        statement = None if zero or text is None else active(text, start, end, cmd.strip().upper())[0]
        exp[(server, ts, session)] = (server, ts, session, threads, seconds, statement, res, pos)
    assert got == exp and got
