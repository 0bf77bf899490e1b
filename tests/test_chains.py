"""Blocked-session counts equal a plain graph search on random snapshots."""

import datetime as dt
import random
import time
from dbtrail.operators.activity import include_blockers
from dbtrail.operators.blocking import blocked_session_counts
from dbtrail.sources.schemas import SCHEMAS

COLS = [f.split()[0] for f in SCHEMAS["processes"].split(", ")]


def _row(server, ts, session, blocked, ecid=0, host_process="1"):
    r = dict.fromkeys(COLS)
    r.update(
        server=server, snapshot_ts=ts, session_id=session, ecid=ecid, request_id=0, blocked=blocked,
        database_id=5, open_tran=0, stmt_start=0, stmt_end=-1, status="running", cmd="SELECT",
        sql_handle="0x00", host_process=host_process, login_name="u", wait_time=0, cpu=0,
        physical_io=0, memory_usage=0, login_time=ts, last_batch=ts, wait_resource="",
    )
    return tuple(r[c] for c in COLS)


def _random_snapshots(seed):
    rnd = random.Random(seed)
    rows = []
    for k in range(12):
        server = f"srv{k % 3}"
        ts = dt.datetime(2026, 3, 2, 0, k)
        n = rnd.randint(1, 9)
        for s in range(51, 51 + n):
            roll = rnd.random()
            blocked = 0 if roll < 0.35 else (s if roll < 0.45 else rnd.randint(51, 51 + n + 1))
            rows.append(_row(server, ts, s, blocked))
            if rnd.random() < 0.15:
                rows.append(_row(server, ts, s, blocked))  # exact repeat of the row
            if rnd.random() < 0.1:
                rows.append(_row(server, ts, s, blocked, ecid=1))  # a parallel thread
    return rows


def _expected(rows):
    edges, sessions = {}, set()
    for r in set(rows):
        rec = dict(zip(COLS, r))
        if rec["ecid"] != 0:
            continue
        key = (rec["server"], rec["snapshot_ts"])
        sessions.add((*key, rec["session_id"]))
        if rec["blocked"] > 0 and rec["blocked"] != rec["session_id"]:
            edges.setdefault(key, {}).setdefault(rec["session_id"], set()).add(rec["blocked"])
    out = {}
    for server, ts, s in sessions:
        g = edges.get((server, ts), {})
        count = 0
        for v in g:
            seen, front = set(), [v]
            while front:
                nxt = []
                for x in front:
                    for b in g.get(x, ()):
                        if b not in seen and b != v:
                            seen.add(b)
                            nxt.append(b)
                front = nxt
            count += s in seen
        out[(server, ts, s)] = count
    return out


def test_counts_match_graph_search(spark):
    for seed in range(3):
        rows = _random_snapshots(seed)
        df = spark.createDataFrame(rows, SCHEMAS["processes"])
        got = {(r.server, r.snapshot_ts, r.session_id): r.blocked_session_count for r in blocked_session_counts(df).collect()}
        assert got == _expected(rows)


def test_counts_do_not_depend_on_other_servers(spark):
    rows = _random_snapshots(7)
    both = blocked_session_counts(spark.createDataFrame(rows, SCHEMAS["processes"]))
    alone = blocked_session_counts(spark.createDataFrame([r for r in rows if r[0] == "srv0"], SCHEMAS["processes"]))
    assert sorted(both.filter("server = 'srv0'").collect()) == sorted(alone.collect())


def test_cycle_members_count_each_other_not_themselves(spark):
    ts = dt.datetime(2026, 3, 2)
    rows = [_row("a", ts, 60, 61), _row("a", ts, 61, 62), _row("a", ts, 62, 60), _row("a", ts, 63, 60)]
    got = {r.session_id: r.blocked_session_count for r in blocked_session_counts(spark.createDataFrame(rows, SCHEMAS["processes"])).collect()}
    assert got == {60: 3, 61: 3, 62: 3, 63: 0}


def test_blockers_of_selected_sessions_are_added(spark):
    ts = dt.datetime(2026, 3, 2)
    # session 70 is a system-like session without host process, so the filter drops it
    rows = [_row("a", ts, 70, 0, host_process=None), _row("a", ts, 71, 70), _row("a", ts, 72, 71), _row("a", ts, 73, 0)]
    got = {(r.session_id, r.is_selected) for r in include_blockers(spark.createDataFrame(rows, SCHEMAS["processes"])).collect()}
    assert got == {(70, False), (71, True), (72, True), (73, True)}
