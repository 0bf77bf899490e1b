"""Names with backslashes, blanks before line ends, very long messages and large counters."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dbtrail.functions.numeric import ratio_half_up
from dbtrail.functions.text import name_like, rtrim_blanks
from dbtrail.operators import activity, blocking, catalog, locks
from dbtrail.sources.telemetry import trim_spaces

T = dt.datetime(2026, 3, 2)


def test_patterns_take_backslashes_as_they_are(spark):
    df = spark.createDataFrame([("fleetx\\u7",), ("fleety\\u7",)], "name string")
    assert df.filter(name_like(F.col("name"), "fleetx\\u7")).count() == 1
    assert df.filter(name_like(F.col("name"), "fleetx\\%")).count() == 1


@pytest.mark.parametrize("pattern, escape, names", [
    ("db[1-3]", None, {"db1", "db3"}), ("db[^1-3]", None, {"db4", "db_", "db]"}), ("db[13]", None, {"db1", "db3"}),
    ("db[_]", None, {"db_"}), ("db!_", "!", {"db_"}), ("%[[]x]", None, {"a[x]"}), ("a![x]", "!", {"a[x]"}), ("db[1", None, set()),
    ("l1\nl[2]", None, {"l1\nl2"}), ("d[a-c]_", None, {"db1", "db3", "db4", "db_", "db]"}), ("db[-^]", None, set()), ("D\\[u]", None, {"D\\u"}),
])
def test_patterns_with_character_classes(spark, pattern, escape, names):
    df = spark.createDataFrame([(n,) for n in ("db1", "db3", "db4", "db_", "db]", "a[x]", "l1\nl2", "D\\u", None)], "name string")
    assert {r.name for r in df.filter(name_like(F.col("name"), pattern, escape)).collect()} == names


def test_built_in_logins_are_skipped(spark):
    names = ["NT AUTHORITY\\SYSTEM", "NT SERVICE\\agent", "##policy##", "sa", "##own", "FLEETX\\u7"]
    logins = spark.createDataFrame(
        [("s", i, n, "U", "0x1", False, "master", "english") for i, n in enumerate(names)],
        "server string, principal_id int, name string, type string, sid string, is_disabled boolean, default_database_name string, default_language_name string",
    )
    flags = spark.createDataFrame([], "server string, principal_id int, is_policy_checked boolean, is_expiration_checked boolean")
    assert {r.login_name for r in catalog.login_inventory(logins, flags).collect()} == {"##own", "FLEETX\\u7"}


def test_user_tables_named_like_system_ones_stay(spark):
    names = ["system_settings", "sysmergearticles", "MSpeer_x", "dtproperties", "orders"]
    objects = spark.createDataFrame([("U", n) for n in names], "type string, name string")
    assert {r.name for r in catalog._user_tables(objects).collect()} == {"system_settings", "orders"}


def test_blanks_before_a_line_end_stay(spark):
    row = spark.createDataFrame([(" ab  \n",)], "s string").select(trim_spaces(F.col("s")), rtrim_blanks(F.col("s"))).first()
    assert tuple(row) == ("ab  \n", " ab  \n")


def test_ratios_of_the_largest_counters(spark):
    cases = [(9223372036854775807, 1000), (5, 2), (-5, 2), (1, 3), (2, 3), (7, 0)]
    df = spark.createDataFrame(cases, "n long, d long").select(ratio_half_up(F.col("n"), F.col("d"), 0), ratio_half_up(F.col("n"), F.col("d"), 4))
    got = [tuple(r) for r in df.collect()]
    assert [g[0] for g in got] == [Decimal(9223372036854776), 3, -3, 0, 1, None]
    assert [g[1] for g in got[:5]] == [Decimal("9223372036854775.8070"), Decimal("2.5"), Decimal("-2.5"), Decimal("0.3333"), Decimal("0.6667")]


def test_one_held_lock_counts_once(spark):
    rows = [("s", T, i, 0, 0, 50, "LCK_M_S", "OBJECT: 5:77:0") for i in (61, 62, 63)]
    threads = spark.createDataFrame(
        rows, "server string, snapshot_ts timestamp_ntz, session_id int, ecid int, request_id int, blocked int, wait_type string, wait_resource string"
    )
    held = locks.lock_summary(locks.inferred_locks(threads)).filter("request_status = 'GRANT'").collect()
    assert [(r.session_id, r.lock_count) for r in held] == [(50, 1)]


def test_deltas_of_a_session_recorded_twice(spark):
    later = T + dt.timedelta(minutes=1)
    rows = [("s", T, 60, 0, T, 5, 1, 1), ("s", T, 60, 0, T, 7, 1, 1), ("s", later, 60, 0, T, 9, 1, 1)]
    threads = spark.createDataFrame(
        rows, "server string, snapshot_ts timestamp_ntz, session_id int, ecid int, login_time timestamp_ntz, cpu long, physical_io long, memory_usage long"
    )
    found = activity.request_deltas(threads).filter(F.col("snapshot_ts") == F.lit(later)).collect()
    assert [r.cpu_delta for r in found] == [4]


def test_chains_follow_every_row_of_a_session(spark):
    # session 2 has an idle row in database a and a blocked one in database b
    rows = [(1, 0, "a"), (2, None, "a"), (2, 1, "b"), (3, 2, "a")]
    history = spark.createDataFrame(
        [("s", T, i, 0, 1, d, b, "q", "r", 5, "l") for i, b, d in rows],
        "server string, snapshot_ts timestamp_ntz, session_id int, request_id int, transaction_id long, database_name string, "
        "blocker_session_id int, sql_statement string, wait_resources string, wait_time long, login_name string",
    )
    found = {(r.root_session_id, r.session_id, r.depth) for r in blocking.blocking_chains(history).collect()}
    assert found == {(1, 2, 1), (1, 3, 2), (2, 3, 1)}
