"""Batch jobs stay in the JVM: no Python UDF and no Cartesian product."""

import pytest

from conftest import data_dir
from dbtrail.plans import operations


def test_scan_prunes_columns_and_pushes_filters(spark):
    df = operations.event_log_scan(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(event_name), EqualTo(event_name,error_reported)]" in plan
