"""Session helpers: recommended settings and shipping the package to executors."""

from __future__ import annotations

import os
import re
import zipfile

from pyspark.sql import SparkSession

from dbtrail.sources.sinks import scratch_dir

_SHIPPED = "spark.dbtrail.pyfiles"

# Settings the jobs are written for: adaptive execution (coalescing small
# shuffle partitions toward the advisory size, splitting skewed ones,
# switching joins to broadcast at run time when a side turns out small) and
# UTC as the session zone.  No job fixes a partition count: on a large
# cluster raise spark.sql.shuffle.partitions (the width of the one shuffle by
# server and snapshot) and let adaptive execution coalesce it.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "dbtrail", **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Make ``dbtrail`` importable by Python workers (pandas state functions).

    Zips the package once per session into the scratch folder and adds it
    with ``addPyFile``.  When the scratch folder is not a mounted path (a URI
    such as ``hdfs://``) nothing is shipped: clusters install the package on
    every node.
    """
    if spark.conf.get(_SHIPPED, None):
        return
    target = re.sub("^file:(//)?", "", scratch_dir(spark, "pyfiles"))
    if "://" in target:
        return  # a shared filesystem: the package is expected to be installed on the nodes
    pkg = os.path.dirname(os.path.abspath(__file__))
    os.makedirs(target, exist_ok=True)
    path = os.path.join(target, "dbtrail.zip")
    with zipfile.ZipFile(path, "w") as zf:
        for dirpath, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    spark.sparkContext.addPyFile(path)
    spark.conf.set(_SHIPPED, path)
