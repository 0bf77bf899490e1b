"""Parsing of wait resources, lock descriptions and page numbers.

All of these are column expressions (regexp + try_cast), so they stay inside
whole-stage code generation and never move rows into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Allocation-page intervals of the data-file layout: a PFS page every 8,088
# pages, GAM/SGAM/DCM/BCM pages every 511,232 pages (one GAM interval).
PFS_INTERVAL = 8088
GAM_INTERVAL = 511232


def page_class(page: Column, full: bool = True) -> Column:
    """Class of an allocation page; first match wins, NULL page gives NULL.

    With ``full`` the classes are PFS, GAM, SGAM, DCM, BCM and ``*``; without
    it only PFS, GAM and SGAM are told apart and the rest is ``Other``.
    """
    c = (
        F.when((page == 1) | (page % PFS_INTERVAL == 0), "PFS")
        .when((page == 2) | (page % GAM_INTERVAL == 0), "GAM")
        .when((page == 3) | ((page - 1) % GAM_INTERVAL == 0), "SGAM")
    )
    if full:
        c = c.when((page - 6) % GAM_INTERVAL == 0, "DCM").when((page - 7) % GAM_INTERVAL == 0, "BCM")
        return F.when(page.isNotNull(), c.otherwise("*"))
    return F.when(page.isNotNull(), c.otherwise("Other"))


_PAGE_RESOURCE = r"^(\d+):(\d+):(\d+)$"


def page_resource(wait_resource: Column) -> Column:
    """Struct (db, file, page) when a wait resource is ``d:f:p``, else NULL."""
    ok = F.regexp_like(wait_resource, F.lit(_PAGE_RESOURCE))
    db, file, page = (F.regexp_extract(wait_resource, _PAGE_RESOURCE, i) for i in (1, 2, 3))
    return F.when(
        ok,
        F.struct(
            db.try_cast("int").alias("db"),
            file.try_cast("int").alias("file"),
            page.try_cast("bigint").alias("page"),
        ),
    )


def lock_value(text: Column, key: str) -> Column:
    """Value of the first ``key=`` anywhere in a lock description.

    The value runs to the next space, ``)`` or the end of the text.  A
    missing key gives NULL.  Keys are matched exactly, case-sensitively.
    """
    return F.when(
        F.instr(text, f"{key}=") > 0,
        F.regexp_extract(text, "(?s)" + key.replace(".", r"\.") + r"=([^ )]*)", 1),
    )


def lock_kind(text: Column) -> Column:
    """The word right after the first '(' of a lock description."""
    return F.nullif(F.regexp_extract(text, r"^[^(]*\(\s*(\w+)", 1), F.lit(""))


def parse_lock_description(text: Column) -> list[Column]:
    """Lock kind and ids of a recorded ``(keylock hobtid=… dbid=…)`` list."""
    return [
        lock_kind(text).alias("lock_kind"),
        lock_value(text, "dbid").try_cast("int").alias("dbid"),
        lock_value(text, "hobtid").try_cast("bigint").alias("hobt_id"),
        lock_value(text, "objid").try_cast("bigint").alias("object_id"),
        lock_value(text, "fileid").try_cast("int").alias("file_id"),
        lock_value(text, "pageid").try_cast("bigint").alias("page_id"),
        lock_value(text, "subresource").alias("subresource"),
    ]


def parallel_node(wait_resource: Column) -> Column:
    """``nodeId=n`` of a parallel-exchange wait resource, else NULL."""
    return F.nullif(F.regexp_extract(wait_resource, r"nodeId=(\d+)", 1), F.lit(""))
