"""Locks: what each request holds and awaits, and what those locks are on.

Lock snapshots list every lock.  Fleets that export only thread snapshots can
infer some (:func:`inferred_locks`): a thread in a lock wait
(``LCK_M_<mode>``) names the resource it wants, in shapes such as
``KEY: db:hobt (hash)`` or ``PAGE: db:file:page``, and the session that blocks
it holds that resource.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbtrail.functions.resources import page_class
from dbtrail.operators.common import S, distinct_by_snapshot, is_blocked
from dbtrail.sources.schemas import SCHEMAS

REQUEST = [*S, "session_id", "request_id"]

_KEY = r"^KEY: (\d+):(\d+) \(([0-9a-fA-F]+)\)"
_OBJECT = r"^OBJECT: (\d+):(\d+):(\d+)"
_PAGE = r"^PAGE: (\d+):(\d+):(\d+)"
_RID = r"^RID: (\d+):(\d+):(\d+):(\d+)"
_APP = r"^APPLICATION: (\d+):(\d+:\[.*\]:\(\w+\))"
_META = r"^METADATA: database_id = (\d+) (\w+)\(([^)]*)\)"


def _x(col: Column, pattern: str, i: int, cast: str | None = None) -> Column:
    v = F.when(F.regexp_like(col, F.lit(pattern)), F.regexp_extract(col, pattern, i))
    return v.try_cast(cast) if cast else v


def application_lock(description: Column) -> Column:
    """Name of an application lock, which stands in brackets: ``0:[name]:(hash)``."""
    return _x(description, r"^\d+:\[(.*)\]", 1)


def lock_resource(wait_resource: Column) -> Column:
    """Struct of the lock resource a wait-resource text names (NULL fields
    where a shape does not carry them)."""
    r = F.trim(wait_resource)
    kind = F.nullif(F.regexp_extract(r, r"^(KEY|OBJECT|PAGE|RID|METADATA|APPLICATION):", 1), F.lit(""))
    db = F.coalesce(
        _x(r, _KEY, 1, "int"), _x(r, _OBJECT, 1, "int"), _x(r, _PAGE, 1, "int"),
        _x(r, _RID, 1, "int"), _x(r, _META, 1, "int"), _x(r, _APP, 1, "int"),
    )
    page = F.coalesce(_x(r, _PAGE, 3, "bigint"), _x(r, _RID, 3, "bigint"))
    return F.struct(
        kind.alias("resource_type"),
        db.alias("database_id"),
        _x(r, _OBJECT, 2, "bigint").alias("object_id"),
        _x(r, _KEY, 2, "bigint").alias("hobt_id"),
        F.coalesce(_x(r, _PAGE, 2, "int"), _x(r, _RID, 2, "int")).alias("file_id"),
        page.alias("page_id"),
        _x(r, _RID, 4, "int").alias("slot"),
        _x(r, _KEY, 3).alias("key_hash"),
        F.when(kind == "METADATA", F.concat(_x(r, _META, 2), F.lit("("), _x(r, _META, 3), F.lit(")"))).alias(
            "subresource"
        ),
        page_class(page).alias("page_class"),
        application_lock(_x(r, _APP, 2)).alias("application_lock"),
    )


def lock_mode(wait_type: Column) -> Column:
    """Requested mode of a lock wait: ``LCK_M_SCH_M`` gives ``SCH_M``."""
    return F.nullif(F.regexp_extract(wait_type, r"^LCK_M_(\w+)$", 1), F.lit(""))


def inferred_locks(processes: DataFrame) -> DataFrame:
    """Locks in the shape of the lock snapshots, read from lock waits: one per
    waiting thread, and one that the blocker holds, however many wait for it."""
    rows = distinct_by_snapshot(
        processes.filter(F.col("wait_type").startswith("LCK_M_")).select(
            *S, "session_id", "ecid", "request_id", "blocked", "wait_type", "wait_resource"
        )
    )
    res, text = lock_resource(F.col("wait_resource")), F.trim("wait_resource")
    kind = res["resource_type"]
    resource = [
        kind.alias("resource_type"),
        F.coalesce(_x(text, _META, 2), F.lit("")).alias("resource_subtype"),
        res["database_id"].alias("database_id"),
        F.coalesce(
            _x(text, _META, 3), _x(text, _APP, 2), res["key_hash"],
            F.when(kind.isin("PAGE", "RID"), F.concat_ws(":", res["file_id"], res["page_id"], res["slot"])), F.lit(""),
        ).alias("resource_description"),
        F.coalesce(res["object_id"], res["hobt_id"], F.lit(0)).alias("entity_id"),
    ]
    waits = rows.select(
        *REQUEST, *resource, lock_mode(F.col("wait_type")).alias("request_mode"), F.lit("WAIT").alias("request_status")
    )
    held = rows.filter(is_blocked(F.col("session_id"), F.col("blocked"))).select(
        *S,
        F.col("blocked").alias("session_id"),
        F.lit(None).cast("int").alias("request_id"),
        *resource,
        F.lit(None).cast("string").alias("request_mode"),
        F.lit("GRANT").alias("request_status"),
    ).distinct()
    return waits.unionByName(held)


def lock_summary(locks: DataFrame) -> DataFrame:
    """Number of locks per request, database, object and lock kind.

    Keys, pages and rows of one heap or index count together; pages are told
    apart by file and class (allocation maps or data).
    """
    kind, text = F.col("resource_type"), F.rtrim("resource_description")
    entity = F.nullif(F.col("entity_id"), F.lit(0))
    file_page = r"^(\d+):(\d+)"
    on_page = kind.isin("PAGE", "RID")

    def number(name: str) -> Column:
        return F.when(kind == "METADATA", _x(text, rf"(?:^|\W){name} = (-?\d+)", 1, "bigint"))

    what = [
        "resource_type",
        "resource_subtype",
        "database_id",
        F.coalesce(F.when(kind == "OBJECT", entity), number("object_id")).alias("object_id"),
        F.when(kind.isin("KEY", "PAGE", "RID"), entity).alias("hobt_id"),
        number("schema_id").alias("schema_id"),
        F.when(on_page, _x(text, file_page, 1, "int")).alias("file_id"),
        F.when(on_page, page_class(_x(text, file_page, 2, "bigint"))).alias("page_class"),
        F.when(kind == "APPLICATION", application_lock(text)).alias("application_lock"),
    ]
    return locks.groupBy(*REQUEST, *what, "request_mode", "request_status").agg(F.count(F.lit(1)).alias("lock_count"))


def name_objects(
    rows: DataFrame, database_catalog: DataFrame, objects: DataFrame, recorded: str | None = None
) -> DataFrame:
    """Add database, schema and object name and the index id (0: a heap) to
    rows that carry an object, a heap or index, or a page.

    Where these do not lead to an object, the object id in column
    ``recorded`` stands in.  Names that the catalogs lack stay NULL.
    """
    dbs = database_catalog.select("server", "database_id", F.col("name").alias("database_name")).dropDuplicates(
        ["server", "database_id"]
    )
    key = ["server", "database_id", "_kind", "_file", "_id"]
    known = objects.select(
        "server", "database_id", F.col("resource_type").alias("_kind"), F.col("file_id").alias("_file"),
        F.col("resource_id").alias("_id"), F.col("object_id").cast("bigint").alias("_object"), "index_id", "schema_name", "object_name",
    ).dropDuplicates(key)
    page = F.col("page_id") if "page_id" in rows.columns else F.lit(None).cast("bigint")
    has_object, has_hobt = F.col("object_id").isNotNull(), F.col("hobt_id").isNotNull()
    keyed = rows.withColumns({
        "_kind": F.when(has_object, "OBJECT").when(has_hobt, "HOBT").when(page.isNotNull(), "PAGE"),
        "_file": F.when(has_object | has_hobt, 0).otherwise(F.col("file_id")),
        "_id": F.coalesce("object_id", "hobt_id", page),
    })
    named = keyed.join(known, key, "left").join(dbs, ["server", "database_id"], "left")
    named = named.withColumn("object_id", F.coalesce("object_id", "_object"))
    if recorded:
        by_id = known.filter("_kind = 'OBJECT'").select(
            "server", "database_id", F.col("_id").alias("_stand_in"), F.col("schema_name").alias("_schema"), F.col("object_name").alias("_name")
        )
        named = named.withColumn("_stand_in", F.when(F.col("object_id").isNull(), F.col(recorded).cast("bigint")))
        named = named.join(by_id, ["server", "database_id", "_stand_in"], "left").withColumns({
            "object_id": F.coalesce("object_id", "_stand_in"),
            "schema_name": F.coalesce("schema_name", "_schema"),
            "object_name": F.coalesce("object_name", "_name"),
        })
    return named.select(
        *rows.columns, "database_name", "schema_name", "object_name", "index_id"
    )


def lock_object_names(locks: DataFrame, database_catalog: DataFrame, objects: DataFrame) -> DataFrame:
    """The lock summary with the names of the locked databases, schemas and
    objects, and the id of the locked index."""
    return name_objects(lock_summary(locks), database_catalog, objects)


def nested_locks(locks: DataFrame, database_catalog: DataFrame, objects: DataFrame | None = None) -> DataFrame:
    """One JSON document per request: databases, the objects within them and
    their locks with mode, status and count, every list sorted.  Without an
    object catalog, objects carry ids only."""
    summary = lock_summary(locks)
    if objects is None:
        objects = locks.sparkSession.createDataFrame([], SCHEMAS["objects"])
    named = name_objects(summary, database_catalog, objects)
    lock = F.struct(
        F.col("resource_type").alias("type"),
        F.coalesce(F.col("application_lock"), F.nullif("resource_subtype", F.lit("")), F.col("page_class")).alias("detail"),
        "index_id",
        F.col("request_mode").alias("mode"),
        F.col("request_status").alias("status"),
        F.col("lock_count").alias("count"),
    )
    entity = F.coalesce(F.col("object_id"), F.col("hobt_id"))
    per_object = named.groupBy(
        *REQUEST, "database_id", "database_name", "schema_name", "object_name", entity.alias("entity_id")
    ).agg(F.array_sort(F.collect_list(lock)).alias("locks"))
    obj = F.struct("schema_name", "object_name", "entity_id", "locks")
    per_db = per_object.groupBy(*REQUEST, "database_id", "database_name").agg(
        F.array_sort(F.collect_list(obj)).alias("objects")
    )
    db = F.struct(
        F.coalesce(F.col("database_name"), F.lit("(null)")).alias("database"), F.col("database_id"), F.col("objects")
    )
    return per_db.groupBy(*REQUEST).agg(F.to_json(F.array_sort(F.collect_list(db))).alias("locks"))


def blocked_object_info(
    processes: DataFrame, blocking_history: DataFrame, database_catalog: DataFrame, objects: DataFrame
) -> DataFrame:
    """For every lock wait of a blocked request: the lock type, database,
    object, heap or index, file and page, metadata resource or application
    lock.  Where the wait does not lead to an object, the object id that the
    blocking recorder stored for the same sample stands in."""
    waits = distinct_by_snapshot(
        processes.filter(
            F.col("wait_type").startswith("LCK_M_") & is_blocked(F.col("session_id"), F.col("blocked"))
        ).select(*REQUEST, "ecid", "blocked", "wait_type", "wait_resource")
    )
    res = lock_resource(F.col("wait_resource"))
    waits = waits.select("*", res.alias("_res")).select(
        *REQUEST,
        "ecid",
        F.col("blocked").alias("blocking_session_id"),
        lock_mode(F.col("wait_type")).alias("request_mode"),
        F.col("_res.resource_type").alias("lock_type"),
        *[f"_res.{c}" for c in ("database_id", "object_id", "hobt_id", "file_id", "page_id")],
        F.col("_res.subresource").alias("metadata_resource"),
        "_res.application_lock",
    )
    recorded = (
        blocking_history.filter(F.col("object_id").isNotNull())
        .groupBy(*S, "session_id")
        .agg(F.min("object_id").alias("_recorded"))
    )
    waits = waits.join(recorded, [*S, "session_id"], "left")
    return name_objects(waits, database_catalog, objects, "_recorded").drop("_recorded")
