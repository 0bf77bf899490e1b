"""Catalog and permission audits across the fleet.

Each audit is a few joins of catalog tables exported per server (and per
database for database-level catalogs).  Catalogs are keyed by ``server`` and
``database_id``; ids are meaningful only inside those keys, so every join
carries them.  Catalog tables are small next to the telemetry, and the joins
are left to adaptive execution, which broadcasts a side only once its
measured size is under the broadcast threshold.

Expected inputs (column names as exported from the server catalogs):

* ``server_principals``: server, principal_id, name, type, sid, is_disabled,
  default_database_name, default_language_name
* ``sql_logins``: server, principal_id, is_policy_checked, is_expiration_checked
* ``database_principals``: server, database_id, principal_id, name, type, sid,
  default_schema_name, owning_principal_id
* ``server_role_members`` / ``database_role_members``: [database_id,]
  role_principal_id, member_principal_id
* ``server_permissions`` / ``database_permissions``: [database_id,] class,
  major_id, minor_id, grantee_principal_id, grantor_principal_id,
  permission_name, state
* ``objects``: server, database_id, object_id, schema_id, name, type, parent_object_id
* ``schemas``: server, database_id, schema_id, name
* ``columns``: server, database_id, object_id, column_id, name, type_name,
  max_length, precision, scale, is_nullable, is_identity, default_definition
* ``key_columns``: server, database_id, object_id, index_id, key_ordinal,
  column_id, is_descending, is_included, is_primary_key, is_unique, index_name,
  index_type
* ``check_constraints`` / ``default_constraints``: server, database_id,
  object_id (constraint), parent_object_id, parent_column_id, name, definition
* ``stats`` / ``stats_columns``: server, database_id, object_id, stats_id, name,
  auto_created, user_created, no_recompute, has_filter, filter_definition,
  last_updated / stats_column_id, column_id
* ``certificates``: server, database_id, certificate_id, name, sid, expiry_date
* ``index_usage``: server, database_id, object_id, index_id, user_seeks,
  user_scans, user_lookups, user_updates
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbtrail.functions.text import name_like

D = ["server", "database_id"]

# Permission states: G grant, D deny, R revoke, W grant with grant option.
STATE_NAMES = {"G": "GRANT", "D": "DENY", "R": "REVOKE", "W": "GRANT_WITH_GRANT_OPTION"}

# Principals every server or database has; they are not listed as logins.
BUILTIN_LOGIN_PATTERNS = ("##%##", "NT AUTHORITY\\%", "NT SERVICE\\%", "sa")

# Tables kept out of table definitions: tooling and replication metadata.
TOOL_TABLE_PATTERNS = ("sysmerge%", "MS%", "dtproperties")


def _state(col):
    m = F.create_map(*[F.lit(x) for kv in STATE_NAMES.items() for x in kv])
    return F.coalesce(F.try_element_at(m, col), col)


def _names(principals: DataFrame, prefix: str, keys: list[str]) -> DataFrame:
    return principals.select(
        *keys,
        F.col("principal_id").alias(f"{prefix}_id"),
        F.col("name").alias(f"{prefix}_name"),
        F.col("type").alias(f"{prefix}_type"),
    )


def object_permissions(
    permissions: DataFrame,
    objects: DataFrame,
    schemas: DataFrame,
    principals: DataFrame,
    exclude_internal: bool = True,
) -> DataFrame:
    """Grants and denies on objects (class 1) per schema, object and grantee."""
    perms = permissions.filter(F.col("class") == 1)
    objs = objects.select(*D, F.col("object_id").alias("major_id"), F.col("name").alias("object_name"),
                          F.col("type").alias("object_type"), "schema_id")
    if exclude_internal:
        objs = objs.filter(~F.col("object_type").isin("S", "IT"))
    sch = schemas.select(*D, "schema_id", F.col("name").alias("schema_name"))
    grantee = _names(principals, "grantee", D).withColumnRenamed("grantee_id", "grantee_principal_id")
    return (
        perms.join(objs, [*D, "major_id"])
        .join(sch, [*D, "schema_id"])
        .join(grantee, [*D, "grantee_principal_id"])
        .select(
            *D, "schema_name", "object_name", "object_type", "grantee_name", "grantee_type",
            "permission_name", _state(F.col("state")).alias("state"),
            (F.col("state") == "W").alias("with_grant_option"),
        )
    )


def scoped_permissions(
    server_permissions: DataFrame,
    server_principals: DataFrame,
    database_permissions: DataFrame,
    database_principals: DataFrame,
    schemas: DataFrame,
) -> DataFrame:
    """Server, database (class 0) and schema (class 3) permissions with
    grantee, grantor and grant option.  Schema grants are joined on the
    schema granted (``major_id``)."""
    def named(perms, principals, keys):
        g = _names(principals, "grantee", keys).withColumnRenamed("grantee_id", "grantee_principal_id")
        r = _names(principals, "grantor", keys).withColumnRenamed("grantor_id", "grantor_principal_id")
        return perms.join(g, [*keys, "grantee_principal_id"], "left").join(r, [*keys, "grantor_principal_id"], "left")

    cols = ["scope", "server", "database_id", "securable", "grantee_name", "grantee_type", "grantor_name",
            "permission_name", "state", "with_grant_option"]
    srv = named(server_permissions.filter(F.col("class") == 100), server_principals, ["server"]).select(
        F.lit("SERVER").alias("scope"), "server", F.lit(None).cast("int").alias("database_id"),
        F.lit(None).cast("string").alias("securable"), "grantee_name", "grantee_type", "grantor_name",
        "permission_name", _state(F.col("state")).alias("state"), (F.col("state") == "W").alias("with_grant_option"),
    )
    dbp = named(database_permissions.filter(F.col("class").isin(0, 3)), database_principals, D)
    sch = schemas.select(*D, F.col("schema_id").alias("major_id"), F.col("name").alias("schema_name"))
    dbp = dbp.join(sch, [*D, "major_id"], "left").select(
        F.when(F.col("class") == 0, "DATABASE").otherwise("SCHEMA").alias("scope"), *D,
        F.when(F.col("class") == 3, F.col("schema_name")).alias("securable"),
        "grantee_name", "grantee_type", "grantor_name", "permission_name",
        _state(F.col("state")).alias("state"), (F.col("state") == "W").alias("with_grant_option"),
    )
    return srv.select(*cols).unionByName(dbp.select(*cols))


def role_memberships(
    server_role_members: DataFrame,
    server_principals: DataFrame,
    database_role_members: DataFrame,
    database_principals: DataFrame,
) -> DataFrame:
    """Direct (role, member) pairs for server roles and for database roles,
    including roles that are members of roles; nesting is not expanded."""
    def pairs(members, principals, keys, scope):
        role = _names(principals, "role", keys).withColumnRenamed("role_id", "role_principal_id")
        member = _names(principals, "member", keys).withColumnRenamed("member_id", "member_principal_id")
        out = members.join(role, [*keys, "role_principal_id"]).join(member, [*keys, "member_principal_id"])
        db = F.col("database_id") if "database_id" in keys else F.lit(None).cast("int")
        return out.select(F.lit(scope).alias("scope"), "server", db.alias("database_id"), "role_name",
                          "member_name", "member_type")

    return pairs(server_role_members, server_principals, ["server"], "SERVER").unionByName(
        pairs(database_role_members, database_principals, D, "DATABASE")
    )


def login_inventory(server_principals: DataFrame, sql_logins: DataFrame) -> DataFrame:
    """SQL logins, Windows logins and Windows groups other than built-in
    ones, with SID, disabled, policy and expiry flags, default database and
    language."""
    logins = server_principals.filter(F.col("type").isin("S", "U", "G"))
    for p in BUILTIN_LOGIN_PATTERNS:
        logins = logins.filter(~name_like(F.col("name"), p))
    flags = sql_logins.select("server", "principal_id", "is_policy_checked", "is_expiration_checked")
    kind = F.when(F.col("type") == "S", "SQL_LOGIN").when(F.col("type") == "U", "WINDOWS_LOGIN").otherwise("WINDOWS_GROUP")
    return logins.join(flags, ["server", "principal_id"], "left").select(
        "server", F.col("name").alias("login_name"), kind.alias("login_type"), "sid", "is_disabled",
        "is_policy_checked", "is_expiration_checked", "default_database_name", "default_language_name",
    )


def login_sid_drift(logins: DataFrame, server_pairs: DataFrame) -> DataFrame:
    """Logins of each source server that are missing on its target server
    or present there under a different SID."""
    src = logins.select(F.col("server").alias("source_server"), "login_name", F.col("sid").alias("source_sid"))
    tgt = logins.select(
        F.col("server").alias("target_server"), "login_name", F.col("sid").alias("target_sid"), F.lit(True).alias("_present")
    )
    j = server_pairs.join(src, "source_server").join(tgt, ["target_server", "login_name"], "left")
    issue = F.when(F.col("_present").isNull(), "missing on target").when(
        ~F.col("source_sid").eqNullSafe(F.col("target_sid")), "different sid"
    )
    return j.withColumn("issue", issue).filter(F.col("issue").isNotNull()).select(
        "source_server", "target_server", "login_name", "source_sid", "target_sid", "issue"
    )


def database_principal_inventory(
    database_principals: DataFrame, server_principals: DataFrame, certificates: DataFrame
) -> DataFrame:
    """Users with their login (or none), default schema (dbo when unset,
    except groups), certificate users, custom roles with owner, application
    roles, and the database certificates with their expiry."""
    p = database_principals.filter(F.col("principal_id") > 4)
    logins = server_principals.select("server", "sid", F.col("name").alias("login_name"))
    owners = database_principals.select(*D, F.col("principal_id").alias("owning_principal_id"),
                                        F.col("name").alias("owner_name"))
    certs = certificates.select(*D, "sid", F.col("name").alias("certificate_name"), "expiry_date")
    kind = (
        F.when(F.col("type").isin("S", "U", "G", "E", "X"), "USER").when(F.col("type") == "C", "CERTIFICATE_USER")
        .when(F.col("type") == "R", "ROLE").when(F.col("type") == "A", "APPLICATION_ROLE").otherwise(F.col("type"))
    )
    schema = F.when(F.col("type").isin("G", "R", "C"), F.col("default_schema_name")).otherwise(
        F.coalesce(F.col("default_schema_name"), F.lit("dbo"))
    )
    princ = (
        p.join(logins, ["server", "sid"], "left")
        .join(owners, [*D, "owning_principal_id"], "left")
        .join(certs.drop("expiry_date"), [*D, "sid"], "left")
        .select(kind.alias("kind"), *D, "name", "type", "login_name", schema.alias("default_schema"),
                F.when(F.col("type") == "R", F.col("owner_name")).alias("owner"), "certificate_name",
                F.lit(None).cast("timestamp_ntz").alias("expiry_date"))
    )
    cert_rows = certificates.select(
        F.lit("CERTIFICATE").alias("kind"), *D, "name", F.lit(None).cast("string").alias("type"),
        F.lit(None).cast("string").alias("login_name"), F.lit(None).cast("string").alias("default_schema"),
        F.lit(None).cast("string").alias("owner"), F.col("name").alias("certificate_name"), "expiry_date",
    )
    return princ.unionByName(cert_rows)


def _user_tables(objects: DataFrame) -> DataFrame:
    t = objects.filter(F.col("type") == "U")
    for p in TOOL_TABLE_PATTERNS:
        t = t.filter(~name_like(F.col("name"), p))
    return t


def table_definitions(
    objects: DataFrame, schemas: DataFrame, columns: DataFrame, key_columns: DataFrame,
    check_constraints: DataFrame,
) -> DataFrame:
    """One row per user table with ordered column definitions (type, length
    or precision, identity, nullability, default), the ordered primary key
    and the check constraints."""
    tables = _user_tables(objects).select(*D, "object_id", F.col("name").alias("table_name"), "schema_id")
    sch = schemas.select(*D, "schema_id", F.col("name").alias("schema_name"))
    col = F.struct(
        "column_id", "name", "type_name", "max_length", "precision", "scale", "is_identity", "is_nullable",
        "default_definition",
    )
    cols = columns.groupBy(*D, "object_id").agg(F.array_sort(F.collect_list(col)).alias("columns"))
    names = columns.select(*D, "object_id", "column_id", F.col("name").alias("column_name"))
    pk = (
        key_columns.filter(F.col("is_primary_key") & ~F.col("is_included"))
        .join(names, [*D, "object_id", "column_id"])
        .groupBy(*D, "object_id")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("key_ordinal", "column_name", "is_descending"))),
                         lambda k: F.struct(k["column_name"].alias("column"), k["is_descending"].alias("descending"))
                         ).alias("primary_key"))
    )
    checks = check_constraints.groupBy(*D, F.col("parent_object_id").alias("object_id")).agg(
        F.array_sort(F.collect_list(F.struct("name", "definition"))).alias("check_constraints")
    )
    return (
        tables.join(sch, [*D, "schema_id"], "left")
        .join(cols, [*D, "object_id"], "left")
        .join(pk, [*D, "object_id"], "left")
        .join(checks, [*D, "object_id"], "left")
        .select(*D, "schema_name", "table_name", "columns", "primary_key", "check_constraints")
    )


def constraint_inventory(
    check_constraints: DataFrame, default_constraints: DataFrame, objects: DataFrame, columns: DataFrame
) -> DataFrame:
    """Check and default constraints with their table, column and expression."""
    tables = objects.select(*D, F.col("object_id").alias("parent_object_id"), F.col("name").alias("table_name"))
    cols = columns.select(*D, F.col("object_id").alias("parent_object_id"), F.col("column_id").alias("parent_column_id"),
                          F.col("name").alias("column_name"))

    def one(df, kind):
        return df.join(tables, [*D, "parent_object_id"]).join(cols, [*D, "parent_object_id", "parent_column_id"], "left").select(
            F.lit(kind).alias("constraint_type"), *D, "table_name", "column_name",
            F.col("name").alias("constraint_name"), "definition",
        )

    return one(check_constraints, "CHECK").unionByName(one(default_constraints, "DEFAULT"))


def statistics_inventory(stats: DataFrame, stats_columns: DataFrame, objects: DataFrame, columns: DataFrame) -> DataFrame:
    """Auto- and user-created statistics on user tables with ordered columns,
    filter, flags and last update."""
    st = stats.filter(F.col("auto_created") | F.col("user_created")).join(
        _user_tables(objects).select(*D, "object_id", F.col("name").alias("table_name")), [*D, "object_id"], "left_semi"
    ).join(objects.select(*D, "object_id", F.col("name").alias("table_name")), [*D, "object_id"])
    names = columns.select(*D, "object_id", "column_id", F.col("name").alias("column_name"))
    sc = stats_columns.join(names, [*D, "object_id", "column_id"]).groupBy(*D, "object_id", "stats_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("stats_column_id", "column_name"))),
                    lambda c: c["column_name"]).alias("stats_columns")
    )
    return st.join(sc, [*D, "object_id", "stats_id"], "left").select(
        *D, "table_name", F.col("name").alias("stats_name"), "stats_columns", "auto_created", "user_created",
        "no_recompute", "has_filter", "filter_definition", "last_updated",
    )


def index_usage_report(
    key_columns: DataFrame, index_usage: DataFrame, objects: DataFrame, columns: DataFrame, primary_keys: bool = False
) -> DataFrame:
    """Indexes other than heaps per table, least used (seeks + lookups)
    first, with ordered key columns and direction, included columns,
    uniqueness, kind and seek, scan, lookup and update counts.  Primary keys,
    which cannot be dropped for want of use, are listed only on request."""
    names = columns.select(*D, "object_id", "column_id", F.col("name").alias("column_name"))
    listed = (F.col("index_type") != 0) & (F.lit(primary_keys) | ~F.col("is_primary_key"))
    kc = key_columns.filter(listed).join(names, [*D, "object_id", "column_id"])
    keys = F.filter(F.array_sort(F.collect_list(F.struct("is_included", "key_ordinal", "column_name", "is_descending"))),
                    lambda k: ~k["is_included"])
    inc = F.filter(F.array_sort(F.collect_list(F.struct("is_included", "column_name"))), lambda k: k["is_included"])
    idx = kc.groupBy(*D, "object_id", "index_id", "index_name", "index_type", "is_unique", "is_primary_key").agg(
        F.transform(keys, lambda k: F.concat(k["column_name"], F.when(k["is_descending"], " DESC").otherwise(""))).alias("key_columns"),
        F.transform(inc, lambda k: k["column_name"]).alias("included_columns"),
    )
    usage = index_usage.select(*D, "object_id", "index_id", "user_seeks", "user_scans", "user_lookups", "user_updates")
    tables = objects.select(*D, "object_id", F.col("name").alias("table_name"))
    kind = F.when(F.col("index_type") == 1, "CLUSTERED").when(F.col("index_type") == 2, "NONCLUSTERED").otherwise(
        F.col("index_type").cast("string"))
    return (
        idx.join(tables, [*D, "object_id"])
        .join(usage, [*D, "object_id", "index_id"], "left")
        .select(*D, "table_name", "index_name", kind.alias("index_kind"), "is_unique", "is_primary_key", "key_columns",
                "included_columns",
                *[F.coalesce(c, F.lit(0)).alias(c) for c in ("user_seeks", "user_scans", "user_lookups", "user_updates")])
        .orderBy(F.col("user_seeks") + F.col("user_lookups"), *D, "table_name", "index_name")
    )


def queue_depths(objects: DataFrame, partitions: DataFrame, prefix: str, suffix: str) -> DataFrame:
    """Row counts of queue tables that have a companion procedure named
    ``prefix + table + suffix``, deepest first."""
    tables = objects.filter(F.col("type") == "U").select(*D, "object_id", F.col("name").alias("table_name"))
    procs = objects.filter(F.col("type") == "P").select(*D, F.col("name").alias("procedure_name"))
    rows = partitions.filter(F.col("index_id").isin(0, 1)).groupBy(*D, "object_id").agg(F.sum("rows").alias("queue_rows"))
    key = F.concat(F.lit(prefix), F.col("table_name"), F.lit(suffix))
    return (
        tables.withColumn("procedure_name", key)
        .join(procs, [*D, "procedure_name"])
        .join(rows, [*D, "object_id"], "left")
        .select(*D, "table_name", "procedure_name", F.coalesce("queue_rows", F.lit(0)).alias("queue_rows"))
        .orderBy(F.col("queue_rows").desc(), *D, "table_name")
    )
