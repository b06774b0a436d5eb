"""Activity JSON documents: one object per file with ``usuarios`` and ``sesiones``.

Input is ``activity_docs(file_id, body)``.  A body is decoded as one strict
JSON text.  A document is a *syntax error* when it is not valid JSON, a
*shape error* when the root is not an object or ``usuarios`` / ``sesiones``
is present with a value that is not an array.  Absent arrays count as empty.

A user is active when its ``activo`` key is present and is neither null nor
false, so ``0``, ``1``, ``"false"`` and ``"yes"`` are all active.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fileintake.functions import jsondoc as J
from fileintake.functions.jsonreader import locate_json_error, shorten_json
from fileintake.functions.pinning import with_pinned_columns
from fileintake.functions.text import utrim

# JSON keys of the two arrays and of the activity flag.
USERS_KEY = "usuarios"
SESSIONS_KEY = "sesiones"
ACTIVE_KEY = "activo"


def _decoded(docs: DataFrame) -> DataFrame:
    """Documents with their decoding state and arrays (hidden columns start with _).

    Only texts that Spark's decoder refuses are read in Python: good ones that are merely too deep or
    hold too long numbers come back in a short form that has the same shape.
    """
    d = with_pinned_columns(docs.select("file_id", "body"), {"_parsed": J.strict_json(F.col("body"))})
    d = d.withColumn("_short", shorten_json(F.when(F.col("_parsed").isNull(), F.col("body"))))
    d = with_pinned_columns(d, {"_doc": F.coalesce(F.col("_parsed"), J.strict_json(F.col("_short")))})
    users_v = J.field(F.col("_doc"), USERS_KEY)
    sessions_v = J.field(F.col("_doc"), SESSIONS_KEY)
    root_is_object = J.type_of(F.col("_doc")) == F.lit("OBJECT")
    users_ok = users_v.isNull() | (J.type_of(users_v) == F.lit("ARRAY"))
    sessions_ok = sessions_v.isNull() | (J.type_of(sessions_v) == F.lit("ARRAY"))
    state = (
        F.when(F.col("_doc").isNull(), F.lit("syntax_error"))
        .when(~root_is_object | ~users_ok | ~sessions_ok, F.lit("shape_error"))
        .otherwise(F.lit("ok"))
    )
    empty = F.array().cast("array<variant>")
    d = d.withColumn("state", state)
    ok = F.col("state") == "ok"
    d = with_pinned_columns(d, {
        "_users": F.when(ok, F.coalesce(J.elements(users_v), empty)), "_sessions": F.when(ok, F.coalesce(J.elements(sessions_v), empty))})
    d = d.withColumn("_root_keys", F.when(ok, F.array_sort(F.json_object_keys(F.coalesce("_short", "body")))))
    return d


def _active_count():
    return F.size(F.filter(F.col("_users"), lambda u: J.is_truthy_flag(J.field(u, ACTIVE_KEY)))).cast("long")


def _has_element(types: tuple[str, ...]):
    """Some user is of a type outside ``types``."""
    return F.exists(F.col("_users"), lambda u: ~J.type_of(u).isin(*types))


def activity_scan(docs: DataFrame) -> DataFrame:
    """Decoding state per document; for well-formed ones the array lengths and sorted root keys."""
    d = _decoded(docs)
    return d.select(
        "file_id",
        "state",
        F.size("_users").cast("long").alias("users"),
        F.size("_sessions").cast("long").alias("sessions"),
        F.col("_root_keys").alias("root_keys"),
    ).withColumn("users", F.when(F.col("state") == "ok", F.col("users"))).withColumn(
        "sessions", F.when(F.col("state") == "ok", F.col("sessions"))
    )


def activity_file_metrics(docs: DataFrame) -> DataFrame:
    """Metrics-path result per document: status, error class and counts; body size in bytes."""
    d = _decoded(docs)
    bad_user = _has_element(("OBJECT", "VOID"))
    error_class = (
        F.when(F.col("state") == "syntax_error", F.lit("syntax"))
        .when(F.col("state") == "shape_error", F.lit("shape"))
        .when(bad_user, F.lit("shape"))
    )
    d = d.withColumn("error_class", error_class)
    fine = F.col("error_class").isNull()
    return d.select(
        "file_id",
        F.when(fine, F.lit("success")).otherwise(F.lit("error")).alias("status"),
        "error_class",
        F.when(fine, F.size("_users").cast("long")).alias("total_users"),
        F.when(fine, _active_count()).alias("active_users"),
        F.when(fine, F.size("_sessions").cast("long")).alias("total_sessions"),
        F.octet_length("body").cast("long").alias("body_bytes"),
    )


def json_files(catalog: DataFrame) -> DataFrame:
    return catalog.filter((F.col("file_type") == "json") & F.col("problem").isNull()).select("file_id")


def with_bodies(files: DataFrame, docs: DataFrame) -> DataFrame:
    """Catalog files with their body; a file without a stored body reads as empty text."""
    return files.join(docs, "file_id", "left").select("file_id", F.coalesce("body", F.lit("")).alias("body"))


def activity_summary(catalog: DataFrame, docs: DataFrame) -> DataFrame:
    """Per supported JSON file: users, active users and sessions, or an error class."""
    m = activity_file_metrics(with_bodies(json_files(catalog), docs))
    return m.select("file_id", "status", "error_class", "total_users", "active_users", "total_sessions")


def activity_audit(docs: DataFrame) -> DataFrame:
    """Audit per document: success with counts and keys, or a syntax / shape error.

    Stricter than the metrics path: a null user is a shape error here.
    """
    d = _decoded(docs)
    bad_user = _has_element(("OBJECT",))
    error_class = (
        F.when(F.col("state") == "syntax_error", F.lit("syntax"))
        .when(F.col("state") == "shape_error", F.lit("shape"))
        .when(bad_user, F.lit("shape"))
    )
    d = d.withColumn("error_class", error_class)
    fine = F.col("error_class").isNull()
    return d.select(
        "file_id",
        F.when(fine, F.lit("success")).otherwise(F.lit("error")).alias("state"),
        "error_class",
        F.when(fine, F.size("_users").cast("long")).alias("users"),
        F.when(fine, _active_count()).alias("active_users"),
        F.when(fine, F.size("_sessions").cast("long")).alias("sessions"),
        F.when(fine, F.col("_root_keys")).alias("root_keys"),
    )


def _whole_number(v: Column) -> Column:
    """The value of a JSON number without point or exponent that fits 64 bits, else NULL."""
    return F.when(F.schema_of_variant(v) == "BIGINT", F.try_variant_get(v, "$", "long"))


def _utc_time(v: Column) -> Column:
    """A real time written YYYY-MM-DDTHH:MM:SSZ, else NULL."""
    text = F.try_variant_get(v, "$", "string")
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"), text.try_cast("timestamp"))


def _good_documents(catalog: DataFrame, docs: DataFrame) -> DataFrame:
    """The decoded documents of supported JSON files that the metrics accept."""
    d = _decoded(docs.join(json_files(catalog), "file_id", "left_semi"))
    return d.filter((F.col("state") == "ok") & ~_has_element(("OBJECT", "VOID")))


def user_rows(catalog: DataFrame, docs: DataFrame) -> DataFrame:
    """One row per element of the two arrays of every good document that names a user by a whole number.

    ``session`` tells sessions from registered users; only sessions have seconds, pages, actions and a start.
    """
    d = _good_documents(catalog, docs)
    users = F.transform("_users", lambda u: F.struct(_whole_number(J.field(u, "id")).alias("user_id"), F.lit(None).cast("variant").alias("session")))
    sessions = F.transform("_sessions", lambda s: F.struct(_whole_number(J.field(s, "usuario_id")).alias("user_id"), s.alias("session")))
    rows = d.select("file_id", F.inline(F.concat(users, sessions))).filter(F.col("user_id").isNotNull())
    session = F.col("session")
    return rows.select(
        "file_id", "user_id", session.isNotNull().alias("session"),
        *[F.coalesce(_whole_number(J.field(session, key)), F.lit(0)).alias(name) for key, name in (("duracion_segundos", "seconds"), ("paginas_visitadas", "pages"))],
        F.coalesce(F.size(J.elements(J.field(session, "acciones"))), F.lit(0)).alias("actions"),
        _utc_time(J.field(session, "inicio")).alias("start"),
    )


def user_addresses(catalog: DataFrame, docs: DataFrame) -> DataFrame:
    """One row per registered user and e-mail address over all good documents; a document's user without one has NULL.

    Addresses are trimmed, and their letters A-Z made small.
    """
    def address(u: Column) -> Column:
        email = J.field(u, "email")
        return F.when(J.type_of(email) == "STRING", F.try_variant_get(email, "$", "string"))

    users = F.transform("_users", lambda u: F.struct(_whole_number(J.field(u, "id")).alias("user_id"), address(u).alias("_email")))
    rows = _good_documents(catalog, docs).select(F.inline(users)).filter(F.col("user_id").isNotNull())
    small = F.translate(utrim(F.col("_email")), ascii_uppercase, ascii_lowercase)
    return rows.select("user_id", F.nullif(small, F.lit("")).alias("address")).distinct()


def user_activity(rows: DataFrame) -> DataFrame:
    """Per user over all documents: registered or not, documents, sessions and what they add up to.

    ``rows`` come from ``user_rows``.  They are combined per user and document first, so a very active user is no burden.
    """
    def exact(column: str) -> Column:
        return F.sum(F.col(column).cast("decimal(38,0)")).cast("decimal(38,0)")

    per_doc = rows.groupBy("user_id", "file_id").agg(
        F.bool_or(~F.col("session")).alias("registered"), F.count_if("session").alias("sessions"),
        exact("seconds").alias("total_seconds"), exact("pages").alias("total_pages"), F.sum("actions").alias("actions"),
        F.max("start").alias("last_session"))
    return per_doc.groupBy("user_id").agg(
        F.bool_or("registered").alias("registered"), F.count(F.lit(1)).alias("documents"), F.sum("sessions").alias("sessions"),
        exact("total_seconds").alias("total_seconds"), exact("total_pages").alias("total_pages"), F.sum("actions").alias("actions"),
        F.max("last_session").alias("last_session"))


def activity_error_positions(docs: DataFrame) -> DataFrame:
    """For documents that are not strict JSON: what is wrong first, and where (character, line and column)."""
    body = F.coalesce("body", F.lit(""))
    refused = with_pinned_columns(docs.select("file_id", "body"), {"_refused": F.when(J.strict_json(body).isNull(), body)})
    found = refused.select("file_id", locate_json_error(F.col("_refused")).alias("_e"))
    return found.select("file_id", "_e.message", "_e.position", "_e.line", "_e.column").where("message is not null")
