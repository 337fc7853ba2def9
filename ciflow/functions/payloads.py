"""Strict JSON payload codecs for the service's logs.

A value is accepted only when it is exactly one JSON document: text after the
document (``{"repo":"a"} x``) makes it malformed, single quotes are not JSON, and
with a repeated field the last occurrence wins.  Decoding never fails a job; a
bad value becomes a reject with one of these reasons:

* ``null_value``    - the value is SQL null
* ``malformed``     - not one JSON document (empty, cut off, trailing text, ...)
* ``missing_field`` - JSON, but a required field is absent (``{}``, ``{"Repo":..}``, an array)
* ``wrong_type``    - a required field has another JSON type (number, null, object, ...)

Everything runs as built-in expressions over Spark's VARIANT type, inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Setting under which Spark's JSON-to-VARIANT parser keeps the last of repeated fields.
ALLOW_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"

REASONS = ("null_value", "malformed", "missing_field", "wrong_type")


def _variant(v: str | Column, path: str) -> Column:
    return F.variant_get(v, path, "variant")


def _type_name(v: str | Column) -> Column:
    return F.schema_of_variant(v if isinstance(v, Column) else F.col(v))


def json_document(value: Column) -> Column:
    """``value`` parsed as a VARIANT when it is exactly one JSON document, else null.

    The parser reads the first document of a text and ignores what follows, so
    two wrapped parses decide whether anything follows it: ``[value]`` must hold
    exactly one element, and ``{"k":value}`` must close right after it (this
    second check catches a stray ``]`` that would close the first wrapper early,
    so it is skipped for values without one).
    Prefer :func:`with_json_document`, which parses each value once.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    return _document_of(wrapped, value)


def _document_of(wrapped: Column, value: Column) -> Column:
    single = _variant(wrapped, "$[0]").isNotNull() & _variant(wrapped, "$[1]").isNull()
    closed = (F.instr(value, "]") == 0) | F.json_object_keys(F.concat(F.lit('{"k":'), value, F.lit("}"))).isNotNull()
    return F.when(single & closed, _variant(wrapped, "$[0]"))


def settle(df: DataFrame, cols: list[str]) -> DataFrame:
    """Returns ``cols`` through a one-row generator so each is evaluated once per row.

    The optimizer moves a filter below a projection by copying the projected
    expression into the filter; for a decoded field that would parse the JSON
    again, once per reference.  A filter on a generator's output stays above the
    generator, while filters on the other columns still reach the scan.
    """
    others = [c for c in df.columns if c not in cols]
    return df.select(*others, F.inline(F.array(F.struct(*cols))))


def fail_on_reject(decoded: DataFrame, reason: str = "reason") -> DataFrame:
    """Stops the job at the first rejected row instead of keeping it, naming its position.

    This is the strict mode: a log that must hold only valid payloads fails
    loudly rather than quarantining.
    """
    message = F.format_string(
        "undecodable value at log_partition %s, log_offset %s: %s",
        F.col("log_partition"), F.col("log_offset"), F.col(reason),
    )
    return decoded.filter(F.when(F.col(reason).isNotNull(), F.raise_error(message)).otherwise(F.lit(True)))


def with_json_document(df: DataFrame, value: str = "value", out: str = "_doc") -> DataFrame:
    """Adds ``out``, the VARIANT of ``value`` when it is exactly one JSON document."""
    df.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS, "true")
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(value), F.lit("]")))
    staged = df.withColumn("_wrapped", wrapped)
    staged = staged.withColumn("_first", _variant("_wrapped", "$[0]")).withColumn(
        "_alone", _variant("_wrapped", "$[1]").isNull()
    )
    closed = (F.instr(F.col(value), "]") == 0) | F.json_object_keys(
        F.concat(F.lit('{"k":'), F.col(value), F.lit("}"))
    ).isNotNull()
    document = F.when(F.col("_first").isNotNull() & F.col("_alone") & closed, F.col("_first"))
    return staged.withColumn(out, document).drop("_wrapped", "_first", "_alone")


def decode_webhooks(log: DataFrame, value: str = "value", strict: bool = False, fields: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``repo`` (the payload's ``repo`` string) and ``reason`` (null when accepted).

    ``fields`` names more fields to add; each is null where it isn't a string.
    With ``strict`` the job fails on the first rejected row (see :func:`fail_on_reject`).
    """
    d = with_json_document(log, value).withColumn("_repo_v", _variant("_doc", "$.repo"))
    reason = (
        F.when(F.col(value).isNull(), F.lit("null_value"))
        .when(F.col("_doc").isNull(), F.lit("malformed"))
        .when(F.col("_repo_v").isNull(), F.lit("missing_field"))
        .when(_type_name("_repo_v") != F.lit("STRING"), F.lit("wrong_type"))
    )
    d = d.withColumn("reason", reason)
    d = d.withColumn("repo", F.when(F.col("reason").isNull(), F.variant_get("_repo_v", "$", "string")))
    for name in fields:
        found = _variant("_doc", f"$.{name}")
        d = d.withColumn(name, F.when(_type_name(found) == F.lit("STRING"), F.variant_get(found, "$", "string")))
    out = settle(d.drop("_doc", "_repo_v"), ["repo", "reason", *fields])
    return fail_on_reject(out) if strict else out


def decode_projects(log: DataFrame, value: str = "value", strict: bool = False) -> DataFrame:
    """Adds ``name``, ``kind`` ('upsert', 'delete' for a null value, 'reject') and ``reason``.

    With ``strict`` the job fails on the first rejected row; deletes are not rejects.
    """
    d = with_json_document(log, value).withColumn("_name_v", _variant("_doc", "$.name"))
    reason = (
        F.when(F.col(value).isNull(), F.lit(None).cast("string"))
        .when(F.col("_doc").isNull(), F.lit("malformed"))
        .when(F.col("_name_v").isNull(), F.lit("missing_field"))
        .when(_type_name("_name_v") != F.lit("STRING"), F.lit("wrong_type"))
    )
    d = d.withColumn("reason", reason)
    kind = (
        F.when(F.col(value).isNull(), F.lit("delete"))
        .when(F.col("reason").isNotNull(), F.lit("reject"))
        .otherwise(F.lit("upsert"))
    )
    d = d.withColumn("kind", kind)
    d = d.withColumn("name", F.when(F.col("kind") == "upsert", F.variant_get("_name_v", "$", "string")))
    out = settle(d.drop("_doc", "_name_v"), ["name", "kind", "reason"])
    return fail_on_reject(out) if strict else out


def decode_builds(log: DataFrame, value: str = "value", strict: bool = False) -> DataFrame:
    """Adds ``number`` (a JSON integer in BIGINT range), ``repo`` (``webhook.repo``) and ``reason``.

    A field that is absent, including ``repo`` of an object ``webhook``, is a
    missing field; one of another type, including a ``webhook`` that is not an
    object, is a wrong type.  With ``strict`` the job fails on the first rejected row.
    """
    d = (
        with_json_document(log, value)
        .withColumn("_num_v", _variant("_doc", "$.number"))
        .withColumn("_hook_v", _variant("_doc", "$.webhook"))
    )
    d = d.withColumn("_hook_obj", _type_name("_hook_v").startswith("OBJECT"))
    d = d.withColumn("_repo_v", F.when(F.col("_hook_obj"), _variant("_hook_v", "$.repo")))
    missing = F.col("_num_v").isNull() | F.col("_hook_v").isNull() | (F.col("_hook_obj") & F.col("_repo_v").isNull())
    wrong = (_type_name("_num_v") != F.lit("BIGINT")) | ~F.col("_hook_obj") | (_type_name("_repo_v") != F.lit("STRING"))
    reason = (
        F.when(F.col(value).isNull(), F.lit("null_value"))
        .when(F.col("_doc").isNull(), F.lit("malformed"))
        .when(missing, F.lit("missing_field"))
        .when(wrong, F.lit("wrong_type"))
    )
    d = d.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    d = d.withColumn("number", F.when(ok, F.variant_get("_num_v", "$", "bigint")))
    d = d.withColumn("repo", F.when(ok, F.variant_get("_repo_v", "$", "string")))
    out = settle(d.drop("_doc", "_num_v", "_hook_v", "_hook_obj", "_repo_v"), ["number", "repo", "reason"])
    return fail_on_reject(out) if strict else out


def encode_webhook(repo: Column) -> Column:
    """``{"repo":"<repo>"}``: compact, quotes, backslashes and control characters escaped."""
    return F.to_json(F.struct(repo.alias("repo")))


def encode_project(name: Column) -> Column:
    """``{"name":"<name>"}``; a null name stays null, which the changelog reads as a delete."""
    return F.when(name.isNotNull(), F.to_json(F.struct(name.alias("name"))))


def encode_build(number: Column, repo: Column) -> Column:
    """``{"number":N,"webhook":{"repo":"<repo>"}}`` in exactly that field order."""
    return F.to_json(F.struct(number.cast("long").alias("number"), F.struct(repo.alias("repo")).alias("webhook")))
