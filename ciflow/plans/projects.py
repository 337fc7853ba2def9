"""Batch jobs of the project registry: form posts, create requests and the changelog.

The registry is a table kept in a changelog (``project_log``): per key the
record with the highest ``log_offset`` (ties by higher ``log_partition``)
decides, a null value deletes the key, and values that do not decode are
ignored rather than taken for deletes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ciflow.functions.forms import form_error
from ciflow.functions.payloads import decode_projects, encode_project
from ciflow.operators.latest import latest_per_key
from ciflow.plans.duckdb_sql import decoded_single_field
from ciflow.session import fresh_dir
from ciflow.sources.logs import publish, read_log, read_table

PROJECT_LOG = "project_log"
REQUEST_LOG = "request_log"
PROJECT_FORMS = "project_forms"
POSITION = ["log_offset", "log_partition"]


def registry_changes(log: DataFrame) -> DataFrame:
    """Decoded changelog rows that change the registry: upserts and deletes of non-null keys."""
    decoded = decode_projects(log)
    return decoded.filter(F.col("key").isNotNull() & F.col("kind").isin("upsert", "delete"))


def latest_changes(log: DataFrame, carry: tuple[str, ...] = ("name", "kind", "ts")) -> DataFrame:
    """Per key, its deciding changelog row: ``key``, the ``carry`` columns, ``log_offset, log_partition``.

    Carried columns travel inside one aggregate value, where the optimizer
    cannot prune them, so callers carry only what they use.
    """
    return latest_per_key(registry_changes(log), ["key"], POSITION, list(carry))


def live_registry(log: DataFrame) -> DataFrame:
    """The live registry: ``key, name, log_offset`` of keys whose deciding row is not a delete."""
    latest = latest_changes(log, ("name", "kind"))
    return latest.filter(F.col("kind") == "upsert").select("key", "name", "log_offset")


def project_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot of the project registry from its changelog."""
    return live_registry(read_log(spark, data_dir, PROJECT_LOG))


def project_log_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every changelog row typed as an upsert (with its name), a delete, or a reject with a reason."""
    decoded = decode_projects(read_log(spark, data_dir, PROJECT_LOG))
    return decoded.select("key", "name", "kind", "reason", "log_partition", "log_offset", "ts")


def compact_changelog(log: DataFrame) -> DataFrame:
    """The changelog reduced to each key's deciding record, re-encoded; deletes stay as null values."""
    latest = latest_changes(log)
    return latest.select(
        "key", encode_project(F.col("name")).alias("value"), "log_partition", "log_offset", "ts"
    )


def project_log_compact(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the compacted project changelog to ``out_dir``, tombstones included."""
    out = out_dir or fresh_dir(spark, "project_log_compact")
    compact_changelog(read_log(spark, data_dir, PROJECT_LOG)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def project_name_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live registry entries whose project name differs from the repository key."""
    live = live_registry(read_log(spark, data_dir, PROJECT_LOG))
    return live.filter(F.col("name") != F.col("key"))


def key_history(log: DataFrame) -> DataFrame:
    """Per key: upserts, deletes, rejects, offset range and whether the key is live now.

    Records are first taken once per (log_partition, log_offset), which also
    spreads a busy key over many tasks before it is summarised.
    """
    decoded = decode_projects(log).filter(F.col("key").isNotNull())
    flags = decoded.select(
        "key", "log_partition", "log_offset",
        (F.col("kind") == "upsert").cast("int").alias("_up"),
        (F.col("kind") == "delete").cast("int").alias("_del"),
        (F.col("kind") == "reject").cast("int").alias("_rej"),
    )
    records = flags.groupBy("key", "log_partition", "log_offset").agg(
        F.max("_up").alias("_up"), F.max("_del").alias("_del"), F.max("_rej").alias("_rej")
    )
    deciding = F.when(F.col("_rej") == 0, F.struct("log_offset", "log_partition"))
    per_key = records.groupBy("key").agg(
        F.sum("_up").cast("long").alias("upserts"),
        F.sum("_del").cast("long").alias("deletes"),
        F.sum("_rej").cast("long").alias("rejects"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        F.max_by(F.col("_up") == 1, deciding).alias("_live"),
    )
    return per_key.withColumn("live", F.coalesce(F.col("_live"), F.lit(False))).drop("_live")


def project_key_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each repository's changelog history and whether it is live now."""
    return key_history(read_log(spark, data_dir, PROJECT_LOG))


def request_counts(requests: DataFrame) -> DataFrame:
    """Per request key: rows, distinct records, first and last ``ts``."""
    return requests.groupBy("key").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("log_partition", "log_offset").alias("records"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def project_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create requests per repository, to see repeated and popular requests."""
    return request_counts(read_log(spark, data_dir, REQUEST_LOG))


def unregistered(requests: DataFrame, changelog: DataFrame) -> DataFrame:
    """Requested keys that are not live in the registry: 'deleted' or 'absent'."""
    asked = requests.groupBy("key").agg(F.count(F.lit(1)).alias("requests"), F.max("ts").alias("last_request_ts"))
    decided = latest_changes(changelog, ("kind",)).select("key", "kind")
    joined = asked.join(decided, "key", "left").filter(F.col("kind").isNull() | (F.col("kind") == "delete"))
    status = F.when(F.col("kind") == "delete", F.lit("deleted")).otherwise(F.lit("absent"))
    return joined.select("key", "requests", "last_request_ts", status.alias("status"))


def unregistered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories that were requested but are not live in the registry (lost or deleted)."""
    return unregistered(read_log(spark, data_dir, REQUEST_LOG), read_log(spark, data_dir, PROJECT_LOG))


def validate_forms(forms: DataFrame) -> DataFrame:
    """Every form post with ``error``: null for a valid post, else 'required' or 'too_long'."""
    return forms.withColumn("error", form_error(F.col("repo")))


def project_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every new-project form post checked against the form's rules."""
    return validate_forms(read_table(spark, data_dir, PROJECT_FORMS)).select("submission_id", "repo", "error")


def form_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form posts per calendar day by outcome ('valid', 'required', 'too_long')."""
    forms = read_table(spark, data_dir, PROJECT_FORMS)
    outcome = F.coalesce(form_error(F.col("repo")), F.lit("valid"))
    return forms.groupBy(F.to_date("submitted_at").alias("day"), outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("posts")
    )


def project_intake_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, partitions: int = 8) -> DataFrame:
    """Validate form posts, keep rejects with their error, publish accepted posts as create requests.

    Rejects are appended to ``<out>/rejects``; accepted posts are appended to the request
    log ``<out>/request_log`` with key = value = the name as posted, offsets in
    order of (submitted_at, submission_id).  Returns the request log as read back.
    """
    out = out_dir or fresh_dir(spark, "project_intake")
    checked = validate_forms(read_table(spark, data_dir, PROJECT_FORMS))
    checked.filter(F.col("error").isNotNull()).select("submission_id", "repo", "error").write.mode(
        "append"
    ).parquet(f"{out}/rejects")
    accepted = checked.filter(F.col("error").isNull()).select(
        F.col("repo").alias("key"), F.col("repo").alias("value"), F.col("submitted_at").alias("ts"), "submission_id"
    )
    publish(accepted, f"{out}/request_log", ["ts", "submission_id"], partitions)
    return spark.read.parquet(f"{out}/request_log")



# DuckDB SQL stating what the jobs above return, over views named like the tables.
DECODED_PROJECTS_SQL = f"""
SELECT * EXCLUDE (reason),
  CASE WHEN value IS NULL THEN 'delete' WHEN reason IS NOT NULL THEN 'reject' ELSE 'upsert' END AS kind,
  CASE WHEN value IS NOT NULL THEN reason END AS reason
FROM ({decoded_single_field("project_log", "name", "name")})"""
LATEST_CHANGES_SQL = f"""
SELECT key, name, kind, ts, log_offset, log_partition FROM ({DECODED_PROJECTS_SQL})
WHERE key IS NOT NULL AND kind IN ('upsert', 'delete')
QUALIFY row_number() OVER (PARTITION BY key ORDER BY log_offset DESC, log_partition DESC) = 1"""
PROJECT_TABLE_SQL = f"SELECT key, name, log_offset FROM ({LATEST_CHANGES_SQL}) WHERE kind = 'upsert'"
PROJECT_LOG_DECODE_SQL = (
    f"SELECT key, name, kind, reason, log_partition, log_offset, ts FROM ({DECODED_PROJECTS_SQL})"
)
PROJECT_LOG_COMPACT_SQL = f"""
SELECT key, CASE WHEN kind = 'upsert' THEN json_object('name', name)::VARCHAR END AS value,
       log_partition, log_offset, ts
FROM ({LATEST_CHANGES_SQL})"""
PROJECT_NAME_MISMATCH_SQL = f"SELECT key, name, log_offset FROM ({PROJECT_TABLE_SQL}) WHERE name <> key"
PROJECT_KEY_HISTORY_SQL = f"""
SELECT key, count(*) FILTER (WHERE kind = 'upsert') AS upserts, count(*) FILTER (WHERE kind = 'delete') AS deletes,
       count(*) FILTER (WHERE kind = 'reject') AS rejects, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       coalesce(arg_max(kind = 'upsert', (log_offset, log_partition)) FILTER (WHERE kind <> 'reject'), false) AS live
FROM (SELECT DISTINCT ON (log_partition, log_offset) * FROM ({DECODED_PROJECTS_SQL}) WHERE key IS NOT NULL)
GROUP BY key"""
PROJECT_REQUEST_COUNTS_SQL = """
SELECT key, count(*) AS requests, count(DISTINCT (log_partition, log_offset)) AS records,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM request_log GROUP BY key"""
UNREGISTERED_REQUESTS_SQL = f"""
SELECT r.key, r.requests, r.last_request_ts, CASE WHEN l.kind = 'delete' THEN 'deleted' ELSE 'absent' END AS status
FROM (SELECT key, count(*) AS requests, max(ts) AS last_request_ts FROM request_log GROUP BY key) r
LEFT JOIN ({LATEST_CHANGES_SQL}) l ON r.key = l.key
WHERE l.kind IS NULL OR l.kind = 'delete'"""
FORM_ERROR_SQL = (
    "CASE WHEN repo IS NULL OR repo = '' THEN 'required' "
    r"WHEN length(regexp_replace(repo, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) > 100 THEN 'too_long' END"
)
PROJECT_REQUEST_VALIDATION_SQL = f"SELECT submission_id, repo, {FORM_ERROR_SQL} AS error FROM project_forms"
FORM_ERROR_COUNTS_SQL = f"""
SELECT CAST(submitted_at AS DATE) AS day, coalesce({FORM_ERROR_SQL}, 'valid') AS outcome, count(*) AS posts
FROM project_forms GROUP BY ALL"""
PROJECT_TABLE_JOB_SQL = f"SELECT key, name FROM ({PROJECT_TABLE_SQL})"
PROJECT_CHANGE_STREAM_SQL = f"SELECT key, name, kind = 'delete' AS deleted FROM ({LATEST_CHANGES_SQL})"
PROJECT_REGISTRY_STATEFUL_SQL = """
SELECT key, value AS name FROM request_log
QUALIFY row_number() OVER (PARTITION BY key ORDER BY log_offset DESC, log_partition DESC) = 1"""
PROJECT_REGISTRY_JOB_SQL = """
SELECT key, CASE WHEN value IS NOT NULL THEN json_object('name', value)::VARCHAR END AS value,
       log_partition, log_offset, ts
FROM request_log"""
