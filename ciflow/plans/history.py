"""What the service knew at a given time, worked out from its logs.

The service answers from its present state.  These jobs answer for the past:
what a lookup was told, which project a webhook belonged to, and where a form
post went.  An event counts from its own ``ts`` on, however late it arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ciflow.operators.as_of import as_of
from ciflow.operators.ordered import running_before
from ciflow.operators.spread import spread_join
from ciflow.plans.lookups import COUNT_ROUTE, LOOKUPS, PROJECT_ROUTE
from ciflow.plans.projects import (
    DECODED_PROJECTS_SQL, FORM_ERROR_SQL, POSITION, PROJECT_FORMS, PROJECT_LOG, REQUEST_LOG, registry_changes, validate_forms,
)
from ciflow.plans.webhooks import ACCEPTED_WEBHOOKS_SQL, HOOK_LOG, accepted_webhooks
from ciflow.sources.logs import read_log, read_table


def _asked_for(events: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """The events of keys that ``rows`` ask for; a busy key's events are dealt over many tasks."""
    wanted = rows.filter(F.col(key).isNotNull()).select(key).distinct()
    return spread_join(events, wanted, key, F.col("ts"), how="left_semi")


def _registry_history(log: DataFrame, key: str) -> DataFrame:
    """Upserts and deletes as events: ``key``, ``ts`` and ``change``, which sorts by position in the log."""
    return registry_changes(log).select(F.col("key").alias(key), "ts", F.struct(*POSITION, "name").alias("change"))


def replay_lookups(lookups: DataFrame, hooks: DataFrame, changelog: DataFrame) -> DataFrame:
    """``request_id, route, param, webhook_count, name``: each lookup answered as of when it was asked."""
    asked = lookups.select("request_id", "route", "param", F.col("requested_at").alias("ts"))
    counted, named = (asked.filter(F.col("route") == route) for route in (COUNT_ROUTE, PROJECT_ROUTE))
    webhooks = accepted_webhooks(hooks).select(F.col("repo").alias("param"), "ts", F.lit(1).cast("long").alias("one"))
    counts = as_of(counted, _asked_for(webhooks, counted, "param"), "param", "ts", {"n": ("sum", "one")})
    changes = _asked_for(_registry_history(changelog, "param"), named, "param")
    names = as_of(named, changes, "param", "ts", {"change": ("max", "change")})
    request = ["request_id", "route", "param"]
    return counts.select(
        *request, F.coalesce("n", F.lit(0)).alias("webhook_count"), F.lit(None).cast("string").alias("name")
    ).unionByName(names.select(*request, F.lit(None).cast("long").alias("webhook_count"), F.col("change.name").alias("name")))


def lookup_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every past lookup as the service did then, to explain what clients saw."""
    return replay_lookups(
        read_table(spark, data_dir, LOOKUPS), read_log(spark, data_dir, HOOK_LOG), read_log(spark, data_dir, PROJECT_LOG)
    )


def webhook_project_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted webhook with its repository's project as registered when it was sent."""
    webhooks = accepted_webhooks(read_log(spark, data_dir, HOOK_LOG)).select("log_partition", "log_offset", "ts", "repo")
    changes = _registry_history(read_log(spark, data_dir, PROJECT_LOG), "repo")
    joined = as_of(webhooks, changes, "repo", "ts", {"change": ("max", "change")})
    return joined.select("log_partition", "log_offset", "ts", "repo", F.col("change.name").alias("project"))


def trace_intake(forms: DataFrame, requests: DataFrame, changelog: DataFrame) -> DataFrame:
    """Per accepted post, the first request for its repository from then on, and the first registration after that."""
    posts = validate_forms(forms).filter(F.col("error").isNull()).select("submission_id", "repo", F.col("submitted_at").alias("ts"))
    asked = requests.select(F.col("key").alias("repo"), "ts", F.col("ts").alias("seen"))
    requested = as_of(posts, asked, "repo", "ts", {"requested_at": ("min", "seen")}, forward=True)
    upserts = registry_changes(changelog).filter(F.col("kind") == "upsert").select(F.col("key").alias("repo"), "ts", F.col("ts").alias("seen"))
    found = requested.filter(F.col("requested_at").isNotNull()).select("submission_id", "repo", F.col("requested_at").alias("ts"))
    registered = as_of(found, upserts, "repo", "ts", {"registered_at": ("min", "seen")}, forward=True)
    traced = registered.select("submission_id", "repo", F.col("ts").alias("requested_at"), "registered_at")
    lost = requested.filter(F.col("requested_at").isNull()).select(
        "submission_id", "repo", "requested_at", F.lit(None).cast("timestamp_ntz").alias("registered_at")
    )
    outcome = F.when(F.col("requested_at").isNull(), "lost").when(F.col("registered_at").isNull(), "unprocessed").otherwise("registered")
    return traced.unionByName(lost).withColumn("outcome", outcome)


def project_intake_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every accepted new-project post into the registry, to find posts that were confirmed but lost."""
    return trace_intake(
        read_table(spark, data_dir, PROJECT_FORMS), read_log(spark, data_dir, REQUEST_LOG), read_log(spark, data_dir, PROJECT_LOG)
    )


def registry_versions(changelog: DataFrame) -> DataFrame:
    """One row per version of a project: the name that a key had, from which record to which.

    A key's records are taken in log order, each once.  The number of a version
    counts the key's upserts so far; the record that closes it is the key's next
    one, found by walking the log backwards.
    """
    records = registry_changes(changelog).select(
        "key", *POSITION, "ts", "name", (F.col("kind") == "upsert").cast("long").alias("upsert")
    )
    numbered = running_before(records, ["key"], POSITION, {"earlier": ("sum", "upsert")}, distinct=True)
    backwards = [F.col(c).desc() for c in POSITION]
    closed = running_before(
        numbered.withColumn("record", F.struct(*POSITION, "ts")), ["key"], backwards, {"next": ("min", "record")}
    )
    return closed.filter(F.col("upsert") == 1).select(
        "key", (F.coalesce("earlier", F.lit(0)) + 1).alias("version"), "name", F.col("log_offset").alias("from_offset"),
        F.col("ts").alias("from_ts"), F.col("next.log_offset").alias("to_offset"), F.col("next.ts").alias("to_ts"),
    )


def project_registry_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The project changelog as a versioned registry table."""
    return registry_versions(read_log(spark, data_dir, PROJECT_LOG))


# DuckDB SQL stating what the jobs above return, over views named like the tables.
_CHANGES_SQL = f"SELECT * FROM ({DECODED_PROJECTS_SQL}) WHERE key IS NOT NULL AND kind <> 'reject'"
LOOKUP_REPLAY_JOB_SQL = f"""
WITH hooks AS MATERIALIZED ({ACCEPTED_WEBHOOKS_SQL}), changes AS MATERIALIZED ({_CHANGES_SQL})
SELECT l.request_id, any_value(l.route), any_value(l.param), count(h.repo), NULL AS name
FROM lookups l LEFT JOIN hooks h ON h.repo = l.param AND h.ts <= l.requested_at
WHERE l.route = '/webhook-count' GROUP BY l.request_id
UNION ALL
SELECT l.request_id, any_value(l.route), any_value(l.param), NULL, (arg_max({{'n': c.name}}, (c.log_offset, c.log_partition))).n
FROM lookups l LEFT JOIN changes c ON c.key = l.param AND c.ts <= l.requested_at
WHERE l.route = '/project' GROUP BY l.request_id"""
WEBHOOK_PROJECT_JOIN_SQL = f"""
WITH hooks AS MATERIALIZED ({ACCEPTED_WEBHOOKS_SQL}), changes AS MATERIALIZED ({_CHANGES_SQL}),
moments AS (SELECT DISTINCT repo, ts FROM hooks),
known AS (SELECT m.repo, m.ts, (arg_max({{'n': c.name}}, (c.log_offset, c.log_partition))).n AS project
          FROM moments m JOIN changes c ON c.key = m.repo AND c.ts <= m.ts GROUP BY m.repo, m.ts)
SELECT h.log_partition, h.log_offset, h.ts, h.repo, k.project
FROM hooks h LEFT JOIN known k ON k.repo = h.repo AND k.ts = h.ts"""
PROJECT_INTAKE_TRACE_SQL = f"""
WITH changes AS MATERIALIZED ({_CHANGES_SQL}),
requested AS (SELECT p.submission_id, any_value(p.repo) AS repo, min(r.ts) AS requested_at
              FROM project_forms p LEFT JOIN request_log r ON r.key = p.repo AND r.ts >= p.submitted_at
              WHERE ({FORM_ERROR_SQL.replace("repo", "p.repo")}) IS NULL GROUP BY p.submission_id),
traced AS (SELECT q.submission_id, any_value(q.repo) AS repo, any_value(q.requested_at) AS requested_at, min(c.ts) AS registered_at
           FROM requested q LEFT JOIN changes c ON c.kind = 'upsert' AND c.key = q.repo AND c.ts >= q.requested_at
           GROUP BY q.submission_id)
SELECT *, CASE WHEN requested_at IS NULL THEN 'lost' WHEN registered_at IS NULL THEN 'unprocessed' ELSE 'registered' END
FROM traced"""
PROJECT_REGISTRY_VERSIONS_SQL = f"""
SELECT key, version, name, log_offset, ts, to_offset, to_ts FROM (
  SELECT *, count(*) FILTER (WHERE kind = 'upsert') OVER (w ROWS UNBOUNDED PRECEDING) AS version,
         lead(log_offset) OVER w AS to_offset, lead(ts) OVER w AS to_ts
  FROM (SELECT DISTINCT ON (log_partition, log_offset) * FROM ({_CHANGES_SQL}))
  WINDOW w AS (PARTITION BY key ORDER BY log_offset, log_partition))
WHERE kind = 'upsert'"""
