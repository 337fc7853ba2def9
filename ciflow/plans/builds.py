"""Builds: webhooks numbered per repository, and checks of the recorded build log.

A build number is the 1-based position of an accepted webhook among the
accepted webhooks of its repository, ordered by (ts, log_partition,
log_offset).  The recorded build log (``build_log``) carries
``{"number": N, "webhook": {"repo": ...}}`` values keyed by repository.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ciflow.functions.payloads import decode_builds, encode_build
from ciflow.operators.ordered import number_within_groups
from ciflow.plans.duckdb_sql import decoded_builds
from ciflow.plans.webhooks import ACCEPTED_WEBHOOKS_SQL, HOOK_LOG, accepted_webhooks, counts_by_repo
from ciflow.sources.logs import read_log

BUILD_LOG = "build_log"
BUILD_ORDER = ["ts", "log_partition", "log_offset"]
RECENT = 10


def number_builds(log: DataFrame) -> DataFrame:
    """``repo, number, log_partition, log_offset, ts`` for every accepted webhook.

    Numbering runs over ordered slices, so a repository holding a large share
    of the log is numbered by many tasks (see :mod:`ciflow.operators.ordered`).
    """
    accepted = accepted_webhooks(log).select("repo", "log_partition", "log_offset", "ts")
    return number_within_groups(accepted, ["repo"], BUILD_ORDER).select(
        "repo", "number", "log_partition", "log_offset", "ts"
    )


def build_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch numbering of the webhook log's accepted webhooks as builds."""
    return number_builds(read_log(spark, data_dir, HOOK_LOG))


def build_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository: builds, highest number, time of the first and last build, ten latest numbers.

    Numbers run 1..n per repository, so all of this follows from the count and
    the ts range without numbering: build 1 has the least ts, build n the greatest.
    """
    accepted = accepted_webhooks(read_log(spark, data_dir, HOOK_LOG))
    per_repo = accepted.groupBy("repo").agg(
        F.count(F.lit(1)).alias("builds"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    recent = F.sequence(F.greatest(F.col("builds") - (RECENT - 1), F.lit(1)), F.col("builds"))
    return per_repo.select(
        "repo", "builds", F.col("builds").alias("last_number"), "first_ts", "last_ts", recent.alias("recent")
    )


def build_log_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every build log row typed as a build (number, repo) or a reject with a reason."""
    decoded = decode_builds(read_log(spark, data_dir, BUILD_LOG))
    return decoded.select("key", "number", "repo", "reason", "log_partition", "log_offset", "ts")


def build_log_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted build log rows re-encoded in the canonical nested JSON form; extra fields dropped."""
    decoded = decode_builds(read_log(spark, data_dir, BUILD_LOG)).filter(F.col("reason").isNull())
    return decoded.select(
        "key", encode_build(F.col("number"), F.col("repo")).alias("value"), "log_partition", "log_offset", "ts"
    )


def recorded_builds(log: DataFrame) -> DataFrame:
    """Accepted build records with a key, once per (log_partition, log_offset)."""
    decoded = decode_builds(log).filter(F.col("reason").isNull() & F.col("key").isNotNull())
    return decoded.select("key", "number", "repo", "log_partition", "log_offset").dropDuplicates(
        ["log_partition", "log_offset"]
    )


def latest_numbers(builds: DataFrame, top: int = RECENT) -> DataFrame:
    """``key, recent``: the ``top`` greatest distinct numbers of each key, ascending.

    The rank filter is planned as a per-task top-``top`` before the shuffle, so
    only ``top`` rows per key and task move, however busy the key.
    """
    distinct = builds.select("key", "number").distinct()
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("number")))
    top_rows = distinct.withColumn("_rank", rank).filter(F.col("_rank") <= top)
    return top_rows.groupBy("key").agg(F.sort_array(F.collect_list("number")).alias("recent"))


def build_log_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key of the recorded build log: builds, highest number, distinct numbers, ten latest numbers."""
    builds = recorded_builds(read_log(spark, data_dir, BUILD_LOG))
    per_number = builds.groupBy("key", "number").agg(F.count(F.lit(1)).alias("_records"))
    per_key = per_number.groupBy("key").agg(
        F.sum("_records").alias("builds"),
        F.max("number").alias("last_number"),
        F.count(F.lit(1)).alias("distinct_numbers"),
    )
    return per_key.join(latest_numbers(builds), "key").select(
        "key", F.col("builds").cast("long"), "last_number", "distinct_numbers", "recent"
    )


def build_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbering faults per key: missing and reused numbers, non-positive numbers, foreign payloads."""
    builds = recorded_builds(read_log(spark, data_dir, BUILD_LOG))
    per_number = builds.groupBy("key", "number").agg(
        F.count(F.lit(1)).alias("_records"),
        F.count_if(F.col("repo") != F.col("key")).alias("_foreign"),
    )
    positive = F.col("number") > 0
    per_key = per_number.groupBy("key").agg(
        F.min(F.when(positive, F.col("number"))).alias("_low"),
        F.max(F.when(positive, F.col("number"))).alias("_high"),
        F.count_if(positive).alias("_present"),
        F.count_if(F.col("_records") > 1).alias("reused"),
        F.sum(F.when(~positive, F.col("_records")).otherwise(F.lit(0))).alias("nonpositive"),
        F.sum("_foreign").alias("foreign"),
    )
    missing = F.coalesce(F.col("_high") - F.col("_low") + 1 - F.col("_present"), F.lit(0))
    out = per_key.select(
        "key", missing.cast("long").alias("missing"), F.col("reused").cast("long"),
        F.col("nonpositive").cast("long"), F.col("foreign").cast("long"),
    )
    return out.filter((F.col("missing") > 0) | (F.col("reused") > 0) | (F.col("nonpositive") > 0) | (F.col("foreign") > 0))


def build_webhook_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Webhooks received against builds recorded, per repository, to find lagging or leading ones."""
    hooks = counts_by_repo(read_log(spark, data_dir, HOOK_LOG)).select(
        F.col("repo").alias("name"), F.col("webhook_count").alias("webhooks")
    )
    builds = recorded_builds(read_log(spark, data_dir, BUILD_LOG))
    recorded = builds.groupBy("key").agg(F.count(F.lit(1)).alias("builds"), F.max("number").alias("last_number"))
    joined = hooks.join(recorded.withColumnRenamed("key", "name"), "name", "full_outer")
    webhooks = F.coalesce(F.col("webhooks"), F.lit(0))
    built = F.coalesce(F.col("builds"), F.lit(0))
    return joined.select(
        F.col("name").alias("repo"), webhooks.alias("webhooks"), built.alias("builds"), "last_number",
        (webhooks - built).alias("difference"),
    )


# DuckDB SQL stating what the jobs above return, over views named hook_log and build_log.
DECODED_BUILDS_SQL = decoded_builds("build_log")
RECORDED_BUILDS_SQL = f"""
SELECT DISTINCT ON (log_partition, log_offset) key, number, repo, log_partition, log_offset
FROM ({DECODED_BUILDS_SQL}) WHERE reason IS NULL AND key IS NOT NULL"""

BUILD_NUMBERING_SQL = f"""
SELECT repo, row_number() OVER (PARTITION BY repo ORDER BY ts, log_partition, log_offset) AS number,
       log_partition, log_offset, ts
FROM ({ACCEPTED_WEBHOOKS_SQL})"""
BUILD_HISTORY_SQL = f"""
SELECT repo, count(*) AS builds, count(*) AS last_number, min(ts) AS first_ts, max(ts) AS last_ts,
       list(number ORDER BY number) FILTER (WHERE number > count_all - 10) AS recent
FROM (SELECT *, count(*) OVER (PARTITION BY repo) AS count_all FROM ({BUILD_NUMBERING_SQL})) GROUP BY repo"""
BUILD_LOG_DECODE_SQL = f"SELECT key, number, repo, reason, log_partition, log_offset, ts FROM ({DECODED_BUILDS_SQL})"
BUILD_LOG_HISTORY_SQL = f"""
SELECT key, count(*) AS builds, max(number) AS last_number, count(DISTINCT number) AS distinct_numbers,
       list_sort(list_slice(list_sort(list_distinct(list(number)), 'DESC'), 1, 10)) AS recent
FROM ({RECORDED_BUILDS_SQL}) GROUP BY key"""
BUILD_NUMBER_GAPS_SQL = f"""
SELECT * FROM (
  SELECT b.key,
         coalesce(max(number) FILTER (WHERE number > 0) - min(number) FILTER (WHERE number > 0) + 1
                  - count(DISTINCT number) FILTER (WHERE number > 0), 0) AS missing,
         (SELECT count(*) FROM (SELECT number FROM ({RECORDED_BUILDS_SQL}) r WHERE r.key = b.key
                                GROUP BY number HAVING count(*) > 1)) AS reused,
         count(*) FILTER (WHERE number <= 0) AS nonpositive,
         count(*) FILTER (WHERE repo <> key) AS "foreign"
  FROM ({RECORDED_BUILDS_SQL}) b GROUP BY b.key)
WHERE missing > 0 OR reused > 0 OR nonpositive > 0 OR "foreign" > 0"""
BUILD_WEBHOOK_RECONCILIATION_SQL = f"""
SELECT coalesce(h.repo, b.key) AS repo, coalesce(h.webhooks, 0) AS webhooks, coalesce(b.builds, 0) AS builds,
       b.last_number, coalesce(h.webhooks, 0) - coalesce(b.builds, 0) AS difference
FROM (SELECT repo, count(*) AS webhooks FROM ({ACCEPTED_WEBHOOKS_SQL}) GROUP BY repo) h
FULL OUTER JOIN (SELECT key, count(*) AS builds, max(number) AS last_number FROM ({RECORDED_BUILDS_SQL}) GROUP BY key) b
ON h.repo = b.key"""
BUILD_NUMBERING_JOB_SQL = f"""
SELECT repo AS key, number, '{{"number":' || number || ',"webhook":' || json_object('repo', repo)::VARCHAR || '}}' AS value,
       log_partition, log_offset, ts
FROM ({BUILD_NUMBERING_SQL})"""
