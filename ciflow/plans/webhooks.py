"""Batch jobs over the webhook log (``hook_log``).

Every job decodes values with :func:`ciflow.functions.decode_webhooks`; a row is
accepted when its value is one JSON object whose ``repo`` is a JSON string.
Redelivered rows count like any other row unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ciflow.functions.payloads import decode_webhooks, encode_webhook
from ciflow.operators.components import connected_components
from ciflow.operators.sketches import approx_distinct, heavy_hitters, value_quantiles
from ciflow.operators.spread import spread_join
from ciflow.plans.duckdb_sql import decoded_single_field
from ciflow.session import fresh_dir
from ciflow.sources.logs import publish, read_log

HOOK_LOG = "hook_log"


def accepted_webhooks(log: DataFrame) -> DataFrame:
    """Accepted rows of a webhook log, with their decoded ``repo``."""
    return decode_webhooks(log).filter(F.col("reason").isNull())


def counts_by_repo(log: DataFrame) -> DataFrame:
    """``repo, webhook_count``: accepted rows per payload repository; the record key plays no part."""
    return accepted_webhooks(log).groupBy("repo").agg(F.count(F.lit(1)).alias("webhook_count"))


def counts_by_key(log: DataFrame) -> DataFrame:
    """``key, webhook_count``: accepted rows per record key, unkeyed rows dropped, as the service groups them."""
    keyed = accepted_webhooks(log).filter(F.col("key").isNotNull())
    return keyed.groupBy("key").agg(F.count(F.lit(1)).alias("webhook_count"))


def webhook_count_by_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many webhooks each repository has received, over the whole log."""
    return counts_by_repo(read_log(spark, data_dir, HOOK_LOG))


def webhook_count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Webhook counts per record key, exactly as the service's keyed count groups them."""
    return counts_by_key(read_log(spark, data_dir, HOOK_LOG))


def webhook_log_decode(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every row of the webhook log, typed: accepted with its repo, or rejected with a reason.

    The rows are written once to ``out_dir`` split by outcome; the rejected half
    (``outcome=rejected``) is the quarantine that producers are asked to fix, and
    keeps the raw value so that a fixed record can be replayed.
    """
    out = out_dir or fresh_dir(spark, "webhook_log_decode")
    rejected = F.col("reason").isNotNull()
    decoded = decode_webhooks(read_log(spark, data_dir, HOOK_LOG)).select(
        "log_partition", "log_offset", "key", "repo", "reason", "ts",
        F.when(rejected, F.col("value")).alias("value"),
        F.when(rejected, F.lit("rejected")).otherwise(F.lit("accepted")).alias("outcome"),
    )
    decoded.write.mode("overwrite").partitionBy("outcome").parquet(out)
    return spark.read.parquet(out).select("log_partition", "log_offset", "key", "repo", "reason", "ts")


def webhook_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted webhooks per repository per calendar day of the producer timestamp."""
    accepted = accepted_webhooks(read_log(spark, data_dir, HOOK_LOG))
    return accepted.groupBy("repo", F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("webhook_count"))


def webhook_cumulative_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each repository's count as of the end of each day with webhooks: the count store as a time series.

    The days come from the producer timestamp.  The running sum runs over the
    daily counts, so a busy repository contributes one row per day to the window.
    """
    accepted = accepted_webhooks(read_log(spark, data_dir, HOOK_LOG))
    daily = accepted.groupBy("repo", F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("webhooks"))
    upto = Window.partitionBy("repo").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("repo", "day", "webhooks", F.sum("webhooks").over(upto).alias("webhook_count"))


def daily_active_repos(log: DataFrame) -> DataFrame:
    """``day, active_repos, webhooks`` over a webhook log's accepted rows.

    The (repository, day) pairs are counted per task before the shuffle, and
    the days are then summed from those pairs, so a repository that sends a
    third of the log costs one row per task in each exchange.
    """
    accepted = accepted_webhooks(log)
    pairs = accepted.groupBy("repo", F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("day").agg(
        F.count(F.lit(1)).alias("active_repos"), F.sum("_n").cast("long").alias("webhooks")
    )


def webhook_daily_active_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per producer-time day: repositories with accepted webhooks that day, and the webhooks."""
    return daily_active_repos(read_log(spark, data_dir, HOOK_LOG))


def hourly_peaks(log: DataFrame) -> DataFrame:
    """``repo, peak_hour, peak_webhooks, active_hours, webhooks`` over a webhook log's accepted rows.

    Hours are tumbling event-time windows; on a tie the earliest hour wins.
    Both aggregations combine per task, so a busy repository is one row per
    task in each exchange.
    """
    accepted = accepted_webhooks(log)
    hourly = accepted.groupBy("repo", F.window("ts", "1 hour").start.alias("hour")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    # the smallest (-count, hour) is the busiest hour, the earliest among equals
    peak = F.min(F.struct((-F.col("_n")).alias("_neg"), F.col("hour"))).alias("_peak")
    per_repo = hourly.groupBy("repo").agg(
        peak, F.count(F.lit(1)).alias("active_hours"), F.sum("_n").cast("long").alias("webhooks")
    )
    return per_repo.select(
        "repo", F.col("_peak.hour").alias("peak_hour"), (-F.col("_peak._neg")).alias("peak_webhooks"),
        "active_hours", "webhooks",
    )


def webhook_hourly_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository: its busiest producer-time hour and how many webhooks arrived in it.

    This sizes build runners for bursts rather than averages.  Also reported:
    hours with at least one webhook, and all accepted webhooks.
    """
    return hourly_peaks(read_log(spark, data_dir, HOOK_LOG))


def webhook_top_repos(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` repositories with the most accepted webhooks; ties by name."""
    counts = counts_by_repo(read_log(spark, data_dir, HOOK_LOG))
    leaders = counts.orderBy(F.desc("webhook_count"), F.asc("repo")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("webhook_count"), F.asc("repo")))
    return leaders.select(rank.alias("rank"), "repo", "webhook_count")


def webhook_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected webhook records per day and reason, with their share of the day's rows."""
    decoded = decode_webhooks(read_log(spark, data_dir, HOOK_LOG))
    per_day = decoded.groupBy(F.to_date("ts").alias("day"), "reason").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("day"))
    return (
        per_day.withColumn("_total", total)
        .filter(F.col("reason").isNotNull())
        .select("day", "reason", F.col("rows").alias("rejected"), (F.col("rows") / F.col("_total")).alias("share"))
    )


def webhook_key_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record keys that differ from their payload repository (mirrors, case or space variants)."""
    accepted = accepted_webhooks(read_log(spark, data_dir, HOOK_LOG))
    mismatched = accepted.filter(F.col("key").isNotNull() & (F.col("key") != F.col("repo")))
    return mismatched.groupBy("key", "repo").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def webhook_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None, partitions: int = 8) -> DataFrame:
    """Re-encode accepted webhooks as a log keyed by repository and append it to ``out_dir``.

    This is the backfill the producer should have sent: key = repo, value =
    ``{"repo":...}``, the partition a hash of the key, offsets in source order.
    """
    out = out_dir or fresh_dir(spark, "webhook_publish")
    accepted = accepted_webhooks(read_log(spark, data_dir, HOOK_LOG))
    rows = accepted.select(
        F.col("repo").alias("key"),
        encode_webhook(F.col("repo")).alias("value"),
        "ts",
        F.col("log_partition").alias("_src_partition"),
        F.col("log_offset").alias("_src_offset"),
    )
    publish(rows, out, ["ts", "_src_partition", "_src_offset"], partitions)
    return spark.read.parquet(out)


def webhook_distinct_repos_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct repositories (accepted rows) and distinct record keys (all rows), in small memory."""
    decoded = decode_webhooks(read_log(spark, data_dir, HOOK_LOG))
    counted = decoded.select(F.when(F.col("reason").isNull(), F.col("repo")).alias("_repo"), "key")
    return approx_distinct(counted, {"distinct_repos": "_repo", "distinct_keys": "key"})


def webhook_heavy_hitters_approx(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Repositories taking at least ``share`` of accepted webhooks, found in one bounded-memory pass."""
    accepted = accepted_webhooks(read_log(spark, data_dir, HOOK_LOG))
    return heavy_hitters(accepted.select("repo"), "repo", share)


def webhook_count_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of per-repository webhook counts, and the exact maximum."""
    counts = counts_by_repo(read_log(spark, data_dir, HOOK_LOG))
    quantiles = value_quantiles(counts, "webhook_count", [0.5, 0.9, 0.99, 1.0])
    return quantiles.select(F.col("p").cast("double").alias("p"), F.col("v").cast("long").alias("count_at_p"))


def repo_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names linked as record key and payload repository, grouped transitively (mirrors, variants)."""
    accepted = accepted_webhooks(read_log(spark, data_dir, HOOK_LOG))
    links = accepted.filter(F.col("key").isNotNull() & (F.col("key") != F.col("repo"))).select(
        F.col("key").alias("src"), F.col("repo").alias("dst")
    ).distinct()
    labels = connected_components(links)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    # A giant group shares one label: deal its names over many tasks.
    sized = spread_join(labels, sizes, "component", F.col("vertex"), "inner")
    return sized.select(F.col("vertex").alias("name"), F.col("component").alias("group_id"), "group_size")


# DuckDB SQL stating what the jobs above return, over a view named hook_log.
DECODED_WEBHOOKS_SQL = decoded_single_field("hook_log", "repo", "repo")
ACCEPTED_WEBHOOKS_SQL = f"SELECT * FROM ({DECODED_WEBHOOKS_SQL}) WHERE reason IS NULL"

WEBHOOK_LOG_DECODE_SQL = (
    f"SELECT log_partition, log_offset, key, repo, reason, ts FROM ({DECODED_WEBHOOKS_SQL})"
)
WEBHOOK_COUNT_BY_REPO_SQL = f"SELECT repo, count(*) AS webhook_count FROM ({ACCEPTED_WEBHOOKS_SQL}) GROUP BY repo"
WEBHOOK_COUNT_BY_KEY_SQL = (
    f"SELECT key, count(*) AS webhook_count FROM ({ACCEPTED_WEBHOOKS_SQL}) WHERE key IS NOT NULL GROUP BY key"
)
WEBHOOK_DAILY_COUNTS_SQL = (
    f"SELECT repo, CAST(ts AS DATE) AS day, count(*) AS webhook_count FROM ({ACCEPTED_WEBHOOKS_SQL}) GROUP BY ALL"
)
WEBHOOK_CUMULATIVE_DAILY_COUNTS_SQL = f"""
SELECT repo, day, webhooks, sum(webhooks) OVER (PARTITION BY repo ORDER BY day) AS webhook_count
FROM (SELECT repo, CAST(ts AS DATE) AS day, count(*) AS webhooks FROM ({ACCEPTED_WEBHOOKS_SQL}) GROUP BY ALL)"""
WEBHOOK_DAILY_ACTIVE_REPOS_SQL = f"""
SELECT day, count(*) AS active_repos, CAST(sum(webhook_count) AS BIGINT) AS webhooks
FROM ({WEBHOOK_DAILY_COUNTS_SQL}) GROUP BY day"""
WEBHOOK_HOURLY_PEAKS_SQL = f"""
WITH hourly AS (SELECT repo, date_trunc('hour', ts) AS hour, count(*) AS n FROM ({ACCEPTED_WEBHOOKS_SQL}) GROUP BY ALL)
SELECT repo, hour AS peak_hour, n AS peak_webhooks, active_hours, webhooks FROM (
  SELECT repo, hour, n, count(*) OVER (PARTITION BY repo) AS active_hours,
         CAST(sum(n) OVER (PARTITION BY repo) AS BIGINT) AS webhooks,
         row_number() OVER (PARTITION BY repo ORDER BY n DESC, hour) AS rk
  FROM hourly)
WHERE rk = 1"""
WEBHOOK_TOP_REPOS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY webhook_count DESC, repo) AS INTEGER) AS rank, repo, webhook_count
FROM ({WEBHOOK_COUNT_BY_REPO_SQL}) ORDER BY webhook_count DESC, repo LIMIT 10"""
WEBHOOK_REJECT_COUNTS_SQL = f"""
SELECT day, reason, rows AS rejected, rows / sum(rows) OVER (PARTITION BY day) AS share
FROM (SELECT CAST(ts AS DATE) AS day, reason, count(*) AS rows FROM ({DECODED_WEBHOOKS_SQL}) GROUP BY ALL)
QUALIFY reason IS NOT NULL"""
WEBHOOK_KEY_MISMATCH_SQL = f"""
SELECT key, repo, count(*) AS deliveries, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({ACCEPTED_WEBHOOKS_SQL}) WHERE key IS NOT NULL AND key <> repo GROUP BY key, repo"""
REPO_ALIAS_GROUPS_SQL = f"""
WITH RECURSIVE links AS (
  SELECT DISTINCT key AS a, repo AS b FROM ({ACCEPTED_WEBHOOKS_SQL}) WHERE key IS NOT NULL AND key <> repo
), edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach(v, w) AS (SELECT a, b FROM edges UNION SELECT r.v, e.b FROM reach r JOIN edges e ON r.w = e.a),
groups AS (SELECT v AS name, least(v, min(w)) AS group_id FROM reach GROUP BY v)
SELECT name, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups"""
