"""How repositories are used over time: rolling activity from daily summaries, and bursts of pushes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ciflow.functions.payloads import decode_webhooks
from ciflow.operators.ordered import running_before
from ciflow.plans.duckdb_sql import decoded_single_field, last_field
from ciflow.plans.webhooks import HOOK_LOG, accepted_webhooks
from ciflow.session import fresh_dir
from ciflow.sources.logs import read_log

SKETCH_BITS = 14  # a HyperLogLog of 2^14 registers: a relative standard error of 0.8%
BURST_GAP = "INTERVAL 10 MINUTES"


def daily_repositories(log: DataFrame) -> DataFrame:
    """One small summary per day: ``day`` and ``repos``, a mergeable sketch of the repositories with webhooks."""
    hooks = accepted_webhooks(log).select(F.to_date("ts").alias("day"), "repo")
    return hooks.groupBy("day").agg(F.hll_sketch_agg("repo", SKETCH_BITS).alias("repos"))


def active_repositories(daily: DataFrame, spans: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Per day of ``daily``, about how many repositories were active in the days that end with it.

    Every summary is merged into the days it counts for; the log isn't needed.
    """
    counted = daily.select("repos", F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("age"), F.col("day").alias("_from"))
    counted = counted.select(F.date_add("_from", F.col("age")).alias("day"), "age", "repos")
    merged = counted.join(daily.select("day"), "day", "left_semi").groupBy("day").agg(
        *[F.hll_union_agg(F.when(F.col("age") < n, F.col("repos"))).alias(f"repos_{n}d") for n in spans]
    )
    return merged.select("day", *[F.hll_sketch_estimate(f"repos_{n}d").alias(f"repos_{n}d") for n in spans])


def webhook_active_repos_rolling(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one summary per day to ``out_dir``, then estimate active repositories over 7 and 30 days from them."""
    out = out_dir or fresh_dir(spark, "daily_repositories")
    daily_repositories(read_log(spark, data_dir, HOOK_LOG)).write.parquet(out)
    return active_repositories(spark.read.parquet(out))


def push_bursts(log: DataFrame) -> DataFrame:
    """Webhooks of one repository and ref that follow each other within ten minutes, as one row per burst.

    A webhook opens a burst if no earlier one is within reach; the number of bursts
    opened so far then tells the burst of each.  Both are running values over the
    same ordered slices, so a burst may hold any share of the log.
    """
    hooks = decode_webhooks(log, fields=("ref",)).filter(F.col("reason").isNull())
    position = ["ts", "log_partition", "log_offset"]
    group = ["repo", "ref"]
    hooks = hooks.select(*group, *position, F.col("ts").alias("seen"))
    followed = running_before(hooks, group, position, {"last": ("max", "seen")}, distinct=True, keep_slices=True)
    opens = F.coalesce(F.col("ts") > F.col("last") + F.expr(BURST_GAP), F.lit(True)).cast("long")
    counted = running_before(followed.withColumn("opens", opens).withColumn("opened", F.col("opens")), group, position, {"before": ("sum", "opened")})
    burst = (F.coalesce("before", F.lit(0)) + F.col("opens")).alias("_burst")
    return counted.groupBy(*group, burst).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("webhooks")
    ).drop("_burst")


def webhook_push_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pushes to the same branch into bursts, so that one build can serve each."""
    return push_bursts(read_log(spark, data_dir, HOOK_LOG))


# DuckDB SQL stating what the job above returns, over views named like the tables.
WEBHOOK_PUSH_BURSTS_SQL = f"""
SELECT repo, ref, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS webhooks FROM (
  SELECT *, sum(opens) OVER (PARTITION BY repo, ref ORDER BY ts, log_partition, log_offset) AS burst FROM (
    SELECT *, CASE WHEN ts <= lag(ts) OVER (PARTITION BY repo, ref ORDER BY ts, log_partition, log_offset) + INTERVAL 10 MINUTES
                   THEN 0 ELSE 1 END AS opens
    FROM (SELECT DISTINCT ON (log_partition, log_offset) repo, ts, log_partition, log_offset,
                 CASE WHEN json_type({last_field("value", "ref")}) = 'VARCHAR' THEN json_extract_string({last_field("value", "ref")}, '$') END AS ref
          FROM ({decoded_single_field("hook_log", "repo", "repo")}) WHERE reason IS NULL)))
GROUP BY repo, ref, burst"""
