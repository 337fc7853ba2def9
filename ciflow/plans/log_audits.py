"""Checks of a log as delivered: copies, order and completeness.

None of these decode values.  ``(log_partition, log_offset)`` identifies a
record; a redelivered record repeats its row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ciflow.operators.ordered import running_max_before
from ciflow.session import fresh_dir
from ciflow.sources.logs import ENVELOPE_COLUMNS, read_log

HOOK_LOG = "hook_log"
RECORD = ["log_partition", "log_offset"]


def redeliveries(log: DataFrame) -> DataFrame:
    """Records seen in more than one row: ``copies`` and whether all copies agree (nulls match nulls).

    Counting copies shuffles two numbers per row.  Only rows of repeated records
    are then compared in full, and the planner picks a broadcast for that
    semi-join when the repeated ids turn out small at run time.
    """
    copies = log.groupBy(*RECORD).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    repeated = log.join(copies.select(*RECORD), RECORD, "left_semi")
    versions = repeated.groupBy(*RECORD).agg(F.count_distinct(F.struct("key", "value", "ts")).alias("_versions"))
    return copies.join(versions, RECORD).select(*RECORD, "copies", (F.col("_versions") == 1).alias("identical"))


def webhook_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Webhook records delivered more than once, to size at-least-once duplication."""
    return redeliveries(read_log(spark, data_dir, HOOK_LOG))


def dedupe_log(log: DataFrame) -> DataFrame:
    """One row per record; of differing copies an arbitrary one is kept."""
    return log.dropDuplicates(RECORD).select(*ENVELOPE_COLUMNS)


def webhook_log_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a copy of the webhook log to ``out_dir`` with every record once."""
    out = out_dir or fresh_dir(spark, "webhook_log_dedup")
    dedupe_log(read_log(spark, data_dir, HOOK_LOG)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def late_records(log: DataFrame) -> DataFrame:
    """Records whose ``ts`` is earlier than that of an earlier record of the same partition.

    ``lateness_us`` is the greatest earlier ``ts`` minus the record's ``ts``.  A
    log partition can hold a large share of the log, so the running maximum is
    computed over ordered slices rather than one window per partition; copies
    of a record are dropped inside the slicing shuffle.
    """
    records = log.select("log_partition", "log_offset", "key", "ts")
    with_prior = running_max_before(records, ["log_partition"], ["log_offset"], "ts", "_prior", distinct=True)
    late = with_prior.filter(F.col("ts") < F.col("_prior"))
    return late.select(
        "log_partition", "log_offset", "key", "ts",
        F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("_prior")).alias("lateness_us"),
    )


def webhook_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late webhook records with their lateness in microseconds."""
    return late_records(read_log(spark, data_dir, HOOK_LOG))


def offset_audit(log: DataFrame) -> DataFrame:
    """Per log partition: rows, distinct records, repeats, offset range, missing offsets, null keys, ts range."""
    per = log.groupBy("log_partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("log_offset").alias("records"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return per.select(
        "log_partition", "rows", "records",
        (F.col("rows") - F.col("records")).alias("repeats"),
        "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
        "null_keys", "first_ts", "last_ts",
    )


def webhook_log_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-partition completeness summary of the webhook log."""
    return offset_audit(read_log(spark, data_dir, HOOK_LOG))


# DuckDB SQL stating what the jobs above return, over a view named hook_log.
WEBHOOK_REDELIVERIES_SQL = """
SELECT log_partition, log_offset, count(*) AS copies,
       count(DISTINCT (coalesce(key, chr(0)), coalesce(value, chr(0)), ts, key IS NULL, value IS NULL)) = 1 AS identical
FROM hook_log GROUP BY log_partition, log_offset HAVING count(*) > 1"""
WEBHOOK_LATE_RECORDS_SQL = """
SELECT log_partition, log_offset, key, ts, date_diff('microsecond', ts, prior) AS lateness_us
FROM (SELECT *, max(ts) OVER (PARTITION BY log_partition ORDER BY log_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM (SELECT DISTINCT ON (log_partition, log_offset) * FROM hook_log))
WHERE ts < prior"""
WEBHOOK_LOG_OFFSET_AUDIT_SQL = """
SELECT log_partition, count(*) AS rows, count(DISTINCT log_offset) AS records,
       count(*) - count(DISTINCT log_offset) AS repeats,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       max(log_offset) - min(log_offset) + 1 - count(DISTINCT log_offset) AS missing,
       count(*) FILTER (WHERE key IS NULL) AS null_keys, min(ts) AS first_ts, max(ts) AS last_ts
FROM hook_log GROUP BY log_partition"""
