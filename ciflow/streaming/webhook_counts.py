"""Running webhook counts per repository, kept as streaming state.

One stream decodes the webhook log and appends every row to ``<out>/webhooks``,
rejects apart with their reason.  A second one counts the accepted rows per
repository.  The counts are its state: they are written with every micro-batch
and other jobs read them from the checkpoint (:func:`read_counts`).  Restarting on
the same checkpoint continues the counts; a fresh checkpoint and output folder
rebuild them from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from ciflow.functions.payloads import decode_webhooks
from ciflow.plans.duckdb_sql import LOG_PARTS_SQL, decoded_single_field
from ciflow.plans.lookups import LOOKUPS, answer_count_lookups, write_count_table
from ciflow.session import fresh_dir
from ciflow.sources.logs import ENVELOPE, ENVELOPE_COLUMNS, read_log, read_log_stream, read_table, table_path
from ciflow.streaming.common import (
    prepare_state, read_accepted_stream, read_state, read_state_changes, start_decoding, start_linked, with_trigger,
)
from ciflow.streaming.parts import last_batch, part_of_batch, run_in_parts

COUNT_QUERY = "webhook_counts"
COUNT_COLUMNS = {"repo": "key.repo", "webhook_count": "value.count"}
COUNTS = "repo STRING, webhook_count BIGINT"
DECODED = StructType(ENVELOPE.fields[:]).add("repo", StringType()).add("reason", StringType())


def start_webhook_decoding(
    spark: SparkSession,
    log_path: str | DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Starts the stream from the webhook log to ``<out>/webhooks``; only rejects keep their raw value there."""
    decoded = decode_webhooks(read_log_stream(spark, log_path, max_files_per_trigger))
    raw = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    rows = decoded.select(*[raw if c == "value" else F.col(c) for c in ENVELOPE_COLUMNS], "repo", "reason")
    return start_decoding(rows, F.col("reason").isNull(), f"{out_dir}/webhooks", f"{checkpoint_dir}/webhooks", processing_time)


def read_accepted_webhooks(spark: SparkSession, out_dir: str) -> DataFrame:
    """The accepted webhooks that :func:`start_webhook_decoding` writes, as a stream."""
    return read_accepted_stream(spark, f"{out_dir}/webhooks", DECODED)


def _query_name(checkpoint_dir: str) -> str:
    """The count query's name, unique per checkpoint so that several can run at once."""
    tail = "".join(ch if ch.isalnum() else "_" for ch in checkpoint_dir.rstrip("/").split("/")[-1])
    return f"{COUNT_QUERY}_{tail}"


def start_webhook_counts(
    spark: SparkSession,
    log_path: str | DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    once: bool = False,
) -> list[StreamingQuery]:
    """Starts the decoding and the counting stream; returns both.

    With ``once`` a record counts once however often the log delivers it.  The
    stream then also remembers every record's position, some tens of bytes each
    on the executors' disks, as a copy may come at any later time.
    """
    prepare_state(spark)

    def count() -> StreamingQuery:
        accepted = read_accepted_webhooks(spark, out_dir)
        if once:
            accepted = accepted.dropDuplicates(["log_partition", "log_offset"])
        counts = accepted.groupBy("repo").agg(F.count(F.lit(1)).alias("webhook_count"))
        writer = counts.writeStream.outputMode("update").queryName(_query_name(checkpoint_dir)).format("noop")
        return with_trigger(writer.option("checkpointLocation", f"{checkpoint_dir}/counts"), processing_time).start()

    decode = (spark, log_path, out_dir, checkpoint_dir, processing_time, max_files_per_trigger)
    return start_linked([lambda: start_webhook_decoding(*decode), count], processing_time)


def read_counts(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """The count table as of the last committed micro-batch: ``repo, webhook_count``."""
    return read_state(spark, f"{checkpoint_dir}/counts", COUNT_COLUMNS, COUNTS)


def read_count_changes(spark: SparkSession, checkpoint_dir: str, since: int = 0) -> DataFrame:
    """The counts that micro-batch ``since`` and later ones changed: ``batch_id, repo, webhook_count``."""
    return read_state_changes(spark, f"{checkpoint_dir}/counts", COUNT_COLUMNS, COUNTS, since)


def webhook_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count webhooks per repository with the streaming job, over the whole log, and return the count table."""
    out, checkpoint = fresh_dir(spark, "webhook_counts"), fresh_dir(spark, "webhook_counts_ck")
    start_webhook_counts(spark, table_path(data_dir, "hook_log"), out, checkpoint)
    return read_counts(spark, checkpoint)


def webhook_count_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the count stream over the whole log, then work out the counts from the changes to its state.

    This is how a job follows the running counts without reading them all each
    time: it applies, in order, what the micro-batches since its last visit changed.
    """
    out, checkpoint = fresh_dir(spark, "webhook_counts"), fresh_dir(spark, "webhook_counts_ck")
    start_webhook_counts(spark, table_path(data_dir, "hook_log"), out, checkpoint)
    changes = read_count_changes(spark, checkpoint)
    return changes.groupBy("repo").agg(F.max_by("webhook_count", "batch_id").alias("webhook_count"))


def webhook_count_lookup_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the count lookups from a table of the counts that the stream keeps, without counting the log again."""
    path = fresh_dir(spark, "count_table")
    write_count_table(webhook_count_job(spark, data_dir), path)
    return answer_count_lookups(read_table(spark, data_dir, LOOKUPS), spark.read.parquet(path).drop("bucket"))


def webhook_count_once_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count webhooks per repository with the streaming job, every record once however often it was delivered."""
    out, checkpoint = fresh_dir(spark, "webhook_once"), fresh_dir(spark, "webhook_once_ck")
    start_webhook_counts(spark, table_path(data_dir, "hook_log"), out, checkpoint, once=True)
    return read_counts(spark, checkpoint).withColumnRenamed("webhook_count", "webhooks")


def webhook_count_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count webhooks from a log that lands in parts, resuming after each: the counts that each part changed."""
    out, checkpoint = fresh_dir(spark, "webhook_counts"), fresh_dir(spark, "webhook_counts_ck")

    def run(landed: str) -> int:
        start_webhook_counts(spark, landed, out, checkpoint)
        return last_batch(spark, f"{checkpoint}/counts")

    ends = run_in_parts(spark, read_log(spark, data_dir, "hook_log"), run)
    changes = read_count_changes(spark, checkpoint).withColumn("part", part_of_batch(ends))
    return changes.groupBy("part", "repo").agg(F.max_by("webhook_count", "batch_id").alias("webhook_count"))


# DuckDB SQL stating what the jobs above return, over views named like the tables.
_HOOK_PARTS_SQL = decoded_single_field(f"({LOG_PARTS_SQL.format(log='hook_log')})", "repo", "repo")
WEBHOOK_COUNT_RESUME_SQL = f"""
SELECT part, repo, CAST(sum(count(*)) OVER (PARTITION BY repo ORDER BY part) AS BIGINT) AS webhook_count
FROM ({_HOOK_PARTS_SQL}) WHERE reason IS NULL GROUP BY part, repo"""
WEBHOOK_COUNT_ONCE_JOB_SQL = f"""
SELECT repo, count(DISTINCT (log_partition, log_offset)) AS webhooks FROM ({_HOOK_PARTS_SQL}) WHERE reason IS NULL GROUP BY repo"""
