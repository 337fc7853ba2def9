"""Build numbering as a stream: one counter per repository that survives restarts.

The accepted webhooks of the decoded log (see :mod:`ciflow.streaming.webhook_counts`)
reach the numbering stream on two ways: as they are, and counted per repository.
The counts are the stream's state, one counter per repository.  So a micro-batch
``N`` gets its webhooks together with each repository's count after ``N``, and its
builds get the numbers up to that count, ordered by (ts, log_partition,
log_offset).  A number once written never changes: later webhooks, even with an
earlier ts, continue from the counter.

The webhooks of a micro-batch are numbered over ordered slices, so a repository
holding a large share of a batch is numbered by many tasks rather than sorted in
one.  Micro-batch ``N`` writes its builds to ``<out>/build_log/batch_id=N``.  A
retried one starts from the same state and overwrites its own folder, so a
restart neither repeats nor skips a build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ciflow.functions.payloads import encode_build
from ciflow.operators.ordered import number_within_groups
from ciflow.plans.duckdb_sql import LOG_PARTS_SQL, decoded_single_field
from ciflow.session import fresh_dir, scratch
from ciflow.sources.logs import read_log, table_path, write_batch
from ciflow.streaming.common import prepare_state, start_linked, with_trigger
from ciflow.streaming.parts import run_in_parts, with_part
from ciflow.streaming.webhook_counts import read_accepted_webhooks, start_webhook_decoding

ORDER = ["ts", "log_partition", "log_offset"]


def with_counters(accepted: DataFrame) -> DataFrame:
    """A stream of accepted webhooks together with each repository's running count, as rows with ``counter``."""
    rows = accepted.select("repo", *ORDER, F.lit(None).cast("long").alias("counter"))
    nowhere = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ORDER]
    counters = accepted.groupBy("repo").agg(F.count(F.lit(1)).alias("counter"))
    return rows.unionByName(counters.select("repo", *nowhere, "counter"))


def number_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Numbers a micro-batch of webhooks and counters, and writes its builds."""
    with scratch(batch.sparkSession):
        batch = batch.persist()  # computed once: it moves the counters
        try:
            rows = batch.filter(F.col("counter").isNull()).drop("counter")
            counters = batch.filter(F.col("counter").isNotNull()).select("repo", "counter")
            sizes = rows.groupBy("repo").agg(F.count(F.lit(1)).alias("size"))
            # one row per repository in the batch; it meets the batch's run table, not its rows
            offsets = counters.join(sizes, "repo").select("repo", (F.col("counter") - F.col("size")).alias("offset"))
            numbered = number_within_groups(rows, ["repo"], ORDER, offsets=offsets, cached=True)
            value = encode_build(F.col("number"), F.col("repo")).alias("value")
            write_batch(numbered.select(F.col("repo").alias("key"), "number", value, *ORDER), batch_id, f"{out_dir}/build_log")
        finally:
            batch.unpersist()


def start_build_numbering(
    spark: SparkSession,
    log_path: str | DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Starts the decoding and the numbering stream; builds go to ``<out>/build_log``."""
    prepare_state(spark)

    def number() -> StreamingQuery:
        writer = with_counters(read_accepted_webhooks(spark, out_dir)).writeStream.outputMode("update")
        writer = writer.option("checkpointLocation", f"{checkpoint_dir}/builds")
        return with_trigger(writer.foreachBatch(lambda batch, n: number_batch(batch, n, out_dir)), processing_time).start()

    decode = (spark, log_path, out_dir, checkpoint_dir, processing_time, max_files_per_trigger)
    return start_linked([lambda: start_webhook_decoding(*decode), number], processing_time)


def read_builds(spark: SparkSession, out_dir: str) -> DataFrame:
    """The build log written by the numbering stream."""
    return spark.read.parquet(f"{out_dir}/build_log").select(
        "key", "number", "value", "log_partition", "log_offset", "ts"
    )


def build_numbering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the webhook log's accepted webhooks as builds with the streaming job; return the build log."""
    out, checkpoint = fresh_dir(spark, "build_numbering"), fresh_dir(spark, "build_numbering_ck")
    start_build_numbering(spark, table_path(data_dir, "hook_log"), out, checkpoint)
    return read_builds(spark, out)


def build_numbering_job_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number builds from a webhook log that lands in parts, with a restart after each.

    Beside each number stands the one that a single run would have given.
    """
    out, checkpoint = fresh_dir(spark, "build_numbering"), fresh_dir(spark, "build_numbering_ck")
    log = read_log(spark, data_dir, "hook_log")
    run_in_parts(spark, log, lambda landed: start_build_numbering(spark, landed, out, checkpoint))
    builds = read_builds(spark, out).withColumnRenamed("key", "repo").drop("value")
    # the build log is a table already: slicing it needs no copy, and the part of each build follows afterwards
    both = number_within_groups(builds, ["repo"], [*ORDER, "number"], out="one_run_number", cached=True)
    return with_part(both, log).select("part", "repo", "number", "one_run_number", "log_partition", "log_offset", "ts")


# DuckDB SQL stating what the job above returns, over views named like the tables.
BUILD_NUMBERING_JOB_INCREMENTS_SQL = f"""
SELECT part, repo, number, row_number() OVER (PARTITION BY repo ORDER BY ts, log_partition, log_offset, number) AS one_run_number,
       log_partition, log_offset, ts
FROM (SELECT *, row_number() OVER (PARTITION BY repo ORDER BY part, ts, log_partition, log_offset) AS number
      FROM ({decoded_single_field(f"({LOG_PARTS_SQL.format(log='hook_log')})", "repo", "repo")}) WHERE reason IS NULL)"""
