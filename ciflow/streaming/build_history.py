"""Build history per repository, kept up to date from the build log.

One stream decodes the build log, a second one keeps each repository's history as
its state: how many builds it has, the highest number and the latest numbers.
Before they meet the state, builds are summed up per repository in the task that
reads them, so a busy repository costs a few rows a micro-batch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructType

from ciflow.functions.payloads import decode_builds
from ciflow.plans.duckdb_sql import LOG_PARTS_SQL, decoded_builds
from ciflow.session import fresh_dir
from ciflow.sources.logs import ENVELOPE, read_log, read_log_stream
from ciflow.streaming.common import (
    prepare_state, read_accepted_stream, read_state, read_state_changes, start_decoding, start_linked, with_trigger,
)
from ciflow.streaming.parts import last_batch, part_of_batch, run_in_parts

RECENT = 10
DECODED = StructType(ENVELOPE.fields[:]).add("number", LongType()).add("repo", StringType()).add("reason", StringType())
HISTORY = "builds BIGINT, last_number BIGINT, recent ARRAY<BIGINT>"
STATE_COLUMNS = {
    "key": "key.key", "builds": "value.groupState.builds", "last_number": "value.groupState.last_number",
    "recent": "value.groupState.recent",
}


# What each key's update returns; its history is the state.  A new frame per key would take longer than the merge.
UPDATED = pd.DataFrame({"updated": [True]})


def _latest(numbers: set[int]) -> list[int]:
    return sorted(numbers)[-RECENT:]


def sum_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per key of each batch of rows: its builds and latest numbers, which hold the highest one."""
    for frame in frames:
        by_key = defaultdict(list)
        for key, number in zip(frame["key"].tolist(), frame["number"].tolist()):
            by_key[key].append(number)
        found = [(key, len(numbers), _latest(set(numbers))) for key, numbers in by_key.items()]
        yield pd.DataFrame(found, columns=["key", "builds", "recent"])


def update_history(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merges a key's new sums into its history."""
    builds, _, recent = state.get if state.exists else (0, None, [])
    for frame in frames:
        builds += sum(frame["builds"].tolist())
        recent = _latest({*recent, *np.concatenate(frame["recent"].tolist()).tolist()})
    state.update((builds, recent[-1], recent))
    yield UPDATED


def start_build_history(
    spark: SparkSession,
    log_path: str | DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Starts the decoding, the deduplicating and the history stream over a build log.

    The log is decoded to ``<out>/builds``, rejects apart; ``<out>/records`` has every
    accepted record once, however often the log delivers it.
    """
    prepare_state(spark)

    def decode() -> StreamingQuery:
        rows = decode_builds(read_log_stream(spark, log_path, max_files_per_trigger))
        return start_decoding(rows, F.col("reason").isNull(), f"{out_dir}/builds", f"{checkpoint_dir}/builds", processing_time)

    def once() -> StreamingQuery:
        rows = read_accepted_stream(spark, f"{out_dir}/builds", DECODED).filter(F.col("key").isNotNull())
        records = rows.dropDuplicates(["log_partition", "log_offset"]).select("key", "number")
        writer = records.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_dir}/records")
        return with_trigger(writer, processing_time).start(f"{out_dir}/records")

    def keep() -> StreamingQuery:
        records = spark.readStream.schema("key STRING, number BIGINT").parquet(f"{out_dir}/records")
        sums = records.mapInPandas(sum_up, "key STRING, builds BIGINT, recent ARRAY<BIGINT>")
        kept = sums.groupBy("key").applyInPandasWithState(update_history, "updated BOOLEAN", HISTORY, "update", GroupStateTimeout.NoTimeout)
        writer = kept.writeStream.outputMode("update").format("noop").option("checkpointLocation", f"{checkpoint_dir}/history")
        return with_trigger(writer, processing_time).start()

    return start_linked([decode, once, keep], processing_time)


def read_history(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """The history after the last committed micro-batch: ``key, builds, last_number, recent``."""
    return read_state(spark, f"{checkpoint_dir}/history", STATE_COLUMNS, f"key STRING, {HISTORY}")


def build_log_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the history of a build log that lands in parts, resuming after each: what each part changed."""
    out, checkpoint = fresh_dir(spark, "build_history"), fresh_dir(spark, "build_history_ck")

    def run(landed: str) -> int:
        start_build_history(spark, landed, out, checkpoint)
        return last_batch(spark, f"{checkpoint}/history")

    ends = run_in_parts(spark, read_log(spark, data_dir, "build_log"), run)
    changes = read_state_changes(spark, f"{checkpoint}/history", STATE_COLUMNS, f"key STRING, {HISTORY}")
    latest = F.max_by(F.struct("builds", "last_number", "recent"), "batch_id").alias("_latest")
    return changes.withColumn("part", part_of_batch(ends)).groupBy("part", "key").agg(latest).select("part", "key", "_latest.*")


# DuckDB SQL stating what the job above returns, over views named like the tables.
BUILD_LOG_HISTORY_JOB_SQL = f"""
WITH records AS MATERIALIZED (
  SELECT DISTINCT ON (log_partition, log_offset) part, key, number
  FROM ({decoded_builds(f"({LOG_PARTS_SQL.format(log='build_log')})")}) WHERE reason IS NULL AND key IS NOT NULL)
SELECT p.part, p.key, count(*) AS builds, max(r.number) AS last_number,
       list_sort(list_slice(list_reverse_sort(list_distinct(list(r.number))), 1, {RECENT})) AS recent
FROM (SELECT DISTINCT part, key FROM records) p JOIN records r ON r.key = p.key AND r.part <= p.part
GROUP BY p.part, p.key"""
