"""Logs that land in parts: how a stream is stopped and resumed over one log.

A long log rarely arrives at once.  These helpers land it part by part and run a
job after each, from its saved progress, to see that the result does not depend on
where the job stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ciflow.session import fresh_dir
from ciflow.sources.logs import ENVELOPE_COLUMNS

PARTS = 4


def with_part(rows: DataFrame, log: DataFrame, parts: int = PARTS) -> DataFrame:
    """Adds ``part``: the number, from 1, of the equal span of offsets in its log partition that a row lies in."""
    low, high = F.min("log_offset"), F.max("log_offset")
    spans = log.groupBy("log_partition").agg(low.alias("_low"), (F.floor((high - low) / parts) + 1).alias("_width"))
    part = (F.floor((F.col("log_offset") - F.col("_low")) / F.col("_width")) + 1).cast("int")
    # one row per log partition
    return rows.join(F.broadcast(spans), "log_partition").withColumn("part", part).drop("_low", "_width")


def run_in_parts(spark: SparkSession, log: DataFrame, run: Callable[[str], object], parts: int = PARTS) -> list:
    """Lands ``log`` in ``parts`` parts in one folder and calls ``run`` with it after each; returns what the calls did."""
    landed = fresh_dir(spark, "landed")
    cut = with_part(log, log, parts)
    done = []
    for part in range(1, parts + 1):
        cut.filter(F.col("part") == part).select(*ENVELOPE_COLUMNS).write.mode("append").parquet(landed)
        done.append(run(landed))
    return done


def last_batch(spark: SparkSession, checkpoint: str) -> int:
    """The last micro-batch that the stateful stream at ``checkpoint`` has committed, -1 before the first."""
    try:
        return spark.read.format("state-metadata").load(checkpoint).agg(F.max("maxBatchId")).first()[0]
    except Exception as err:
        if "does not exist" in str(err) or "PATH_NOT_FOUND" in str(err) or "UNAVAILABLE" in str(err):
            return -1
        raise


def part_of_batch(ends: list[int]) -> Column:
    """The part whose run committed ``batch_id``, given the last micro-batch of every run."""
    return F.lit(1) + sum((F.col("batch_id") > end).cast("int") for end in ends[:-1])
