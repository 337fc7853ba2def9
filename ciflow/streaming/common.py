"""Shared pieces of the streaming jobs.

Every job is one stream or a few linked ones.  The first reads a log, decodes it
once and appends the rows to a log of its own, apart by outcome
(:func:`start_decoding`); others read the accepted rows there.  What a job has
to remember is state of a Spark stream: it is committed with every micro-batch,
survives restarts with the checkpoint, and is read as a table with
:func:`read_state` or as changes with :func:`read_state_changes`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StringType, StructType

# State lives in RocksDB, off the JVM heap, so state grows with keys without memory pressure.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ACCEPTED, REJECTED = "accepted", "rejected"


def prepare_state(spark: SparkSession) -> None:
    """Use the RocksDB state store, with readable changes, for streams started from now on."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def with_trigger(writer: DataStreamWriter, processing_time: str | None) -> DataStreamWriter:
    """Run continuously every ``processing_time``, or (None) process what is there and stop."""
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer.trigger(availableNow=True)


def start_linked(starts: list[Callable[[], StreamingQuery]], processing_time: str | None) -> list[StreamingQuery]:
    """Starts streams that read what earlier ones write.

    Streams that process what is there and stop run one after the other, so each
    sees all that the one before wrote; continuous ones run side by side.
    """
    queries = []
    for start in starts:
        queries.append(start())
        if not processing_time:
            wait_all(queries[-1:])
    return queries


def wait_all(queries: list[StreamingQuery]) -> None:
    """Wait until every query has stopped, then raise the first failure if any.

    A failing query does not leave the others running: each is waited for.
    """
    failures = []
    for q in queries:
        try:
            q.awaitTermination()
        except Exception as err:
            failures.append((q, err))
    if failures:
        q, err = failures[0]
        raise RuntimeError(f"streaming query {q.name or q.id} failed") from err


def start_decoding(rows: DataFrame, accepted: Column, path: str, checkpoint: str, processing_time: str | None) -> StreamingQuery:
    """Appends decoded rows to the log at ``path``, each exactly once, apart by ``outcome``.

    The rejected ones are the quarantine; other streams read the accepted ones
    with :func:`read_accepted_stream`.
    """
    sorted_rows = rows.withColumn("outcome", F.when(accepted, ACCEPTED).otherwise(REJECTED))
    writer = sorted_rows.writeStream.format("parquet").partitionBy("outcome").option("checkpointLocation", checkpoint)
    return with_trigger(writer, processing_time).start(path)


def read_accepted_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The accepted rows of a log that :func:`start_decoding` writes, as a stream."""
    rows = spark.readStream.schema(StructType(schema.fields[:]).add("outcome", StringType())).parquet(path)
    return rows.filter(F.col("outcome") == ACCEPTED).drop("outcome")


def read_rejected(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine of a log that :func:`start_decoding` writes."""
    return spark.read.parquet(path).filter(F.col("outcome") == REJECTED).drop("outcome")


def _state(spark: SparkSession, checkpoint: str, options: dict[str, str]) -> DataFrame | None:
    """The state of the stream at ``checkpoint``, or None before its first committed micro-batch."""
    try:
        state = spark.read.format("statestore").options(**options).load(checkpoint)
        state.schema  # noticed here rather than when the rows are used
        return state
    except Exception as err:
        if any(m in str(err) for m in ("COMMITTED_BATCH_UNAVAILABLE", "OFFSET_LOG_UNAVAILABLE", "does not exist")):
            return None
        raise


def read_state(spark: SparkSession, checkpoint: str, columns: dict[str, str], schema: str) -> DataFrame:
    """A stream's keyed state after its last committed micro-batch, as a table.

    ``columns`` names the fields of ``key`` and ``value`` to return, ``schema`` their
    types: without any committed micro-batch the table is empty.
    """
    state = _state(spark, checkpoint, {})
    if state is None:
        return spark.createDataFrame([], schema)
    return state.select(*[F.col(path).alias(name) for name, path in columns.items()])


def read_state_changes(spark: SparkSession, checkpoint: str, columns: dict[str, str], schema: str, since: int = 0) -> DataFrame:
    """What micro-batch ``since`` and all later ones changed in a stream's state, with ``batch_id``.

    Applied in the order of ``batch_id``, the changes give :func:`read_state`.  They
    reach back as far as the checkpoint keeps batches
    (``spark.sql.streaming.minBatchesToRetain``, 100 by default).
    """
    state = _state(spark, checkpoint, {"readChangeFeed": "true", "changeStartBatchId": str(since)})
    if state is None:
        return spark.createDataFrame([], f"batch_id BIGINT, {schema}")
    return state.select("batch_id", *[F.col(path).alias(name) for name, path in columns.items()])
