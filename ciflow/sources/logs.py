"""Readers and writers for logs in the envelope schema.

A log is a Parquet folder (or a single Parquet file) of records
``key, value, log_partition, log_offset, ts``.  ``(log_partition, log_offset)``
identifies a record; a redelivered record repeats the whole row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

ENVELOPE = StructType(
    [
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("log_partition", IntegerType()),
        StructField("log_offset", LongType()),
        StructField("ts", TimestampNTZType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of tables (``<data_dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of the envelope log ``name`` of ``data_dir`` with the fixed envelope schema."""
    return spark.read.schema(ENVELOPE).parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a Parquet table with a fixed schema (no inference).

    A stream source watches a folder; a table given as a single Parquet file is
    read as its folder filtered to that file name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        folder, name = os.path.split(path)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.parquet(path)


def read_log_stream(spark: SparkSession, path: str | DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of an envelope log.

    A stream that is already in the envelope schema, such as a topic through
    :func:`kafka_to_envelope`, is taken as it is.
    """
    if isinstance(path, DataFrame):
        return path
    return read_table_stream(spark, path, ENVELOPE, max_files_per_trigger)


# Records as a broker hands them over.
BROKER_RECORD = (
    StructType().add("key", "binary").add("value", "binary").add("partition", "integer").add("offset", "long").add("timestamp", "timestamp")
)


def envelope_to_broker(log: DataFrame) -> DataFrame:
    """Envelope rows in the broker's record format, the inverse of :func:`kafka_to_envelope`."""
    return log.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.col("log_partition").alias("partition"),
        F.col("log_offset").alias("offset"),
        F.col("ts").cast("timestamp").alias("timestamp"),
    )


def kafka_to_envelope(records: DataFrame) -> DataFrame:
    """Kafka source rows (key, value, partition, offset, timestamp) in the envelope schema.

    The broker's partition and offset become ``log_partition`` and
    ``log_offset``; its timestamp becomes ``ts``.
    """
    return records.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("partition").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("ts"),
    )


def read_kafka_log(spark: SparkSession, servers: str, topic: str, stream: bool = True) -> DataFrame:
    """A Kafka topic as an envelope log (needs the Kafka connector on the classpath).

    A stream starts from the earliest offset, so a fresh checkpoint replays the topic.
    """
    reader = spark.readStream if stream else spark.read
    records = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return kafka_to_envelope(records)


def to_kafka_records(log: DataFrame) -> DataFrame:
    """Envelope rows as records for the Kafka sink (key, value); the broker assigns positions."""
    return log.select("key", "value")


def log_partition_of(key: Column, partitions: int) -> Column:
    """The log partition of a key: a hash of the key alone, so equal keys share a partition."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def _existing_offsets(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        existing = spark.read.schema(ENVELOPE).parquet(path)
        existing.schema  # resolves the path
        return existing.groupBy("log_partition").agg(F.max("log_offset").alias("_base"))
    except Exception as err:  # no log there yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def publish(
    rows: DataFrame,
    path: str,
    order_cols: list[str | Column],
    partitions: int = 8,
) -> None:
    """Append ``rows`` (columns key, value, ts and the order columns) to the log at ``path``.

    The log partition follows from the key; offsets continue after the log's
    current highest offset of each partition and rise with ``order_cols``.
    Numbering is skew-safe (see :func:`ciflow.operators.ordered.number_within_groups`),
    so a partition holding most of the rows is still cut across many tasks.
    Read the log back from ``path``: recomputing the rows after the append
    would count the appended rows among the existing ones.

    Publish only into folders written by batch jobs: readers of a folder that a
    streaming file sink writes follow the sink's metadata log and skip any other
    files, so batch appends there would be silently lost.
    """
    from ciflow.operators.ordered import number_within_groups

    spark = rows.sparkSession
    keyed = rows.withColumn("log_partition", log_partition_of(F.col("key"), partitions))
    numbered = number_within_groups(keyed, ["log_partition"], order_cols, out="_position")
    base = _existing_offsets(spark, path)
    if base is not None:
        # one row per log partition: a size fixed by the log's partition count
        numbered = numbered.join(F.broadcast(base), "log_partition", "left")
        offset = F.coalesce(F.col("_base"), F.lit(-1)) + F.col("_position")
    else:
        offset = F.col("_position") - 1
    out = numbered.select("key", "value", "log_partition", offset.cast("long").alias("log_offset"), "ts")
    out.write.mode("append").parquet(path)


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows to ``<path>/batch_id=<id>``, replacing a retried attempt."""
    batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")
