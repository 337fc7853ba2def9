"""Log readers and writers."""

from ciflow.sources.logs import (
    ENVELOPE,
    kafka_to_envelope,
    log_partition_of,
    publish,
    read_kafka_log,
    read_log,
    read_log_stream,
    read_table,
    table_path,
    to_kafka_records,
    write_batch,
)

__all__ = [
    "ENVELOPE",
    "kafka_to_envelope",
    "log_partition_of",
    "publish",
    "read_kafka_log",
    "read_log",
    "read_log_stream",
    "to_kafka_records",
    "read_table",
    "table_path",
    "write_batch",
]
