"""The project registry as streams.

* :func:`start_project_registry` - create requests become keyed JSON project
  records appended to the project changelog (exactly-once file sink).
* :func:`start_project_table`   - the changelog becomes the live registry.  One
  stream decodes it into ``<out>/changelog``, undecodable values apart; they are
  never deletes.  A second one keeps each key's deciding change as its state: the
  one with the highest (log_offset, log_partition), where a null value deletes.
  Every micro-batch's changes are also written as labelled text lines to
  ``<out>/audit``.
* :func:`start_stateful_registry` - the registry straight from create requests,
  with no changelog in between.

The registry is read from the stream's state, and so are its changes
(:func:`read_change_feed`).  Applying them in batch order yields the registry;
which intermediate values appear depends on micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from ciflow.functions.payloads import decode_projects, encode_project
from ciflow.session import fresh_dir
from ciflow.sources.logs import ENVELOPE, ENVELOPE_COLUMNS, read_log_stream, table_path
from ciflow.streaming.common import (
    prepare_state, read_accepted_stream, read_state, read_state_changes, start_decoding, start_linked, wait_all, with_trigger,
)

# Label of the registry's audit lines, as the service prints its table's changes.
AUDIT_LABEL = "Project-KTable"
DECODED = StructType(ENVELOPE.fields[:])
for _name in ("name", "kind", "reason"):
    DECODED = DECODED.add(_name, StringType())
STATE_COLUMNS = {"key": "key.key", "name": "value.max.name", "deleted": "value.max.deleted"}
CHANGES = "key STRING, name STRING, deleted BOOLEAN"


def audit_lines(changes: DataFrame, label: str = AUDIT_LABEL) -> DataFrame:
    """One ``[label]: key, Project(name)`` line per change; a delete reads ``[label]: key, null``.

    Backslashes and line breaks in a key or name are escaped (``\\\\``, ``\\n``, ``\\r``),
    so a change never takes more than one line.
    """
    key, name = _one_line(F.col("key")), _one_line(F.col("name"))
    shown = F.when(F.col("deleted"), F.lit("null")).otherwise(F.concat(F.lit("Project("), name, F.lit(")")))
    return changes.select(F.format_string("[%s]: %s, %s", F.lit(label), key, shown).alias("value"))


def _one_line(text: Column) -> Column:
    for raw, escaped in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def deciding_changes(changes: DataFrame) -> DataFrame:
    """Per key of a stream of changes, its deciding one so far: ``key, name, deleted``."""
    latest = F.max(F.struct("log_offset", "log_partition", "deleted", "name")).alias("_latest")
    return changes.groupBy("key").agg(latest).select("key", "_latest.name", "_latest.deleted")


def start_changelog_decoding(
    spark: SparkSession,
    log_path: str | DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Starts the stream from a project changelog to ``<out>/changelog``."""
    decoded = decode_projects(read_log_stream(spark, log_path, max_files_per_trigger))
    accepted = F.col("kind") != "reject"
    return start_decoding(decoded, accepted, f"{out_dir}/changelog", f"{checkpoint_dir}/changelog", processing_time)


def start_registry(
    spark: SparkSession, out_dir: str, checkpoint_dir: str, label: str = AUDIT_LABEL, processing_time: str | None = None
) -> StreamingQuery:
    """Starts the stream that keeps the registry from the decoded changelog in ``<out>/changelog``."""
    changes = read_accepted_stream(spark, f"{out_dir}/changelog", DECODED).filter(F.col("key").isNotNull())
    table = deciding_changes(changes.withColumn("deleted", F.col("kind") == "delete"))

    def audit(batch: DataFrame, batch_id: int) -> None:
        # a retried micro-batch replaces its own lines
        audit_lines(batch, label).write.mode("overwrite").text(f"{out_dir}/audit/batch_id={batch_id}")

    writer = table.writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint_dir}/registry")
    return with_trigger(writer.foreachBatch(audit), processing_time).start()


def start_project_table(
    spark: SparkSession,
    log_path: str | DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    label: str = AUDIT_LABEL,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Starts the decoding and the registry stream over a project changelog."""
    prepare_state(spark)
    decode = (spark, log_path, out_dir, checkpoint_dir, processing_time, max_files_per_trigger)
    keep = (spark, out_dir, checkpoint_dir, label, processing_time)
    return start_linked([lambda: start_changelog_decoding(*decode), lambda: start_registry(*keep)], processing_time)


def read_change_stream(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Each key's last change: ``key, name, deleted`` (a delete has a null name)."""
    return read_state(spark, f"{checkpoint_dir}/registry", STATE_COLUMNS, CHANGES)


def read_change_feed(spark: SparkSession, checkpoint_dir: str, since: int = 0) -> DataFrame:
    """The changes of micro-batch ``since`` and later ones: ``batch_id, key, name, deleted``."""
    return read_state_changes(spark, f"{checkpoint_dir}/registry", STATE_COLUMNS, CHANGES, since)


def read_registry(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """The live registry after the last committed micro-batch: ``key, name``."""
    return read_change_stream(spark, checkpoint_dir).filter(~F.col("deleted")).select("key", "name")


def read_audit(spark: SparkSession, out_dir: str) -> DataFrame:
    """The audit log's lines with the micro-batch that wrote them: ``batch_id, line``."""
    lines = spark.read.text(f"{out_dir}/audit")
    return lines.select("batch_id", F.col("value").alias("line"))


def start_project_registry(
    spark: SparkSession,
    request_log_path: str | DataFrame,
    project_log_path: str,
    checkpoint_dir: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Starts the query that appends one project record per create request to the project changelog."""
    requests = read_log_stream(spark, request_log_path, max_files_per_trigger)
    projects = requests.select("key", encode_project(F.col("value")).alias("value"), "log_partition", "log_offset", "ts")
    writer = projects.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_dir}/projects")
    return [with_trigger(writer, processing_time).start(project_log_path)]


def start_stateful_registry(
    spark: SparkSession,
    request_log_path: str | DataFrame,
    checkpoint_dir: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Starts the query that keeps the registry straight from create requests (the request is the name)."""
    prepare_state(spark)
    requests = read_log_stream(spark, request_log_path, max_files_per_trigger)
    table = deciding_changes(requests.select("key", F.col("value").alias("name"), F.lit(False).alias("deleted"), "log_offset", "log_partition"))
    writer = table.writeStream.outputMode("update").format("noop").option("checkpointLocation", f"{checkpoint_dir}/registry")
    return [with_trigger(writer, processing_time).start()]


def _run_project_table(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    out, checkpoint = fresh_dir(spark, "project_table"), fresh_dir(spark, "project_table_ck")
    start_project_table(spark, table_path(data_dir, "project_log"), out, checkpoint)
    return out, checkpoint


def project_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the registry from the changelog stream; return the live registry."""
    return read_registry(spark, _run_project_table(spark, data_dir)[1])


def project_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the registry stream over the changelog; return each key's final change, deletes kept."""
    changes = read_change_feed(spark, _run_project_table(spark, data_dir)[1])
    final = changes.groupBy("key").agg(F.max_by(F.struct("name", "deleted"), "batch_id").alias("_final"))
    return final.select("key", "_final.*")


def project_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the registry stream over the changelog; return its labelled audit lines."""
    return read_audit(spark, _run_project_table(spark, data_dir)[0])


def project_registry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the create requests into a new project changelog; return what was written."""
    project_log, checkpoint = fresh_dir(spark, "project_log"), fresh_dir(spark, "project_log_ck")
    wait_all(start_project_registry(spark, table_path(data_dir, "request_log"), project_log, checkpoint))
    return spark.read.parquet(project_log).select(*ENVELOPE_COLUMNS)


def project_registry_stateful(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the registry straight from the create requests with one streaming job; return it."""
    checkpoint = fresh_dir(spark, "stateful_registry_ck")
    wait_all(start_stateful_registry(spark, table_path(data_dir, "request_log"), checkpoint))
    return read_registry(spark, checkpoint)
