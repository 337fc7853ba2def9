"""The whole service as one application: linked streams from its two inputs to its two tables.

Webhooks and new-project posts go in.  Webhooks are decoded and counted.  A valid
post becomes a create request, the request a record of the project changelog, and
the changelog the registry.  Every flow appends to a log that the next one reads,
each row exactly once, and resumes from its own checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ciflow.functions.forms import form_error
from ciflow.plans.projects import FORM_ERROR_SQL
from ciflow.plans.webhooks import WEBHOOK_COUNT_BY_REPO_SQL
from ciflow.session import fresh_dir
from ciflow.sources.logs import BROKER_RECORD, envelope_to_broker, kafka_to_envelope, log_partition_of, read_log_stream, read_table_stream, table_path
from ciflow.streaming.common import read_accepted_stream, start_decoding, start_linked
from ciflow.streaming.registry import read_registry, start_project_registry, start_project_table
from ciflow.streaming.webhook_counts import read_counts, start_webhook_counts

FORMS = StructType().add("submission_id", "long").add("repo", "string").add("submitted_at", "timestamp_ntz")
LOG_PARTITIONS = 8


def post_requests(forms: DataFrame) -> DataFrame:
    """Form posts as create requests in the broker's record format, with the ``error`` of those that break a rule.

    A request's offset is the id of its post: unique, and rising with time.
    """
    name = F.col("repo").cast("binary")
    return forms.select(
        name.alias("key"), name.alias("value"), log_partition_of(F.col("repo"), LOG_PARTITIONS).alias("partition"),
        F.col("submission_id").alias("offset"), F.col("submitted_at").cast("timestamp").alias("timestamp"),
        form_error(F.col("repo")).alias("error"),
    )


def start_service(
    spark: SparkSession, webhooks: DataFrame, forms: DataFrame, out_dir: str, checkpoint_dir: str, processing_time: str | None = None
) -> list[StreamingQuery]:
    """Starts all flows over a stream of broker records and one of form posts.

    Under ``out_dir`` lie the decoded webhooks and the request log, each with its
    rejects apart, the project changelog and the registry's audit log.  The tables
    are the state of the streams (:func:`service_table`).
    """

    def requests() -> StreamingQuery:
        posted = post_requests(forms)
        return start_decoding(posted, F.col("error").isNull(), f"{out_dir}/request_log", f"{checkpoint_dir}/requests", processing_time)

    def changelog() -> StreamingQuery:
        accepted = read_accepted_stream(spark, f"{out_dir}/request_log", BROKER_RECORD)
        return start_project_registry(spark, kafka_to_envelope(accepted), f"{out_dir}/project_log", checkpoint_dir, processing_time)[0]

    return [
        *start_webhook_counts(spark, kafka_to_envelope(webhooks), out_dir, checkpoint_dir, processing_time),
        *start_linked([requests, changelog], processing_time),
        *start_project_table(spark, f"{out_dir}/project_log", out_dir, checkpoint_dir, processing_time=processing_time),
    ]


def service_table(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Every repository with its webhook count and its project: ``repo, webhook_count, project``."""
    registry = read_registry(spark, checkpoint_dir).select(F.col("key").alias("repo"), F.col("name").alias("project"))
    both = read_counts(spark, checkpoint_dir).join(registry, "repo", "full")
    return both.select("repo", F.coalesce("webhook_count", F.lit(0)).alias("webhook_count"), "project")


def service_topology_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole service over its webhooks and form posts; return its tables side by side."""
    out, checkpoint = fresh_dir(spark, "service"), fresh_dir(spark, "service_ck")
    webhooks = envelope_to_broker(read_log_stream(spark, table_path(data_dir, "hook_log")))
    start_service(spark, webhooks, read_table_stream(spark, table_path(data_dir, "project_forms"), FORMS), out, checkpoint)
    return service_table(spark, checkpoint)


# DuckDB SQL stating what the job above returns, over views named like the tables.
SERVICE_TOPOLOGY_JOB_SQL = f"""
SELECT coalesce(c.repo, p.repo), coalesce(c.webhook_count, 0), p.repo
FROM ({WEBHOOK_COUNT_BY_REPO_SQL}) c
FULL JOIN (SELECT DISTINCT repo FROM project_forms WHERE ({FORM_ERROR_SQL}) IS NULL) p ON c.repo = p.repo"""
