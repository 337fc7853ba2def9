"""Every batch job against SQL that states its result, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from ciflow.plans import builds, projects, webhooks
from ciflow.streaming import builds as streaming_builds
from ciflow.streaming import build_history, registry, service, webhook_counts
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

STREAM_CASES = [
    (service.service_topology_job, service.SERVICE_TOPOLOGY_JOB_SQL),
    (build_history.build_log_history_job, build_history.BUILD_LOG_HISTORY_JOB_SQL),
    (webhook_counts.webhook_count_job, webhooks.WEBHOOK_COUNT_BY_REPO_SQL),
    (webhook_counts.webhook_count_state, webhooks.WEBHOOK_COUNT_BY_REPO_SQL),
    (webhook_counts.webhook_count_resume, webhook_counts.WEBHOOK_COUNT_RESUME_SQL),
    (webhook_counts.webhook_count_once_job, webhook_counts.WEBHOOK_COUNT_ONCE_JOB_SQL),
    (streaming_builds.build_numbering_job, builds.BUILD_NUMBERING_JOB_SQL),
    (streaming_builds.build_numbering_job_increments, streaming_builds.BUILD_NUMBERING_JOB_INCREMENTS_SQL),
    (registry.project_table_job, projects.PROJECT_TABLE_JOB_SQL),
    (registry.project_change_stream, projects.PROJECT_CHANGE_STREAM_SQL),
    (registry.project_registry_stateful, projects.PROJECT_REGISTRY_STATEFUL_SQL),
    (registry.project_registry_job, projects.PROJECT_REGISTRY_JOB_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_stream_job_matches_sql(spark, folder, job, sql):
    where = data_dir(folder)
    assert_same_rows(rows_of_spark(job(spark, where)), rows_of_duck(duck(where), sql))
