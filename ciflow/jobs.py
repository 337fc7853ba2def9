"""Every job by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ciflow.plans import activity, builds, history, log_audits, lookups, payload_schema, projects, suggestions, webhooks
from ciflow.streaming import builds as streaming_builds
from ciflow.streaming import build_history, registry, service, webhook_counts

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    f.__name__: f
    for f in [
        webhooks.webhook_count_by_repo, webhooks.webhook_count_by_key, webhooks.webhook_log_decode,
        webhooks.webhook_daily_counts, webhooks.webhook_cumulative_daily_counts,
        webhooks.webhook_top_repos, webhooks.webhook_daily_active_repos, webhooks.webhook_hourly_peaks,
        webhooks.webhook_reject_counts,
        webhooks.webhook_key_mismatch, webhooks.webhook_publish, webhooks.webhook_distinct_repos_approx,
        webhooks.webhook_heavy_hitters_approx, webhooks.webhook_count_quantiles_approx, webhooks.repo_alias_groups,
        log_audits.webhook_redeliveries, log_audits.webhook_log_dedup, log_audits.webhook_late_records,
        log_audits.webhook_log_offset_audit,
        builds.build_numbering, builds.build_history, builds.build_log_decode, builds.build_log_encode,
        builds.build_log_history, builds.build_number_gaps, builds.build_webhook_reconciliation,
        projects.project_table, projects.project_log_decode, projects.project_log_compact,
        projects.project_name_mismatch, projects.project_key_history, projects.project_request_counts,
        projects.unregistered_requests, projects.project_request_validation, projects.form_error_counts,
        projects.project_intake_job,
        history.lookup_replay_job, history.webhook_project_join, history.project_intake_trace,
        history.project_registry_versions, activity.webhook_active_repos_rolling, activity.webhook_push_bursts,
        webhook_counts.webhook_count_lookup_kept,
        lookups.webhook_count_lookup_job, lookups.project_lookup_job, lookups.lookup_misses, lookups.lookup_hot_params,
        suggestions.lookup_suggestions, payload_schema.webhook_schema_profile,
        webhook_counts.webhook_count_job, webhook_counts.webhook_count_state, streaming_builds.build_numbering_job,
        registry.project_table_job, registry.project_change_stream, registry.project_change_audit,
        registry.project_registry_job, registry.project_registry_stateful,
        webhook_counts.webhook_count_resume, webhook_counts.webhook_count_once_job,
        streaming_builds.build_numbering_job_increments, build_history.build_log_history_job, service.service_topology_job,
    ]
}
