"""Properties of the jobs whose output is not fixed row by row, and of their plans."""

from __future__ import annotations

import json
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ciflow.functions.forms import form_error
from ciflow.functions.payloads import decode_builds, decode_webhooks
from ciflow.plans import builds, log_audits, projects, webhooks
from ciflow.plans.projects import live_registry
from ciflow.sources.logs import read_table
from tests.conftest import data_dir

ODD = "odd"


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_webhook_publish_is_a_keyed_log(spark):
    out = _scratch() + "/log"
    written = webhooks.webhook_publish(spark, data_dir(ODD), out)
    accepted = webhooks.accepted_webhooks(read_table(spark, data_dir(ODD), "hook_log"))
    assert written.count() == accepted.count()
    rows = written.collect()
    partitions = {}
    for r in rows:
        assert json.loads(r.value) == {"repo": r.key}
        assert partitions.setdefault(r.key, r.log_partition) == r.log_partition
    ids = Counter((r.log_partition, r.log_offset) for r in rows)
    assert max(ids.values()) == 1
    # offsets rise with the source order within each partition
    by_partition = {}
    for r in sorted(rows, key=lambda r: (r.log_partition, r.log_offset)):
        by_partition.setdefault(r.log_partition, []).append(r.ts)
    for ts in by_partition.values():
        assert ts == sorted(ts)
    assert Counter(r.key for r in rows) == Counter(r.repo for r in accepted.collect())
    # appending again continues the offsets
    again = webhooks.webhook_publish(spark, data_dir(ODD), out)
    assert again.count() == 2 * len(rows)
    assert max(Counter((r.log_partition, r.log_offset) for r in again.collect()).values()) == 1


def test_project_intake_splits_every_post(spark):
    out = _scratch()
    published = projects.project_intake_job(spark, data_dir(ODD), out)
    forms = read_table(spark, data_dir(ODD), "project_forms")
    rejects = spark.read.parquet(f"{out}/rejects")
    assert published.count() + rejects.count() == forms.count()
    assert published.filter(F.col("key") != F.col("value")).count() == 0
    valid = forms.filter(form_error(F.col("repo")).isNull())
    assert Counter(r.key for r in published.collect()) == Counter(r.repo for r in valid.collect())
    assert set(r.error for r in rejects.collect()) <= {"required", "too_long"}
    keyed = {}
    for r in published.collect():
        assert keyed.setdefault(r.key, r.log_partition) == r.log_partition
    assert published.groupBy("log_partition", "log_offset").count().filter("count > 1").count() == 0
    order = published.join(
        forms.select(F.col("repo").alias("key"), F.col("submitted_at").alias("ts"), "submission_id"), ["key", "ts"]
    )
    for p in {r.log_partition for r in published.collect()}:
        seq = [(r.ts, r.submission_id) for r in order.filter(F.col("log_partition") == p).orderBy("log_offset").collect()]
        assert seq == sorted(seq)


def test_form_rules_edges(spark):
    # made-up posts at the edges of the rules
    posts = [None, "", " ", "x" * 100, "x" * 101, "\U0001f600" * 50, "\U0001f600" * 51, "é" * 100, "\tpadded "]
    df = spark.createDataFrame([(p,) for p in posts], "repo string")
    got = [r.e for r in df.select(form_error(F.col("repo")).alias("e")).collect()]
    assert got == ["required", "required", None, None, "too_long", None, "too_long", None, None]


def test_counts_do_not_depend_on_partitioning(spark):
    log = read_table(spark, data_dir(ODD), "hook_log")
    base = Counter(map(tuple, webhooks.counts_by_repo(log).collect()))
    shuffled = log.repartition(13, "log_offset").sortWithinPartitions(F.rand(3))
    assert Counter(map(tuple, webhooks.counts_by_repo(shuffled).collect())) == base
    assert Counter(map(tuple, webhooks.counts_by_repo(log.coalesce(1)).collect())) == base


def test_dedup_keeps_one_row_per_record(spark):
    out = _scratch() + "/dedup"
    deduped = log_audits.webhook_log_dedup(spark, data_dir(ODD), out)
    log = read_table(spark, data_dir(ODD), "hook_log")
    assert deduped.count() == log.select("log_partition", "log_offset").distinct().count()
    assert set(map(tuple, deduped.collect())) <= set(map(tuple, log.select(*deduped.columns).collect()))


def test_compacted_log_decodes_to_the_same_registry(spark):
    compacted = projects.project_log_compact(spark, data_dir(ODD), _scratch() + "/compact")
    assert compacted.filter(F.col("value") == "{}").count() == 0
    original = live_registry(read_table(spark, data_dir(ODD), "project_log")).select("key", "name").collect()
    again = live_registry(compacted).select("key", "name").collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, original))


def test_build_encoding_round_trips(spark):
    encoded = builds.build_log_encode(spark, data_dir(ODD))
    decoded = decode_builds(encoded).select("key", "number", "repo", "log_partition", "log_offset", "reason")
    original = decode_builds(read_table(spark, data_dir(ODD), "build_log")).filter("reason is null")
    assert decoded.filter("reason is not null").count() == 0
    cols = ["key", "number", "repo", "log_partition", "log_offset"]
    assert Counter(map(tuple, decoded.select(*cols).collect())) == Counter(map(tuple, original.select(*cols).collect()))


def test_decode_quarantine_holds_the_rejects(spark):
    out = _scratch() + "/decoded"
    decoded = webhooks.webhook_log_decode(spark, data_dir(ODD), out)
    quarantine = spark.read.parquet(f"{out}/outcome=rejected")
    assert quarantine.count() == decoded.filter(F.col("reason").isNotNull()).count()
    assert quarantine.filter(F.col("reason").isNull()).count() == 0
    raw = read_table(spark, data_dir(ODD), "hook_log").select("log_partition", "log_offset", "value")
    kept = quarantine.select("log_partition", "log_offset", "value")
    assert kept.subtract(raw).count() == 0  # the raw values are kept as they were


@pytest.mark.parametrize("folder", [ODD, "sf0.01"])
def test_approximate_jobs_meet_their_bounds(spark, folder):
    where = data_dir(folder)
    log = read_table(spark, where, "hook_log")
    decoded = decode_webhooks(log)
    exact_repos = decoded.filter("reason is null").select("repo").distinct().count()
    exact_keys = log.filter("key is not null").select("key").distinct().count()
    est = webhooks.webhook_distinct_repos_approx(spark, where).first()
    assert abs(est.distinct_repos - exact_repos) <= 0.05 * exact_repos
    assert abs(est.distinct_keys - exact_keys) <= 0.05 * exact_keys
    counts = {r.repo: r.webhook_count for r in webhooks.counts_by_repo(log).collect()}
    n = sum(counts.values())
    hits = {r.repo: r.est_count for r in webhooks.webhook_heavy_hitters_approx(spark, where).collect()}
    for repo, c in counts.items():
        assert (c >= 0.01 * n) <= (repo in hits)
        assert not (c < 0.005 * n and repo in hits)
    for repo, e in hits.items():
        assert abs(e - counts[repo]) <= 0.002 * n
    ordered = sorted(counts.values())
    r = len(ordered)
    got = sorted((row.p, row.count_at_p) for row in webhooks.webhook_count_quantiles_approx(spark, where).collect())
    assert [p for p, _ in got] == [0.5, 0.9, 0.99, 1.0]
    assert got[-1][1] == ordered[-1]
    assert [c for _, c in got] == sorted(c for _, c in got)
    for p, c in got[:-1]:
        assert sum(x < c for x in ordered) - 0.01 * r <= p * r <= sum(x <= c for x in ordered) + 0.01 * r


def test_alias_groups_are_components_of_key_repo_links(spark):
    groups = webhooks.repo_alias_groups(spark, data_dir(ODD)).collect()
    assert all(g.group_size >= 2 and g.group_id <= g.name for g in groups)
    sizes = Counter(g.group_id for g in groups)
    assert all(sizes[g.group_id] == g.group_size for g in groups)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [webhooks.webhook_count_by_repo, webhooks.webhook_count_by_key, projects.project_table,
     builds.build_log_history, webhooks.webhook_reject_counts],
)
def test_batch_plans_run_no_python(spark, job):
    plan = _plan(job(spark, data_dir(ODD)))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_count_by_key_plan_prunes_and_pushes_down(spark):
    df = webhooks.webhook_count_by_key(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(key)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan and all("ts" not in line.split("ReadSchema:")[-1] for line in scan)


def test_decoding_parses_each_value_in_one_projection(spark):
    df = webhooks.webhook_count_by_repo(spark, data_dir(ODD))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in optimized.splitlines() if "Filter" in line]
    assert all("parseJson" not in line for line in filters)


@pytest.mark.parametrize("job", [webhooks.webhook_count_by_repo, webhooks.webhook_count_by_key, projects.project_table])
def test_keyed_summaries_shuffle_once_on_their_key(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    hashed = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(hashed) == 1, plan
    assert "partial_" in plan  # combined per task before the exchange


def test_command_line_runs_a_job(spark, tmp_path_factory):
    from ciflow.__main__ import main
    from ciflow.jobs import JOBS

    assert len(JOBS) == 62
    out = str(tmp_path_factory.mktemp("run")) + "/counts"
    assert main(["webhook_count_by_repo", data_dir(ODD), "--output", out]) == 0
    written = spark.read.parquet(out)
    assert Counter(map(tuple, written.collect())) == Counter(
        map(tuple, webhooks.webhook_count_by_repo(spark, data_dir(ODD)).collect())
    )


def test_no_job_plans_a_cross_or_nested_loop_join(spark):
    from ciflow.jobs import JOBS

    batch_jobs = {name: job for name, job in JOBS.items() if job.__module__.startswith("ciflow.plans")}
    assert len(batch_jobs) >= 38
    for name, job in batch_jobs.items():
        df = job(spark, data_dir(ODD))
        df.collect()
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, name
