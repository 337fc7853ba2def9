"""The service as one application across restarts, rolling activity, and lookups that read only their bucket."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ciflow.plans.activity import active_repositories, daily_repositories
from ciflow.plans.webhooks import accepted_webhooks
from ciflow.sources.logs import envelope_to_broker, read_log_stream, read_table, read_table_stream
from ciflow.streaming import service
from ciflow.streaming.common import read_rejected
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark


class Stopped(Exception):
    """Made up for the test: the application stops here."""


@pytest.mark.parametrize("stop_before", ["start_project_registry", "start_project_table", "start_linked"])
def test_a_stop_between_two_flows_changes_nothing(spark, monkeypatch, stop_before):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    where = data_dir("odd")
    for table in ("hook_log", "project_forms"):
        os.makedirs(f"{scratch}/{table}")
    run = [f"{scratch}/out", f"{scratch}/ck"]

    def start():
        webhooks = envelope_to_broker(read_log_stream(spark, f"{scratch}/hook_log"))
        return service.start_service(spark, webhooks, read_table_stream(spark, f"{scratch}/project_forms", service.FORMS), *run)

    def stop(*_, **__):
        raise Stopped

    for part in range(2):
        for table in ("hook_log", "project_forms"):
            rows = pq.read_table(f"{where}/{table}.parquet")
            half = rows.num_rows // 2
            pq.write_table(rows.slice(part * half, half if part == 0 else None), f"{scratch}/{table}/{part}.parquet")
        with monkeypatch.context() as patched, pytest.raises(Stopped):
            patched.setattr(service, stop_before, stop)
            start()
        start()
    expected = rows_of_duck(duck(where), service.SERVICE_TOPOLOGY_JOB_SQL)
    assert_same_rows(rows_of_spark(service.service_table(spark, run[1])), expected)
    posts = read_table(spark, where, "project_forms").count()
    requests = spark.read.parquet(f"{run[0]}/request_log")
    assert requests.count() == posts and dict(requests.dtypes)["key"] == "binary"
    assert set(r.error for r in read_rejected(spark, f"{run[0]}/request_log").select("error").collect()) == {"required", "too_long"}
    assert spark.read.parquet(f"{run[0]}/project_log").count() == requests.filter("error is null").count()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_rolling_activity_is_within_five_percent(spark, folder):
    log = read_table(spark, data_dir(folder), "hook_log")
    seen = {(r.day, r.repo) for r in accepted_webhooks(log).select(F.to_date("ts").alias("day"), "repo").distinct().collect()}
    rows = active_repositories(daily_repositories(log)).collect()
    assert Counter(r.day for r in rows) == Counter({d for d, _ in seen})
    for r in rows:
        for days, found in ((7, r.repos_7d), (30, r.repos_30d)):
            exact = len({repo for day, repo in seen if 0 <= (r.day - day).days < days})
            assert abs(found - exact) <= 0.05 * exact
