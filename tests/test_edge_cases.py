"""Hand-written edge cases on small made-up envelope rows, given in offset order."""

from __future__ import annotations

import datetime as dt
from ciflow.plans.projects import compact_changelog, key_history, live_registry
from ciflow.plans.webhooks import counts_by_key, counts_by_repo, daily_active_repos, hourly_peaks
from ciflow.sources.logs import ENVELOPE

T0 = dt.datetime(2026, 3, 1)


def _log(spark, records):
    rows = [(k, v, 0, i, T0 + dt.timedelta(seconds=i)) for i, (k, v) in enumerate(records)]
    return spark.createDataFrame(rows, ENVELOPE)


def hook(repo):
    return '{"repo":"%s"}' % repo


def name(value):
    return '{"name":"%s"}' % value


def test_counts_by_key_and_by_repo(spark):
    log = _log(spark, [("a", hook("a")), ("a", hook("a")), (None, hook("a")), ("m", hook("b"))])
    assert {tuple(r) for r in counts_by_key(log).collect()} == {("a", 2), ("m", 1)}
    assert {tuple(r) for r in counts_by_repo(log).collect()} == {("a", 3), ("b", 1)}


def test_only_unkeyed_webhooks_give_no_key_counts(spark):
    log = _log(spark, [(None, hook("a")), (None, hook("b"))])
    assert counts_by_key(log).count() == 0
    assert counts_by_repo(log).count() == 2


def test_latest_value_wins_and_null_deletes(spark):
    log = _log(spark, [("a", name("v1")), ("b", name("v1")), ("a", name("v2")), ("b", None), (None, name("v9"))])
    assert {(r.key, r.name) for r in live_registry(log).collect()} == {("a", "v2")}


def test_a_deleted_key_can_come_back(spark):
    log = _log(spark, [("a", name("v1")), ("a", None), ("a", name("v3"))])
    assert {(r.key, r.name) for r in live_registry(log).collect()} == {("a", "v3")}


def test_a_bad_value_is_not_a_delete(spark):
    log = _log(spark, [("a", name("v1")), ("a", '{"name":')])
    assert {(r.key, r.name) for r in live_registry(log).collect()} == {("a", "v1")}
    history = key_history(log).first()
    assert (history.upserts, history.deletes, history.rejects, history.live) == (1, 0, 1, True)


def test_compaction_keeps_tombstones_as_null(spark):
    log = _log(spark, [("a", name("v1")), ("b", name("x")), ("b", None)])
    got = {(r.key, r.value) for r in compact_changelog(log).collect()}
    assert got == {("a", '{"name":"v1"}'), ("b", None)}


def _timed_log(spark, records):
    rows = [(None, v, 0, i, T0 + dt.timedelta(minutes=m)) for i, (v, m) in enumerate(records)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_hourly_peak_takes_the_earliest_of_equal_hours(spark):
    # made-up webhooks: "a" has two in hour 10, one in hour 11 and two in hour 12
    log = _timed_log(spark, [
        (hook("a"), 600), (hook("a"), 659), (hook("a"), 660), (hook("a"), 720), (hook("a"), 779),
        (hook("b"), 61), ("not json", 62), (None, 63),
    ])
    got = {r.repo: tuple(r)[1:] for r in hourly_peaks(log).collect()}
    assert got == {
        "a": (T0 + dt.timedelta(hours=10), 2, 3, 5),
        "b": (T0 + dt.timedelta(hours=1), 1, 1, 1),
    }


def test_daily_active_repos_count_each_repository_once_a_day(spark):
    day = 24 * 60
    # made-up webhooks over two days; rejects count nowhere
    log = _timed_log(spark, [
        (hook("a"), 1), (hook("a"), 2), (hook("b"), 3), (hook("a"), day + 1), ("{}", day + 2),
    ])
    got = {r.day: (r.active_repos, r.webhooks) for r in daily_active_repos(log).collect()}
    assert got == {T0.date(): (2, 3), (T0 + dt.timedelta(days=1)).date(): (1, 1)}


def test_hours_and_days_do_not_depend_on_the_session_time_zone(spark):
    # made-up webhooks around day and hour boundaries
    log = _timed_log(spark, [(hook("a"), m) for m in (59, 60, 61, 1439, 1440, 1441, 1470, 1500)])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        utc = (set(map(tuple, hourly_peaks(log).collect())), set(map(tuple, daily_active_repos(log).collect())))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = (set(map(tuple, hourly_peaks(log).collect())), set(map(tuple, daily_active_repos(log).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == shifted
    # hours 0, 1, 23, 24 and 25 have webhooks; hour 24 has three
    assert utc[0] == {("a", T0 + dt.timedelta(hours=24), 3, 5, 8)}
