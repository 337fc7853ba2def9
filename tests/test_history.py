"""Point-in-time joins against brute force, and lookups of awkward names."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict

import pytest

from ciflow.operators import as_of, ordered
from ciflow.operators.ordered import SLICE, ordered_slices
from ciflow.plans.activity import push_bursts


@pytest.fixture
def many_slices(spark):
    settings = {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_equals_brute_force_with_a_hot_key(spark, many_slices, forward):
    rng = random.Random(4)
    keys = ["hot"] * 6 + ["b", "c", "", None]
    events = [(rng.choice(keys), rng.randint(0, 400), rng.choice([None, *range(50)])) for _ in range(3000)]
    rows = [(i, rng.choice([*keys, "unknown"]), rng.randint(-5, 405)) for i in range(1500)]
    by_key = defaultdict(list)
    for key, at, value in events:
        if key is not None:
            by_key[key].append((at, value))
    expected = Counter()
    for i, key, at in rows:
        seen = [v for t, v in by_key[key] if (t >= at if forward else t <= at) and v is not None]
        expected[i, key, at, max(seen, default=None), min(seen, default=None), sum(seen) if seen else None] += 1
    joined = as_of(
        spark.createDataFrame(rows, "id int, k string, t int"), spark.createDataFrame(events, "k string, t int, v long"), "k", "t",
        {"most": ("max", "v"), "least": ("min", "v"), "total": ("sum", "v")}, forward=forward,
    )
    assert Counter(map(tuple, joined.collect())) == expected


def test_a_hot_key_spans_many_slices(spark, many_slices):
    rows = spark.range(4000).selectExpr("'hot' AS k", "id AS t")
    sizes = [r["count"] for r in ordered_slices(rows, ["k"], ["t"]).groupBy(SLICE).count().collect()]
    assert len(sizes) >= 8 and max(sizes) < 1000


def test_bursts_across_slices_from_one_ordering(spark, many_slices, monkeypatch):
    rng = random.Random(8)
    start = dt.datetime(2024, 5, 1)
    # made up for the test: a busy branch, quiet ones, pushes without a ref, and values that are no webhook
    branches = [("hot", "main")] * 8 + [("hot", None), ("b", "main"), ("", "")]
    log, pushes = [], defaultdict(list)
    for offset in range(3000):
        (repo, ref), at = rng.choice(branches), start + dt.timedelta(minutes=rng.randint(0, 20000))
        pushes[repo, ref].append(at)
        log.append((None, json.dumps({"repo": repo} | ({"ref": ref} if ref is not None else {})), offset % 3, offset, at))
    log += log[::7]  # delivered again
    log += [("hot", None, 0, 9000, start), ("hot", "{}", 0, 9001, start)]
    expected = Counter()
    for branch, times in pushes.items():
        burst = []
        for at in [*sorted(times), None]:
            if burst and (at is None or at > burst[-1] + dt.timedelta(minutes=10)):
                expected[*branch, burst[0], burst[-1], len(burst)] += 1
                burst = []
            burst.append(at)
    orderings = []
    monkeypatch.setattr(ordered, "ordered_slices", lambda *a, **b: orderings.append(ordered_slices(*a, **b)) or orderings[-1])
    rows = spark.createDataFrame(log, "key string, value string, log_partition int, log_offset long, ts timestamp_ntz")
    assert Counter(map(tuple, push_bursts(rows).collect())) == expected
    assert [x.select(SLICE).distinct().count() > 8 for x in orderings] == [True]
