"""The reusable operators against brute-force versions on small rows built here."""

from __future__ import annotations

import random
from collections import Counter, defaultdict


from ciflow.operators.components import connected_components
from ciflow.operators.ordered import SLICE, number_within_groups, ordered_slices, running_max_before
from ciflow.operators.sketches import approx_distinct, heavy_hitters, value_quantiles


def _skewed_rows(seed=7):
    """One hot group with a third of the rows, many small groups, exact copies and ties."""
    rnd = random.Random(seed)
    rows = []
    for i in range(3000):
        rows.append(("hot", rnd.randint(0, 500), rnd.randint(0, 3), i))
    for g in range(200):
        for i in range(rnd.randint(1, 30)):
            rows.append((f"g{g:03d}", rnd.randint(0, 50), rnd.randint(0, 3), i))
    rows += rows[:40]  # redelivered copies tie on every column
    rows.append((None, 1, 0, 0))
    rows.append((None, 0, 0, 1))
    rnd.shuffle(rows)
    return rows


def test_numbering_matches_sort_with_hot_group(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "g string, t int, p int, o int")
    out = number_within_groups(df, ["g"], ["t", "p", "o"], slices=16).collect()
    by_group = defaultdict(list)
    for r in out:
        by_group[r.g].append(((r.t, r.p, r.o), r.number))
    assert sum(len(v) for v in by_group.values()) == len(rows)
    for g, items in by_group.items():
        items.sort(key=lambda x: x[1])
        assert [n for _, n in items] == list(range(1, len(items) + 1)), g
        keys = [k for k, _ in items]
        assert keys == sorted(keys), g


def test_numbering_runs_on_from_offsets(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "g string, t int, p int, o int")
    # offsets for the hot group, a few small ones, the null group and one group with no rows
    given = {"hot": 1000, "g001": 5, "g002": 0, None: 7, "absent": 99}
    offsets = spark.createDataFrame(list(given.items()), "g string, offset long")
    shifted = number_within_groups(df, ["g"], ["t", "p", "o"], slices=16, offsets=offsets).collect()
    assert len(shifted) == len(rows)
    per_group = defaultdict(list)
    for r in shifted:
        per_group[r.g].append(r.number)
    for g, numbers in per_group.items():
        start = given.get(g, 0)
        assert sorted(numbers) == list(range(start + 1, start + 1 + len(numbers))), g
    assert Counter((r.g, r.t, r.p, r.o) for r in shifted) == Counter(rows)
    ordered = defaultdict(list)
    for r in shifted:
        ordered[r.g].append(((r.t, r.p, r.o), r.number))
    for items in ordered.values():
        items.sort(key=lambda x: x[1])
        keys = [k for k, _ in items]
        assert keys == sorted(keys)


def test_a_hot_group_is_cut_across_slices(spark):
    df = spark.createDataFrame(_skewed_rows(), "g string, t int, p int, o int")
    sliced = ordered_slices(df, ["g"], ["t", "p", "o"], slices=16)
    per_slice = {r[SLICE]: r["count"] for r in sliced.filter("g = 'hot'").groupBy(SLICE).count().collect()}
    hot = sum(per_slice.values())
    assert len(per_slice) >= 8
    assert max(per_slice.values()) < hot / 4


def test_numbering_with_one_slice_equals_many(spark):
    df = spark.createDataFrame(_skewed_rows(3), "g string, t int, p int, o int").dropDuplicates()
    one = {(r.g, r.t, r.p, r.o, r.number) for r in number_within_groups(df, ["g"], ["t", "p", "o"], slices=1).collect()}
    many = {(r.g, r.t, r.p, r.o, r.number) for r in number_within_groups(df, ["g"], ["t", "p", "o"], slices=37).collect()}
    assert one == many


def test_running_max_before_matches_scan(spark):
    rnd = random.Random(11)
    rows = [(rnd.randint(0, 2), o, rnd.randint(0, 1000)) for o in range(4000)]
    df = spark.createDataFrame(rows, "p int, o long, v int")
    got = {(r.p, r.o): r.prior for r in running_max_before(df, ["p"], ["o"], "v", "prior", slices=13).collect()}
    best = {}
    for p, o, v in sorted(rows, key=lambda x: (x[0], x[1])):
        assert got[(p, o)] == best.get(p), (p, o)
        best[p] = max(best.get(p, v), v)


def _brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None or a == b:
            continue
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(set)
    for v in list(parent):
        groups[find(v)].add(v)
    return {v: min(m) for m in groups.values() for v in m}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(5)
    edges = [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(300)]  # a long chain
    edges += [("hub", f"s{i}") for i in range(200)]  # a star
    edges += [(f"r{rnd.randint(0, 400)}", f"r{rnd.randint(0, 400)}") for _ in range(300)]
    edges += [("x", "x"), ("Hub", "hub "), ("hub ", "c0150")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    assert got == _brute_components(edges)


def test_sketches_stay_within_their_bounds(spark):
    rnd = random.Random(9)
    items = []
    for i in range(40):
        items += [f"busy{i}"] * (2000 // (i + 1))
    items += [f"rare{rnd.randint(0, 30000)}" for _ in range(60000)]
    df = spark.createDataFrame([(x,) for x in items], "item string")
    exact = Counter(items)
    n = len(items)
    est = approx_distinct(df, {"d": "item"}).first().d
    assert abs(est - len(exact)) <= 0.05 * len(exact)
    hits = {r.item: r.est_count for r in heavy_hitters(df, "item", 0.01).collect()}
    for item, c in exact.items():
        if c >= 0.01 * n:
            assert item in hits
        if c < 0.005 * n:
            assert item not in hits
    for item, e in hits.items():
        assert abs(e - exact[item]) <= 0.002 * n
    counts = spark.createDataFrame([(c,) for c in exact.values()], "c long")
    ordered = sorted(exact.values())
    r = len(ordered)
    for row in value_quantiles(counts, "c", [0.5, 0.9, 0.99, 1.0]).collect():
        if row.p == 1.0:
            assert row.v == ordered[-1]
        else:
            below = sum(1 for x in ordered if x < row.v)
            upto = sum(1 for x in ordered if x <= row.v)
            assert below - 0.01 * r <= row.p * r <= upto + 0.01 * r
