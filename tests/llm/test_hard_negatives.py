"""Hard negatives against brute force over vectors made up here."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ciflow.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def brute_force(rows, anchors, positives=5, negatives=3):
    usable = [
        (i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
        if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = set()
    for a, v, label in usable:
        if a not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, w, other in usable if i != a and len(w) == len(v))
        for p, pid, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:negatives]
            out |= {(a, pid, rank, i, -p, -s) for rank, (s, i, _) in enumerate(near, 1)}
    return out


def found(frame):
    rows = frame.collect()
    assert len(set(rows)) == len(rows)
    return {tuple(r) for r in rows}


@pytest.mark.parametrize("dimensions,block_rows", [(3, 16_384), (3, 100), (24, 300)])
def test_negatives_equal_brute_force(spark, monkeypatch, dimensions, block_rows):
    monkeypatch.setattr(hn, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hn, "LEAF", 16)
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(6, dimensions))
    rows = [
        (i, (centres[i % 6] + rng.normal(size=dimensions) / 4).astype(np.float32).tolist(), int(rng.choice([i % 6, 0])), "") for i in range(900)
    ]
    rows += [(1000 + i, rows[0][1], i % 2, "") for i in range(20)]  # ties
    table = spark.createDataFrame(rows, SCHEMA)
    asked = {i for i, *_ in rows if i % 50 == 0}
    assert found(hn.hard_negatives(table, table.filter(F.col("vec_id") % 50 == 0))) == brute_force(rows, asked)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1.0, 0.0], 1, ""), (1, [1.0, 0.1], 1, ""), (2, [0.8, 0.0], 2, ""), (3, [0.8, 0.0], 2, ""), (4, [0.8, nan], 2, ""),
        (5, [0.8, inf], 2, ""), (6, [0.8, None], 2, ""), (7, None, 2, ""), (8, [0.8, 0.0], None, ""), (9, [1.0], 2, ""), (10, [1.0], 1, ""),
        (11, [], 1, ""), (12, [], 1, ""), (13, [], 2, ""), (14, [-1.0, 0.0], 1, ""), (15, [0.0, 0.0], 3, ""), (16, [0.0, 0.0], 3, ""),
    ]
    table = spark.createDataFrame(rows, SCHEMA)
    result = found(hn.hard_negatives(table, table))
    assert result == brute_force(rows, {r[0] for r in rows}) and (0, 1, 1, 2, 65536, 52224) in result
    assert found(hn.hard_negatives(table.limit(0), table.limit(0))) == set()
    assert found(hn.hard_negatives(table, table.limit(0))) == set()


def test_tiles_hold_every_row_once():
    points = np.random.default_rng(1).integers(0, 5, (1000, 4))
    assert sorted(hn.tile(points, 16).tolist()) == list(range(1000))
