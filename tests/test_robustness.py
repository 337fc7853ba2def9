"""Long chains, repeated runs and awkward names."""

from __future__ import annotations

import random

from ciflow.operators import connected_components
from ciflow.plans.projects import project_intake_job
from ciflow.streaming.registry import audit_lines
from tests.conftest import data_dir


def test_a_long_chain_in_random_order_is_one_component(spark):
    names = [f"n{i:03}" for i in range(300)]
    random.Random(1).shuffle(names)
    links = spark.createDataFrame(list(zip(names, names[1:], strict=False)), "src string, dst string")
    found = connected_components(links).collect()
    assert len(found) == 300 and {r.component for r in found} == {"n000"}


def test_an_audited_change_is_one_line(spark):
    changes = spark.createDataFrame([("a\nb", "c\\d\r", False)], "key string, name string, deleted boolean")
    assert [r.value for r in audit_lines(changes).collect()] == ["[Project-KTable]: a\\nb, Project(c\\\\d\\r)"]


def test_a_second_intake_keeps_earlier_rejects(spark, tmp_path):
    counts = []
    for _ in range(2):
        project_intake_job(spark, data_dir("sf0.001"), str(tmp_path / "out"))
        counts.append(spark.read.parquet(str(tmp_path / "out" / "rejects")).count())
    assert counts[1] == 2 * counts[0] > 0
