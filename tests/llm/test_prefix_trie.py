"""The prefix trie against brute force over conversations made up here."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from ciflow.llm.prefix_trie import Parentheses, trie_report

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    rows = {}
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        rows[min(ids), len(node)] = (
            min(members[node[:-1]]) if node else None, len(ids), sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[:-1] == n for m in members if m) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        )
    return rows


def reported(frame) -> dict:
    rows = frame.collect()
    found = {
        (r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in rows
    }
    assert len(found) == len(rows)
    return found


@pytest.fixture(params=[1, 13], ids=["one shard", "many shards"])
def shards(spark, request):
    settings = {"spark.sql.shuffle.partitions": str(request.param), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield request.param
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("seed", range(3))
def test_nodes_equal_brute_force(spark, shards, seed):
    rng = random.Random(seed)
    conversations = {}
    for conv_id in range(60):
        depth = rng.choice([0, 1, 2, 2, 3, 5])
        conversations[conv_id] = [(rng.choice("ua"), rng.choice(["x", "é", "long text"])) for _ in range(depth)]
    conversations |= {100 + i: [("u", "same"), ("a", "same")] for i in range(40)}  # copies that fill whole shards
    conversations |= {200 + i: [("u", "same"), ("a", "same"), ("u", str(i % 3))] for i in range(20)}
    rows = [(c, i, role, text, "") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert reported(trie_report(spark.createDataFrame(rows, SCHEMA), ids)) == expected(conversations)


def test_odd_rows(spark, shards):
    rows = [
        (1, None, None, "first", ""), (1, 0, "u", None, ""), (2, 5, "", "first", ""), (3, 0, "u", "y" * 100_000, ""),
        (4, 0, "u", "twice", ""), (4, 0, "u", "twice", ""), (None, 0, "u", "nobody's", ""),
    ]
    frame = spark.createDataFrame(rows, SCHEMA)
    conversations = {
        1: [("", "first"), ("u", "")], 2: [("", "first")], 3: [("u", "y" * 100_000)], 4: [("u", "twice"), ("u", "twice")]
    }
    assert reported(trie_report(frame)) == expected(conversations)
    assert trie_report(frame.limit(0)).collect() == []


def test_closing_parentheses():
    rng = random.Random(5)
    steps, opened, closes = [], [], {}
    while len(steps) < 20_000 or opened:
        if opened and (len(steps) >= 20_000 or rng.random() < 0.45):
            closes[opened.pop()] = len(steps)
            steps.append(-1)
        else:
            opened.append(len(steps))
            steps.append(1)
    places = np.array(sorted(closes))
    assert Parentheses(np.array(steps)).find_close(places).tolist() == [closes[p] for p in places.tolist()]
