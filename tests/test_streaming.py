"""Streaming jobs across restarts: land a log in three contiguous offset ranges and
rerun on the same checkpoint after each; the result must equal the batch job."""

from __future__ import annotations

import datetime
import os
import random
import tempfile
from collections import Counter, defaultdict

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ciflow.functions.payloads import decode_webhooks
from ciflow.operators import ordered
from ciflow.plans.projects import live_registry, latest_changes
from ciflow.plans.webhooks import counts_by_repo
from ciflow.session import fresh_dir, work_root
from ciflow.sources.logs import ENVELOPE
from ciflow.streaming.build_history import UPDATED, sum_up, update_history
from ciflow.streaming.builds import build_numbering_job_increments, number_batch, read_builds, start_build_numbering
from ciflow.streaming.common import read_rejected, wait_all
from ciflow.streaming.registry import (
    read_audit,
    read_change_feed,
    read_change_stream,
    read_registry,
    start_project_registry,
    start_project_table,
    start_stateful_registry,
)
from ciflow.streaming.webhook_counts import read_count_changes, read_counts, start_webhook_counts
from tests.conftest import data_dir

ARROW_ENVELOPE = pa.schema(
    [("key", pa.string()), ("value", pa.string()), ("log_partition", pa.int32()),
     ("log_offset", pa.int64()), ("ts", pa.timestamp("us"))]
)


def _ranges(table: str, parts: int = 3):
    log = pq.read_table(f"{data_dir('odd')}/{table}.parquet")
    offsets = sorted(log.column("log_offset").to_pylist())
    cuts = [offsets[len(offsets) * i // parts] for i in range(1, parts)] + [offsets[-1] + 1]
    low = offsets[0]
    out = []
    for high in cuts:
        mask = [low <= o < high for o in log.column("log_offset").to_pylist()]
        out.append(log.filter(pa.array(mask)).cast(ARROW_ENVELOPE))
        low = high
    return out


COALESCE = "spark.sql.adaptive.coalescePartitions.enabled"


def _land(folder: str, piece: pa.Table, n: int) -> None:
    pq.write_table(piece, os.path.join(folder, f"part-{n:03d}.parquet"))


def _rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_webhook_counts_resume_equals_batch(spark, scratch):
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    os.makedirs(src)
    previous = {}
    for n, piece in enumerate(_ranges("hook_log")):
        _land(src, piece, n)
        wait_all(start_webhook_counts(spark, src, out, ck))
        counts = {r.repo: r.webhook_count for r in read_counts(spark, ck).collect()}
        batch = {r.repo: r.webhook_count for r in counts_by_repo(spark.read.schema(ENVELOPE).parquet(src)).collect()}
        assert counts == batch
        assert all(counts[k] >= v for k, v in previous.items())
        previous = counts
    changes = read_count_changes(spark, ck).orderBy("batch_id").collect()
    assert {r.repo: r.webhook_count for r in changes} == previous  # applied in order
    assert len({r.batch_id for r in changes}) == 3
    rejects = read_rejected(spark, f"{out}/webhooks")
    assert rejects.filter("reason is null").count() == 0
    total = spark.read.schema(ENVELOPE).parquet(src).count()
    assert rejects.count() + sum(previous.values()) == total
    # a fresh checkpoint and output rebuild the same table from the start
    wait_all(start_webhook_counts(spark, src, f"{scratch}/out2", f"{scratch}/ck2"))
    assert {r.repo: r.webhook_count for r in read_counts(spark, f"{scratch}/ck2").collect()} == previous


def test_build_numbers_never_change_across_restarts(spark, scratch):
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    os.makedirs(src)
    written = Counter()
    for n, piece in enumerate(_ranges("hook_log")):
        _land(src, piece, n)
        wait_all(start_build_numbering(spark, src, out, ck))
        now = _rows(read_builds(spark, out), ["key", "number", "log_partition", "log_offset"])
        assert not (written - now), "a written build changed or vanished"
        written = now
    per_repo = {}
    for (key, number, _, _), c in written.items():
        per_repo.setdefault(key, []).extend([number] * c)
    for key, numbers in per_repo.items():
        assert sorted(numbers) == list(range(1, len(numbers) + 1)), key
    accepted = counts_by_repo(spark.read.schema(ENVELOPE).parquet(src))
    assert {r.repo: r.webhook_count for r in accepted.collect()} == {k: len(v) for k, v in per_repo.items()}


def test_build_numbering_continues_after_restart(spark, scratch):
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    os.makedirs(src)

    def piece(repos, first):
        # made-up unkeyed webhooks for repositories a, b and c
        return pa.table(
            {"key": [None] * len(repos), "value": ['{"repo":"%s"}' % r for r in repos],
             "log_partition": [0] * len(repos), "log_offset": list(range(first, first + len(repos))),
             "ts": pa.array([1_000_000 * (first + i) for i in range(len(repos))], pa.timestamp("us"))},
            schema=ARROW_ENVELOPE,
        )

    _land(src, piece(["a", "b", "a"], 0), 0)
    wait_all(start_build_numbering(spark, src, out, ck))
    _land(src, piece(["a", "b", "c"], 3), 1)
    wait_all(start_build_numbering(spark, src, out, ck))
    got = sorted((r.log_offset, r.key, r.number) for r in read_builds(spark, out).collect())
    assert [(k, n) for _, k, n in got] == [("a", 1), ("b", 1), ("a", 2), ("a", 3), ("b", 2), ("c", 1)]


def test_builds_are_numbered_again_without_copying_the_build_log(spark, scratch, monkeypatch):
    """Both numbers of each build, with late, repeated, keyless and undecodable rows made up for the test."""
    log = []
    for offset in range(400):
        value = ['{"repo":"hot"}', '{"repo":"hot"}', '{"repo":""}', '{"repo":null}', "{", None, '{"repo":"b"}'][offset % 7]
        ts = datetime.datetime(2024, 5, 1) + datetime.timedelta(minutes=offset * 37 % 101)
        log.append({"key": None if offset % 3 else "k", "value": value, "log_partition": 0, "log_offset": offset, "ts": ts})
    log += log[::5]
    pq.write_table(pa.Table.from_pylist(log, ARROW_ENVELOPE), f"{scratch}/hook_log.parquet")
    made = []
    monkeypatch.setattr(ordered, "fresh_dir", lambda spark, name: made.append(name) or fresh_dir(spark, name))
    got = build_numbering_job_increments(spark, scratch).collect()
    assert set(made) == {"slices"}

    repos = {'{"repo":"hot"}': "hot", '{"repo":""}': "", '{"repo":"b"}': "b"}
    rows = [(repos[r["value"]], r["log_offset"] // 100 + 1, r["ts"], r["log_offset"]) for r in log if r["value"] in repos]
    expected = Counter()
    for repo in repos.values():
        builds = sorted(r for r in rows if r[0] == repo)
        one_run = sorted(range(len(builds)), key=lambda i: (builds[i][2:], i))
        expected.update((*builds[i], i + 1, n) for n, i in enumerate(one_run, 1))
    assert Counter((r.repo, r.part, r.ts, r.log_offset, r.number, r.one_run_number) for r in got) == expected


class _State:
    """One key's state, as a stream keeps it."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_histories_merge_without_a_new_frame_per_key():
    rng = random.Random(3)
    states, seen = defaultdict(_State), defaultdict(list)
    for _ in range(4):
        frames = [pd.DataFrame({"key": rng.choices(["hot", "hot", "", "b", "B"], k=40), "number": rng.choices(range(-5, 60), k=40)}) for _ in range(3)]
        for frame in frames:
            for key, number in frame.itertuples(index=False):
                seen[key].append(number)
        for key, sums in pd.concat(sum_up(iter(frames))).groupby("key"):
            assert [x is UPDATED for x in update_history((key,), iter([sums[:1], sums[1:]] if len(sums) > 1 else [sums]), states[key])] == [True]
        assert {k: s.get for k, s in states.items()} == {k: (len(v), max(v), sorted(set(v))[-10:]) for k, v in seen.items()}
        assert all(type(n) is int for s in states.values() for n in [*s.get[:2], *s.get[2]])


def test_project_table_stream_equals_batch(spark, scratch):
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    os.makedirs(src)
    for n, piece in enumerate(_ranges("project_log")):
        _land(src, piece, n)
        wait_all(start_project_table(spark, src, out, ck))
        log = spark.read.schema(ENVELOPE).parquet(src)
        assert _rows(read_registry(spark, ck), ["key", "name"]) == _rows(live_registry(log), ["key", "name"])
        expected = latest_changes(log).select("key", "name", (F.col("kind") == "delete").alias("deleted"))
        cols = ["key", "name", "deleted"]
        assert _rows(read_change_stream(spark, ck), cols) == _rows(expected, cols)
    changes = read_change_feed(spark, ck).orderBy("batch_id").collect()
    assert read_audit(spark, out).count() == len(changes)
    applied = {r.key: r.name for r in changes}
    assert Counter((k, v) for k, v in applied.items() if v is not None) == _rows(read_registry(spark, ck), ["key", "name"])
    assert read_rejected(spark, f"{out}/changelog").filter(F.col("reason").isNull()).count() == 0


def test_change_stream_emits_update_then_delete(spark, scratch):
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    os.makedirs(src)

    def piece(values, first):
        # made-up changelog records of one key: two upserts, then a delete
        return pa.table(
            {"key": ["a"] * len(values), "value": values, "log_partition": [0] * len(values),
             "log_offset": list(range(first, first + len(values))),
             "ts": pa.array([0] * len(values), pa.timestamp("us"))},
            schema=ARROW_ENVELOPE,
        )

    _land(src, piece(['{"name":"v1"}', '{"name":"v2"}'], 0), 0)
    wait_all(start_project_table(spark, src, out, ck, label="L"))
    _land(src, piece([None], 2), 1)
    wait_all(start_project_table(spark, src, out, ck, label="L"))
    changes = sorted((r.batch_id, r.key, r.name, r.deleted) for r in read_change_feed(spark, ck).collect())
    assert [c[1:] for c in changes] == [("a", "v2", False), ("a", None, True)]
    lines = [r.line for r in read_audit(spark, out).orderBy("batch_id").collect()]
    assert lines == ["[L]: a, Project(v2)", "[L]: a, null"]
    assert read_registry(spark, ck).count() == 0


def test_registry_job_writes_each_request_once(spark, scratch):
    src, log_dir, ck = f"{scratch}/src", f"{scratch}/project_log", f"{scratch}/ck"
    os.makedirs(src)
    for n, piece in enumerate(_ranges("request_log")):
        _land(src, piece, n)
        wait_all(start_project_registry(spark, src, log_dir, ck))
        wait_all(start_project_registry(spark, src, log_dir, ck))  # a rerun with nothing new adds nothing
    requests = spark.read.schema(ENVELOPE).parquet(src)
    written = spark.read.parquet(log_dir)
    assert written.count() == requests.count()
    assert _rows(written, ["key", "log_partition", "log_offset"]) == _rows(requests, ["key", "log_partition", "log_offset"])
    decoded = written.select("key", F.get_json_object("value", "$.name").alias("name"))
    assert _rows(decoded, ["key", "name"]) == _rows(requests.select("key", F.col("value").alias("name")), ["key", "name"])


def test_stateful_registry_equals_registry_of_encoded_requests(spark, scratch):
    src, ck = f"{scratch}/src", f"{scratch}/ck"
    os.makedirs(src)
    for n, piece in enumerate(_ranges("request_log")):
        _land(src, piece, n)
        wait_all(start_stateful_registry(spark, src, ck))
    log_dir = f"{scratch}/project_log"
    wait_all(start_project_registry(spark, src, log_dir, f"{scratch}/ck2"))
    via_log = live_registry(spark.read.parquet(log_dir)).select("key", "name")
    assert _rows(read_registry(spark, ck), ["key", "name"]) == _rows(via_log, ["key", "name"])


def test_counts_run_continuously_on_a_processing_time_trigger(spark, scratch):
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    os.makedirs(src)
    pieces = _ranges("hook_log")
    _land(src, pieces[0], 0)
    queries = start_webhook_counts(spark, src, out, ck, processing_time="1 second")
    try:
        for q in queries:
            q.processAllAvailable()
        _land(src, pieces[1], 1)
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    counts = {r.repo: r.webhook_count for r in read_counts(spark, ck).collect()}
    batch = {r.repo: r.webhook_count for r in counts_by_repo(spark.read.schema(ENVELOPE).parquet(src)).collect()}
    assert counts == batch


def test_a_failing_stream_is_reported_after_all_stop(spark, scratch):
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    os.makedirs(src)
    _land(src, _ranges("hook_log")[0], 0)
    queries = start_webhook_counts(spark, src, out, ck)
    def fail(batch, batch_id):
        raise ValueError("made-up failure for the test")

    bad = (
        spark.readStream.schema(ENVELOPE).parquet(src).writeStream.foreachBatch(fail)
        .option("checkpointLocation", f"{scratch}/ck-bad").trigger(availableNow=True).start()
    )
    with pytest.raises(RuntimeError, match="failed"):
        wait_all([bad, *queries])
    assert all(not q.isActive for q in [bad, *queries])


def test_scratch_space_does_not_grow_with_micro_batches(spark, scratch):
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    os.makedirs(src)
    for n, piece in enumerate(_ranges("hook_log", parts=12)):
        _land(src, piece, n)
    before = set(os.listdir(_work_folder(spark)))
    wait_all(start_build_numbering(spark, src, out, ck, max_files_per_trigger=1))
    assert len([d for d in os.listdir(f"{ck}/webhooks/commits") if not d.startswith(".")]) == 12
    assert set(os.listdir(_work_folder(spark))) == before
    # the quarantine keeps each reject's raw value
    cols = ["log_partition", "log_offset", "value", "reason"]
    expected = decode_webhooks(spark.read.schema(ENVELOPE).parquet(src)).filter(F.col("reason").isNotNull())
    assert _rows(read_rejected(spark, f"{out}/webhooks"), cols) == _rows(expected, cols)
    per_repo = {}
    for r in read_builds(spark, out).collect():
        per_repo.setdefault(r.key, []).append(r.number)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in per_repo.values())


def _work_folder(spark) -> str:
    return work_root(spark).removeprefix("file:")


def test_tables_are_empty_before_any_batch(spark, scratch):
    assert read_counts(spark, f"{scratch}/never-started").collect() == []
    assert read_count_changes(spark, f"{scratch}/never-started").collect() == []
    assert read_registry(spark, f"{scratch}/never-started").collect() == []


def test_an_empty_log_gives_empty_tables(spark, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    _land(src, _ranges("hook_log")[0].slice(0, 0), 0)
    wait_all(start_webhook_counts(spark, src, f"{scratch}/out", f"{scratch}/ck"))
    assert read_counts(spark, f"{scratch}/ck").collect() == []


def test_redelivered_records_count_once_across_restarts(spark, scratch):
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    os.makedirs(src)
    pieces = _ranges("hook_log")
    for n, piece in enumerate([*pieces, pieces[0], pieces[2]]):  # parts of the log arrive again, long after
        _land(src, piece, n)
        wait_all(start_webhook_counts(spark, src, out, ck, once=True))
    log = spark.read.schema(ENVELOPE).parquet(src).dropDuplicates(["log_partition", "log_offset"])
    assert _rows(read_counts(spark, ck), ["repo", "webhook_count"]) == _rows(counts_by_repo(log), ["repo", "webhook_count"])


def test_a_retried_numbering_batch_rewrites_the_same_builds(spark, scratch):
    out = f"{scratch}/out"
    # made-up webhooks: repository "hot" holds most rows, spread over many slices
    first = [("hot", 0, i, i) for i in range(0, 400)] + [("cold", 1, i, i) for i in range(0, 5)]
    second = [("hot", 0, i, i) for i in range(400, 700)] + [("new", 1, i, i) for i in range(5, 8)]

    def frame(rows, counters):
        hooks = spark.createDataFrame(rows, "repo STRING, log_partition INT, log_offset BIGINT, t BIGINT").select(
            "repo", F.timestamp_seconds("t").cast("timestamp_ntz").alias("ts"), "log_partition", "log_offset",
            F.lit(None).cast("long").alias("counter"),
        )
        return hooks.unionByName(spark.createDataFrame(counters, "repo STRING, counter BIGINT"), allowMissingColumns=True)

    # sixteen uncoalesced slices, so "hot" is numbered by several tasks
    previous = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get(COALESCE)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set(COALESCE, "false")
    try:
        number_batch(frame(first, [("hot", 400), ("cold", 5)]), 0, out)
        number_batch(frame(second, [("hot", 700), ("new", 3)]), 1, out)
        once = _rows(read_builds(spark, out), ["key", "number", "log_offset"])
        number_batch(frame(second, [("hot", 700), ("new", 3)]), 1, out)
        again = _rows(read_builds(spark, out), ["key", "number", "log_offset"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous[0])
        spark.conf.set(COALESCE, previous[1])
    assert once == again
    numbers = {}
    for (key, number, offset), c in once.items():
        assert c == 1
        numbers.setdefault(key, []).append((offset, number))
    assert sorted(numbers["hot"]) == [(i, i + 1) for i in range(700)]
    assert sorted(numbers["cold"]) == [(i, i + 1) for i in range(5)]
    assert sorted(numbers["new"]) == [(5, 1), (6, 2), (7, 3)]
