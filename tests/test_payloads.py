"""The payload codecs against a brute-force decoder built on Python's strict json module."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ciflow.functions.payloads import (
    decode_builds,
    decode_projects,
    decode_webhooks,
    encode_build,
    encode_project,
    encode_webhook,
)
from ciflow.sources.logs import ENVELOPE, kafka_to_envelope
from tests.conftest import data_dir

BIGINT = (-(2**63), 2**63 - 1)


def _no_constants(name):
    raise ValueError(f"not JSON: {name}")


def py_document(value):
    """(document, reason) by Python's json module: strict, last of repeated fields wins."""
    if value is None:
        return None, "null_value"
    try:
        return json.loads(value, parse_constant=_no_constants), None
    except (ValueError, RecursionError):
        return None, "malformed"


def py_webhook(value):
    doc, reason = py_document(value)
    if reason:
        return None, reason
    if not isinstance(doc, dict) or "repo" not in doc:
        return None, "missing_field"
    if not isinstance(doc["repo"], str):
        return None, "wrong_type"
    return doc["repo"], None


def py_project(value):
    if value is None:
        return None, "delete", None
    doc, reason = py_document(value)
    if reason:
        return None, "reject", reason
    if not isinstance(doc, dict) or "name" not in doc:
        return None, "reject", "missing_field"
    if not isinstance(doc["name"], str):
        return None, "reject", "wrong_type"
    return doc["name"], "upsert", None


def py_build(value):
    doc, reason = py_document(value)
    if reason:
        return None, None, reason
    if not isinstance(doc, dict):
        return None, None, "missing_field"
    hook = doc.get("webhook")
    if "number" not in doc or "webhook" not in doc or (isinstance(hook, dict) and "repo" not in hook):
        return None, None, "missing_field"
    number = doc["number"]
    integer = isinstance(number, int) and not isinstance(number, bool) and BIGINT[0] <= number <= BIGINT[1]
    if not integer or not isinstance(hook, dict) or not isinstance(hook["repo"], str):
        return None, None, "wrong_type"
    return number, hook["repo"], None


def _values(folder, table):
    return pq.read_table(f"{data_dir(folder)}/{table}.parquet", columns=["value"]).column("value").to_pylist()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_webhook_decoder_matches_brute_force(spark, folder):
    values = _values(folder, "hook_log")
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = Counter((r.value, r.repo, r.reason) for r in decode_webhooks(df).collect())
    assert got == Counter((v, *py_webhook(v)) for v in values)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_project_decoder_matches_brute_force(spark, folder):
    values = _values(folder, "project_log")
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = Counter((r.value, r.name, r.kind, r.reason) for r in decode_projects(df).collect())
    assert got == Counter((v, *py_project(v)) for v in values)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_build_decoder_matches_brute_force(spark, folder):
    values = _values(folder, "build_log")
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = Counter((r.value, r.number, r.repo, r.reason) for r in decode_builds(df).collect())
    assert got == Counter((v, *py_build(v)) for v in values)


# Hand-written values, made up for these tests, covering each reason and the parser's edges.
WEBHOOK_CASES = [
    ('{"repo":"a","x":1}', "a", None),
    ('{"repo":""}', "", None),
    (None, None, "null_value"),
    ('{"repo":', None, "malformed"),
    ("{'repo':'a'}", None, "malformed"),
    ("", None, "malformed"),
    ("   ", None, "malformed"),
    ('{"repo":"a"} x', None, "malformed"),
    ('{"repo":"a"}]', None, "malformed"),
    ('{"repo":"a"}, {"b":1}', None, "malformed"),
    ('{"repo":"a"} {"repo":"b"}', None, "malformed"),
    ('{"repo":NaN}', None, "malformed"),
    ("{}", None, "missing_field"),
    ('{"Repo":"a"}', None, "missing_field"),
    ('[{"repo":"a"}]', None, "missing_field"),
    ('"org/a"', None, "missing_field"),
    ('{"repo":7}', None, "wrong_type"),
    ('{"repo":null}', None, "wrong_type"),
    ('{"repo":{"a":1}}', None, "wrong_type"),
    ('{"repo":["a"]}', None, "wrong_type"),
    ('{"repo":true}', None, "wrong_type"),
    ('{"repo":"a","repo":"b"}', "b", None),
    ('{"repo":7,"repo":"b"}', "b", None),
    ('{"repo":"b","x":{"k":1,"k":2}}', "b", None),
    (' \n{"repo" : "a\\u00e9\\ud83d\\ude00"}\t\r\n', "aé\U0001f600", None),
    ('{"repo":"x\\"y\\\\z/"}', 'x"y\\z/', None),
]


def test_webhook_reasons(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in WEBHOOK_CASES], "value string")
    got = {(r.value, r.repo, r.reason) for r in decode_webhooks(df).collect()}
    assert got == set(WEBHOOK_CASES)
    for value, repo, reason in WEBHOOK_CASES:
        assert py_webhook(value) == (repo, reason), value


# Made-up build values, including deliberately broken ones.
BUILD_CASES = [
    ('{"number":1,"webhook":{"repo":"a"}}', 1, "a", None),
    ('{"number":-8,"webhook":{"repo":"a","ref":"x"},"status":"queued"}', -8, "a", None),
    ('{"number":9223372036854775807,"webhook":{"repo":"a"}}', 9223372036854775807, "a", None),
    ('{"number":9223372036854775808,"webhook":{"repo":"a"}}', None, None, "wrong_type"),
    ('{"number":"12","webhook":{"repo":"a"}}', None, None, "wrong_type"),
    ('{"number":1.0,"webhook":{"repo":"a"}}', None, None, "wrong_type"),
    ('{"number":1,"webhook":[]}', None, None, "wrong_type"),
    ('{"number":1,"webhook":null}', None, None, "wrong_type"),
    ('{"number":1,"webhook":{"repo":null}}', None, None, "wrong_type"),
    ('{"number":1}', None, None, "missing_field"),
    ('{"number":1,"webhook":{}}', None, None, "missing_field"),
    ('{"webhook":{"repo":"a"}}', None, None, "missing_field"),
    ('{"number":', None, None, "malformed"),
    (None, None, None, "null_value"),
]


def test_build_reasons(spark):
    df = spark.createDataFrame([(v,) for v, *_ in BUILD_CASES], "value string")
    got = {(r.value, r.number, r.repo, r.reason) for r in decode_builds(df).collect()}
    assert got == set(BUILD_CASES)
    for value, number, repo, reason in BUILD_CASES:
        assert py_build(value) == (number, repo, reason), value


def test_project_kinds(spark):
    # made-up changelog values, including deliberately broken ones
    cases = [
        ('{"name":"x","owner":"o"}', "x", "upsert", None),
        (None, None, "delete", None),
        ("{}", None, "reject", "missing_field"),
        ('{"name":66}', None, "reject", "wrong_type"),
        ('{"name":null}', None, "reject", "wrong_type"),
        ('{"name":"x"', None, "reject", "malformed"),
        ('{"name": "x ", "name": ""}', "", "upsert", None),
    ]
    df = spark.createDataFrame([(v,) for v, *_ in cases], "value string")
    assert {(r.value, r.name, r.kind, r.reason) for r in decode_projects(df).collect()} == set(cases)


# Made-up names with quotes, backslashes, control characters, emoji and a long tail.
AWKWARD = ['org/a', 'quote"d', "back\\slash", "tab\tnew\nline\x01\x1f", "emoji \U0001f680 é", " padded ", "", "x" * 5000]


def test_encoders_round_trip(spark):
    df = spark.createDataFrame([(s, i) for i, s in enumerate(AWKWARD)], "s string, n long")
    encoded = df.select(
        "s", "n",
        encode_webhook(F.col("s")).alias("value"),
        encode_project(F.col("s")).alias("project"),
        encode_build(F.col("n"), F.col("s")).alias("build"),
    ).collect()
    for r in encoded:
        assert json.loads(r.value) == {"repo": r.s}
        assert json.loads(r.project) == {"name": r.s}
        assert json.loads(r.build) == {"number": r.n, "webhook": {"repo": r.s}}
        assert r.build.startswith('{"number":%d,"webhook":{"repo":"' % r.n)
        if not any(ord(c) < 32 for c in r.s):
            # without control characters the text is exactly the compact form
            assert r.value == json.dumps({"repo": r.s}, ensure_ascii=False, separators=(",", ":"))
    back = decode_webhooks(spark.createDataFrame([(r.value,) for r in encoded], "value string")).collect()
    assert sorted(r.repo for r in back) == sorted(AWKWARD)
    assert df.select(encode_project(F.lit(None).cast("string")).alias("v")).first().v is None


def test_strict_mode_fails_on_a_reject(spark):
    # made-up log rows: one valid webhook, one cut off
    rows = [("a", '{"repo":"a"}', 0, 1), ("a", '{"repo":', 0, 2)]
    df = spark.createDataFrame(rows, "key string, value string, log_partition int, log_offset long")
    assert decode_webhooks(df.limit(1), strict=True).count() == 1
    with pytest.raises(Exception, match="log_offset 2: malformed"):
        decode_webhooks(df, strict=True).collect()
    deletes = spark.createDataFrame([("a", None, 0, 3)], "key string, value string, log_partition int, log_offset long")
    assert decode_projects(deletes, strict=True).first().kind == "delete"


def test_envelope_schema_reads_every_log(spark):
    for table in ["hook_log", "request_log", "project_log", "build_log"]:
        df = spark.read.parquet(f"{data_dir('odd')}/{table}.parquet")
        assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in ENVELOPE]


def test_kafka_records_map_onto_the_envelope(spark):
    # made-up broker records in the Kafka source's schema
    records = spark.createDataFrame(
        [(b"org/a", b'{"repo":"org/a"}', 3, 41, None), (None, b"{}", 0, 7, None)],
        "key binary, value binary, partition int, offset long, timestamp timestamp",
    )
    log = kafka_to_envelope(records)
    assert [(f.name, f.dataType) for f in log.schema] == [(f.name, f.dataType) for f in ENVELOPE]
    assert {tuple(r)[:4] for r in log.collect()} == {(None, "{}", 0, 7), ("org/a", '{"repo":"org/a"}', 3, 41)}
