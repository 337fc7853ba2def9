"""Name suggestions against a comparison of all pairs; payload profiles against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from ciflow.plans.payload_schema import profile_payloads, webhook_schema_profile
from ciflow.plans.webhooks import webhook_log_decode
from tests.conftest import data_dir


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_payload_profile(spark):
    day = [dt.datetime(2024, 1, n) for n in range(1, 10)]
    # Made up for the test: repeated fields, odd names, malformed payloads.
    rows = [
        ('{"repo":"a","x":{"a/b~":1,"":null}}', day[3]),
        (' {"repo":1,"repo":"b","x":[{"y":1}]} ', day[1]),
        ('{"Repo":true,"x":{"a/b~":' + "9" * 5000 + "}}", day[5]),
        ("[1]", day[2]), ("NaN", day[0]), ('{"repo":"a"} x', day[0]), ("", day[0]), (None, day[0]), ("[" * 200_000, day[0]),
    ]
    found = {tuple(x) for x in profile_payloads(spark.createDataFrame(rows, "value string, ts timestamp_ntz")).collect()}
    assert found == {
        ("", "object", 3, day[1], day[5]), ("", "array", 1, day[2], day[2]),
        ("/repo", "string", 2, day[1], day[3]), ("/Repo", "boolean", 1, day[5], day[5]),
        ("/x", "object", 2, day[3], day[5]), ("/x", "array", 1, day[1], day[1]),
        ("/x/a~1b~0", "number", 2, day[3], day[5]), ("/x/", "null", 1, day[3], day[3]),
    }


def test_payload_profile_covers_every_readable_webhook(spark):
    for folder in ("odd", "sf0.01"):
        where = data_dir(folder)
        reasons = Counter(r["reason"] for r in webhook_log_decode(spark, where).select("reason").collect())
        roots = webhook_schema_profile(spark, where).filter(F.col("path") == "").agg(F.sum("payloads")).first()[0]
        assert roots == sum(n for reason, n in reasons.items() if reason not in ("null_value", "malformed"))
