"""A profile of what webhook payloads look like: their fields, types and dates."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ciflow.plans.webhooks import HOOK_LOG
from ciflow.sources.logs import read_log

TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


# Numbers only need their type, so whole ones of any length are read as floats too.
_read = json.JSONDecoder(parse_int=float, parse_constant=_no_constant).decode


def typed_paths(payload: str) -> Iterator[tuple[str, str]]:
    """The path and type of a payload and of every field in its objects; nothing if it is not one JSON value.

    A path joins field names by ``/``; in names, ``~`` is written ``~0`` and ``/`` is
    ``~1``.  Arrays are not entered.  A payload nested too deeply for Python's
    parser (thousands of levels) counts as malformed.
    """
    try:
        left = [("", _read(payload))]
    except (ValueError, RecursionError):
        return
    while left:
        path, value = left.pop()
        yield path, TYPES[type(value)]
        if isinstance(value, dict):
            left += [(f"{path}/{name.replace('~', '~0').replace('/', '~1')}", inner) for name, inner in value.items()]


def profile_payloads(log: DataFrame) -> DataFrame:
    """How many payloads of ``log`` (``value``, ``ts``) have each type at each path, and since and until when.

    Every task counts the paths of a batch of rows first, so the shuffle moves
    paths, not payloads.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple[str, str], list[int]] = {}
            times = batch["ts"].cast(pa.int64()).to_pylist()
            for value, ts in zip(batch["value"], times, strict=True):
                for found in typed_paths(value.as_py()):
                    now = seen.setdefault(found, [0, ts, ts])
                    now[:] = now[0] + 1, min(now[1], ts), max(now[2], ts)
            # Half of a surrogate pair has no UTF-8 form; it becomes a question mark.
            paths = [path.encode("utf-8", "replace").decode() for path, _ in seen]
            counts, first, last = zip(*seen.values(), strict=True) if seen else ((), (), ())
            yield pa.record_batch(
                [
                    pa.array(paths, pa.string()), pa.array([kind for _, kind in seen], pa.string()), pa.array(counts, pa.int64()),
                    pa.array(first, pa.int64()).cast(pa.timestamp("us")), pa.array(last, pa.int64()).cast(pa.timestamp("us")),
                ],
                ["path", "type", "payloads", "first_ts", "last_ts"],
            )

    rows = log.filter(F.col("value").isNotNull()).select("value", F.col("ts").cast("timestamp_ntz").alias("ts"))
    counted = rows.mapInArrow(count, "path string, type string, payloads long, first_ts timestamp_ntz, last_ts timestamp_ntz")
    return counted.groupBy("path", "type").agg(
        F.sum("payloads").alias("payloads"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )


def webhook_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields of the webhook log's payloads with types and dates, to notice producers that change the format."""
    return profile_payloads(read_log(spark, data_dir, HOOK_LOG))
