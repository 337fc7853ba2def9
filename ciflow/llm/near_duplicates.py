"""Near-duplicate documents: banded MinHash candidates, sequential Bayesian pruning, exact confirmation.

Documents are linked when their sets of word shingles have a Jaccard similarity
of at least ``threshold``; a group is everything reachable over links.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from operator import add, and_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from ciflow.llm.common import bounded_slices, read_table, settle
from ciflow.llm.filters import HashFilter
from ciflow.operators.components import connected_components
from ciflow.operators.spread import spread_join

BANDS, ROWS = 40, 6  # a pair at similarity 0.8 shares no band with a chance of 5 in a million
HASHES = BANDS * ROWS
SKETCH = ["s0", "s1", "s2", "s3"]
BATCH = 40  # hashes compared at a time before a pair may be given up
_MIX = np.random.default_rng(20).integers(1, 1 << 32, (2, HASHES), dtype=np.uint32) | np.array([[1], [0]], np.uint32)


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    Words are runs without ASCII white space, A-Z as a-z.  A text of fewer than
    ``size`` words is one shingle; one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    last = len(words) - size + 1
    mixed = np.full(last, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i : i + last]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(found: np.ndarray) -> np.ndarray:
    """The least value of each of the hash functions over a set of shingles."""
    values = (found ^ (found >> np.uint64(32))).astype(np.uint32)
    best = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), 2048):
        part = values[at : at + 2048]
        np.minimum(best, (part * _MIX[0][:, None] + _MIX[1][:, None]).min(1), out=best)
    return best


def least_matches(threshold: float, miss: float) -> list[int]:
    """Per batch of hashes compared so far, the matches that keep a pair in the race.

    With ``m`` matches among ``n`` hashes and no prior knowledge, the chance
    that the similarity reaches the threshold is that of at most ``m`` successes
    in ``n + 1`` trials at the threshold.  Below ``miss`` the pair is given up.
    """
    bounds = []
    for n in range(BATCH, HASHES + 1, BATCH):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        bounds.append(m)
    return bounds


def most_unlike(threshold: float, miss: float) -> int:
    """The most bits in which two documents at the threshold differ, but for a chance of ``miss``.

    A bit differs in half the cases in which the least values do.
    """
    p = (1 - threshold) / 2
    total, bits = 0.0, -1
    while total < 1 - miss and bits < HASHES:
        bits += 1
        total += math.comb(HASHES, bits) * p**bits * (1 - p) ** (HASHES - bits)
    return bits


def sketch(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """``id``, ``n_shingles``, ``set_key`` (equal for equal sets), ``signature`` and ``bits`` of every document.

    The signature keeps 16 bits of each least value, ``bits`` one bit of each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in bounded_slices(whole, "text"):
                sets = [shingles(x, size) for x in batch["text"].cast(pa.binary()).to_pylist()]
                least = np.array([signature(x) for x in sets]).reshape(-1, HASHES)
                bits = np.zeros((len(sets), 256), np.uint8)
                bits[:, :HASHES] = least >> np.uint32(3) & np.uint32(1)
                longs = np.packbits(bits, axis=1).view(np.int64)
                yield pa.record_batch(
                    [batch["id"], pa.array(list(map(len, sets)), pa.int64()),
                     pa.array([xxh3_128_digest(x.tobytes()) for x in sets], pa.binary()),
                     pa.array([x.tobytes() for x in least.astype(np.uint16)], pa.binary()),
                     *(pa.array(longs[:, i]) for i in range(4))],
                    ["id", "n_shingles", "set_key", "signature", "s0", "s1", "s2", "s3"],
                )

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(
        run, f"id {kind}, n_shingles long, set_key binary, signature binary, s0 long, s1 long, s2 long, s3 long"
    )


def shingle_sets(docs: DataFrame, wanted: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """``id`` and the full set of shingle hashes of the documents whose id is in ``wanted`` (and of few others)."""
    chosen = docs.sparkSession.sparkContext.broadcast(HashFilter(wanted.select(F.xxhash64("id").alias("h")), "h"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            whole = whole.take(pa.array(chosen.value.may_hold(whole["h"].to_numpy())))
            for batch in bounded_slices(whole, "text", 2_000_000):
                sets = [shingles(x, size).view(np.int64) for x in batch["text"].cast(pa.binary()).to_pylist()]
                yield pa.record_batch([batch["id"], pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.xxhash64(key).alias("h"))
    return rows.mapInArrow(run, f"id {docs.schema[key].dataType.simpleString()}, shingles array<long>")


def still_likely(threshold: float, miss: float) -> Column:
    """A function of two signatures: false once a batch of hashes makes the threshold too unlikely."""
    bounds = least_matches(threshold, miss)

    @F.pandas_udf(T.BooleanType())
    def likely(a: pd.Series, b: pd.Series) -> pd.Series:
        left = np.frombuffer(b"".join(a), np.uint16).reshape(-1, HASHES)
        right = np.frombuffer(b"".join(b), np.uint16).reshape(-1, HASHES)
        rows, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
        for number, least in enumerate(bounds):
            part = slice(number * BATCH, (number + 1) * BATCH)
            matches[rows] += (left[rows, part] == right[rows, part]).sum(1)
            rows = rows[matches[rows] >= least]
        kept = np.zeros(len(left), bool)
        kept[rows] = True
        return pd.Series(kept)

    return likely


def still_apart(
    apart: DataFrame, sets: DataFrame, labels: DataFrame, may_link: Callable[..., Column], most_bits: int
) -> DataFrame:
    """Pairs (a, b) of nodes with one hub, in different groups, that may still reach the threshold.

    What two sets share lies in the hub's set or outside it.  Inside, it is at
    most what either shares with the hub; so a pair either reaches the threshold
    with that alone, or shares shingles that the hub lacks.  The second kind is
    found by joining on those shingles, rarest first and only as many as a node
    can do without (a prefix filter).  One node of each pair lies outside the
    hub's group, so members of that group are never paired with each other.
    """
    mine, hubs = sets.withColumnRenamed("shingles", "own"), sets.select(F.col("id").alias("hub"), "shingles")
    apart = apart.join(mine, "id").join(hubs, "hub").join(
        labels.select(F.col("id").alias("hub"), F.col("component").alias("hub_component")), "hub", "left"
    )
    apart = apart.select(
        *(c for c in apart.columns if c not in ("own", "shingles", "hub_component")),
        (F.col("component") != F.coalesce("hub_component", "hub")).alias("outside"),
        F.size(F.array_intersect("own", "shingles")).alias("inside"),
        F.array_except("own", "shingles").alias("extra"),
    )
    apart = settle(apart, "extras")
    extra = apart.select("hub", "id", F.explode("extra").alias("shingle"))
    held = extra.groupBy("hub", "shingle").agg(F.count(F.lit(1)).alias("holders")).filter("holders > 1")
    ranked = extra.join(held, ["hub", "shingle"]).groupBy("hub", "id").agg(
        F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("ranked")
    )
    length = F.size("ranked") - F.greatest(F.col("needed") - F.col("inside"), F.lit(1)) + 1
    nodes = apart.drop("extra")
    keyed = nodes.join(ranked, ["hub", "id"]).withColumn("length", length.cast("int")).filter("length > 0")
    keyed = keyed.select(*nodes.columns, F.explode(F.slice("ranked", F.lit(1), F.col("length"))).alias("key"))
    keyed = settle(keyed.withColumn("key", F.col("key.shingle")), "keyed")

    def pairs(rows: DataFrame, on: list[str], also: Column) -> DataFrame:
        a, b = rows.filter("outside").alias("a"), rows.alias("b")
        unlike = reduce(add, [F.bit_count(F.col(f"a.{bits}").bitwiseXOR(F.col(f"b.{bits}"))) for bits in SKETCH])
        fitting = (
            reduce(and_, [F.col(f"a.{c}") == F.col(f"b.{c}") for c in on]) & (F.col("a.component") != F.col("b.component"))
            & (~F.col("b.outside") | (F.col("a.id") < F.col("b.id")))
            & may_link("a.n", "b.n", "a.common", "b.common") & (unlike <= most_bits) & also
        )
        return a.join(b, fitting).select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b"))

    by_hub = may_link("a.n", "b.n", "a.inside", "b.inside")
    return pairs(keyed, ["hub", "key"], F.lit(True)).union(
        pairs(nodes.filter("inside >= needed"), ["hub"], by_hub)
    ).distinct()


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 4, threshold: float = 0.8, miss: float = 1e-6
) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` (the least key of its group) and ``links`` per document.

    ``links`` counts the confirmed links between a document's text and other
    texts.  Documents without words are groups of their own.  Rows with a null
    key are left out; equal keys count as one document per row.

    Documents with equal sets are one node.  A node's shingles that no other
    candidate holds bound what it can share with any of them.  Each bucket of
    documents that share a band first compares its members with one of them, the
    one with the least share of such shingles: edits are mostly unique, so this
    is the text closest to the common original, and a bucket of ``n`` gives
    ``n`` pairs.  Those links join nearly all copies; only pairs of a bucket that
    are still in different groups, and that ``still_apart`` leaves possible, are
    compared after that.  No pair that could join
    two groups is left out.
    """
    docs = docs.filter(F.col(key).isNotNull())
    sketches = settle(sketch(docs, key, text, size), "sketches")
    filled = sketches.filter(F.col("n_shingles") > 0)
    nodes = filled.groupBy("set_key").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature"),
        *(F.first(bits).alias(bits) for bits in SKETCH), F.count(F.lit(1)).alias("copies"),
    )
    nodes = settle(nodes, "nodes")
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda i: F.xxhash64(i, F.substring(F.col("signature"), i * (2 * ROWS) + 1, F.lit(2 * ROWS))),
    )
    members = nodes.select("id", F.explode(bands).alias("band"))
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("band")
    members = settle(members.join(settle(shared, "bands"), "band"), "members")

    sets = shingle_sets(docs, members.select("id").distinct(), key, text, size)
    sets = settle(sets.dropDuplicates(["id"]), "sets")
    held = sets.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle")
    alone = held.agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("holders")).filter("holders = 1")
    alone = settle(alone.groupBy("id").agg(F.count(F.lit(1)).alias("alone")), "alone")
    # "common": the shingles that a node shares with any other, the most it can share with one.
    profiles = nodes.join(sets.select("id"), "id").join(alone, "id", "left").select(
        "id", "n", (F.col("n") - F.coalesce("alone", F.lit(0))).alias("common"), "signature", *SKETCH
    )
    profiles = settle(profiles, "profiles")
    central = F.struct((-F.col("common") / F.col("n")).alias("rank"), F.xxhash64("band", "id").alias("h"), "id")
    hubs = members.join(profiles.select("id", "n", "common"), "id").groupBy("band").agg(F.min(central).alias("hub"))
    members = settle(members.join(settle(hubs.select("band", F.col("hub.id").alias("hub")), "hubs"), "band"), "dealt")

    likely = still_likely(threshold, miss)
    percent = round(threshold * 100)

    def may_link(na: str, nb: str, ca: str, cb: str) -> Column:
        """Whether sizes ``n`` and shared shingles ``c`` allow two sets to reach the threshold."""
        return (100 * F.least(na, nb) >= percent * F.greatest(na, nb)) & (
            (100 + percent) * F.least(ca, cb) >= percent * (F.col(na) + F.col(nb))
        )

    def confirm(pairs: DataFrame, name: str) -> DataFrame:
        """Those of ``pairs`` (a, b) whose full sets reach the threshold."""
        for end in "ab":
            pairs = pairs.join(profiles.select(
                F.col("id").alias(end), F.col("n").alias(f"n{end}"), F.col("common").alias(f"c{end}"),
                F.col("signature").alias(f"s{end}"),
            ), end)
        fitting = pairs.filter(may_link("na", "nb", "ca", "cb"))
        alive = settle(fitting.filter(likely("sa", "sb")).select("a", "b", "na", "nb"), f"{name}-likely")
        compared = alive.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("la")), "a").join(
            sets.select(F.col("id").alias("b"), F.col("shingles").alias("lb")), "b"
        )
        both = F.size(F.array_intersect("la", "lb"))
        linked = compared.filter(100 * both >= percent * (F.col("na") + F.col("nb") - both))
        return settle(linked.select("a", "b"), f"{name}-links")

    ordered = F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")
    links = confirm(members.filter("id != hub").select(*ordered).distinct(), "hubs")
    groups = settle(connected_components(links, "a", "b"), "groups")

    # What the hubs left apart: members of one bucket in different groups.
    labels = groups.withColumnRenamed("vertex", "id")
    placed = members.join(profiles.drop("signature"), "id").join(labels, "id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "id"))
    open_bands = placed.groupBy("band").agg(
        F.min("component").alias("lo"), F.max("component").alias("hi"), F.min("n").alias("least")
    ).filter("lo < hi")
    apart = placed.join(settle(open_bands.select("band", "least"), "open-bands"), "band").filter("id != hub")
    apart = apart.groupBy("id", "hub", "n", "common", "component", *SKETCH).agg(F.min("least").alias("least"))
    # "needed": the least that a node must share with any partner.
    needed = F.ceil(percent * (F.col("n") + F.greatest("least", percent * F.col("n") / 100)) / (100 + percent))
    apart = apart.withColumn("needed", needed).filter("common >= needed").drop("least")
    candidates = still_apart(settle(apart, "apart"), sets, labels, may_link, most_unlike(threshold, miss))
    links = links.union(confirm(candidates, "rest"))
    groups = settle(connected_components(links, "a", "b"), "groups").withColumnRenamed("vertex", "id")

    ends = links.select(F.col("a").alias("id")).union(links.select("b"))
    found = nodes.select("set_key", "id", "copies").join(groups, "id", "left").join(
        ends.groupBy("id").agg(F.count(F.lit(1)).alias("links")), "id", "left"
    )
    # Most nodes are single documents without links: only the others are looked up.
    found = found.filter("copies > 1 OR component IS NOT NULL").select(
        "set_key", F.coalesce("component", "id").alias("component"), F.coalesce("links", F.lit(0)).alias("links")
    )
    rows = spread_join(sketches.select("id", "n_shingles", "set_key"), settle(found, "found"), "set_key", F.col("id"))
    return rows.select(
        F.col("id").alias(key), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component", "id")).otherwise(F.col("id")).alias("component_id"),
        F.when(F.col("n_shingles") > 0, F.coalesce("links", F.lit(0))).otherwise(0).cast("long").alias("links"),
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document and whether it is the one to keep."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"), "links"
    )
