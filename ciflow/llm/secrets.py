"""Secrets in texts: fixed patterns, and strings that look random rather than named.

Two character Markov models, one of random strings and one of ordinary words and
identifiers, judge every long run of key characters by its log-likelihood ratio.
Everything here is built from Spark's own functions.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ciflow.llm.common import key_fraction, read_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ["assign", "access", "hex", "random"]
RUN = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
WIDTH = len(ALPHABET) + 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, b: a + b)


def match_spans(text: Column, pattern: str, kind: str) -> Column:
    """An array of (start, rank, kind, end, match) for each match; code points, ends exclusive.

    The text between matches gives their places.  Lengths are summed in blocks,
    so a text with very many matches takes little more than linear time.
    """
    def placed(parts: Column) -> Column:
        pieces, matches, lengths = parts["pieces"], parts["matches"], parts["lengths"]
        block = (F.sqrt(F.size(matches)) + 1).cast("int")
        sums = F.transform(F.sequence(F.lit(0), F.floor(F.size(matches) / block).cast("int")),
                           lambda k: total(F.slice(lengths, k * block + 1, block)))

        def with_heads(heads: Column) -> Column:
            def span(match: Column, i: Column) -> Column:
                k = F.floor(i / block).cast("int")
                start = heads[k] + total(F.slice(lengths, k * block + 1, i % block)) + F.length(F.get(pieces, i))
                return F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"),
                                (start + F.length(match)).alias("end"), match.alias("match"))

            return F.transform(matches, span)

        return let(let(sums, lambda s: F.transform(s, lambda _, k: total(F.slice(s, F.lit(1), k)))), with_heads)

    pieces, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    found = let(F.struct(pieces.alias("pieces"), matches.alias("matches")), lambda x: let(
        F.struct(x["pieces"].alias("pieces"), x["matches"].alias("matches"),
                 F.zip_with(F.slice(x["pieces"], F.lit(1), F.size(x["matches"])), x["matches"],
                            lambda p, m: F.length(p) + F.length(m)).alias("lengths")), placed))
    none = "array<struct<start:int,rank:int,kind:string,end:int,match:string>>"
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(none))


def pattern_spans(text: Column) -> Column:
    """The spans of all fixed patterns; an assigned value needs six characters."""
    assigned = F.filter(match_spans(text, ASSIGN, "assign"), lambda s: F.length(F.regexp_extract(s["match"], ASSIGN, 2)) >= 6)
    return F.concat(assigned, match_spans(text, ACCESS, "access"), match_spans(text, HEX, "hex"))


def codes(string: Column) -> Column:
    """Each character's place in the alphabet from 1 on, 0 for others."""
    return F.transform(F.split(string, ""), lambda character: F.position(character, F.lit(ALPHABET)))


def train(docs: DataFrame, text: str = "text", key: str = "doc_id", sample_documents: int = 4000) -> list[float]:
    """The log-likelihood ratio of every two characters in a row: random strings against ordinary words.

    Random strings are what the fixed patterns find (assigned values, access
    keys, hex runs) and a Base64 digest of each sampled key; ordinary ones are
    all other words of six characters or more.  About ``sample_documents`` texts
    are used, chosen by a hash of ``key``.
    """
    share = sample_documents / max(1, docs.select(key).count())
    sample = docs.filter(F.coalesce(key_fraction(F.col(key), 7), F.lit(0.0)) < share)
    sample = sample.select(F.col(text).alias("text"), F.base64(F.unhex(F.sha2(F.col(key).cast("string"), 256))).alias("digest"))
    secret = F.transform(pattern_spans(F.col("text")), lambda s: F.when(
        s["kind"] == "assign", F.regexp_extract(s["match"], ASSIGN, 2)).otherwise(s["match"]))
    others = F.regexp_replace(F.regexp_replace(F.regexp_replace("text", ASSIGN, " "), ACCESS, " "), HEX, " ")
    words = F.regexp_extract_all(others, F.lit(r"[A-Za-z0-9+/_=-]{6,}"), F.lit(0))
    labelled = sample.select(F.explode(F.array_append(secret, F.col("digest"))).alias("string"), F.lit(1).alias("random")).union(
        sample.select(F.explode(words).alias("string"), F.lit(0).alias("random"))
    )
    pairs = F.transform(F.sequence(F.lit(1), F.length("string") - 1), lambda i: F.substring("string", i, F.lit(2)))
    counted = labelled.filter(F.length("string") > 1).select("random", F.explode(pairs).alias("pair"))
    seen = {(r["random"], r["pair"]): r["count"] for r in counted.groupBy("random", "pair").count().collect()}
    firsts: Counter = Counter()
    for (random, pair), n in seen.items():
        firsts[random, pair[0]] += n

    def chance(random: int, pair: str) -> float:
        return (seen.get((random, pair), 0) + 0.5) / (firsts[random, pair[0]] + 0.5 * WIDTH)

    letters = "\0" + ALPHABET  # place 0 is for characters outside the alphabet
    return [math.log(chance(1, a + b) / chance(0, a + b)) for a in letters for b in letters]


def secret_spans(text: Column, ratios: list[float], least_ratio: float = 12.0) -> Column:
    """All spans of a text: those of the fixed patterns, and runs that look random and lie outside them."""
    table = F.split(F.lit(",".join(f"{x:.5f}" for x in ratios)), ",").cast("array<double>")

    def looks_random(span: Column) -> Column:
        ratio = let(codes(span["match"]), lambda c: F.aggregate(
            F.sequence(F.lit(1), F.size(c) - 1), F.lit(0.0), lambda sum_, i: sum_ + F.get(table, F.get(c, i - 1) * WIDTH + F.get(c, i))))
        return ratio >= least_ratio

    def with_base(base: Column) -> Column:
        apart = lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
        runs = F.filter(match_spans(text, RUN, "random"), lambda s: apart(s) & looks_random(s))
        return F.array_sort(F.concat(base, runs))

    return let(pattern_spans(text), with_base)


def find_secrets(docs: DataFrame, ratios: list[float], text: str = "text", least_ratio: float = 12.0) -> DataFrame:
    """Adds ``secret_spans``, ordered by start, to ``docs`` (a column so named is replaced).

    Each span has start, rank, kind, end and match.  A null text has none.
    """
    found = secret_spans(F.coalesce(F.col(text), F.lit("")), ratios, least_ratio)
    return docs.withColumn("secret_spans", found)


def span_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per fixed pattern, a checksum of those spans, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = find_secrets(docs.select("doc_id", "text"), train(docs)).select(
        "doc_id", F.explode(F.array("secret_spans")).alias("found")  # worked out once, used in every column below
    )
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    fixed = F.filter("found", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(span_text(fixed), 256).alias("base_sha256"), span_text(F.col("found")).alias("spans"),
    )
