"""Benchmark passages in training texts, found even where some words were replaced.

Spaced seeds look at chosen positions of a window of words and ignore the
others, so replaced words hide a passage from some seeds but not from all.
Where a seed of a document equals one of a benchmark item, the words around
both are laid side by side and counted.  Items shorter than a seed's window are
found word for word.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ciflow.llm.common import bounded_slices, column_texts, read_table, settle
from ciflow.llm.filters import HashFilter

WORD = re.compile(r"[^\W_]+")
# Thai to Tibetan, Burmese, Khmer, Japanese and Chinese put no spaces between words: each letter counts as one.
UNSPACED = ("\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
            "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff")
HAS_UNSPACED = re.compile(f"[{UNSPACED}]")
WORD_OR_LETTER = re.compile(rf"[^\W_{UNSPACED}]+|[^\W_]")
SPAN = 8  # words in a seed's window
# The positions that each seed ignores.  With up to a quarter of its words replaced, wherever they
# stand, every run of 8 to 16 words keeps a window whose replaced words one of these ignores.
IGNORED = [(0, 1, 7), (0, 2, 3), (0, 4, 5), (0, 6, 7), (1, 2, 3), (1, 4, 7), (1, 5, 6), (2, 4, 5), (2, 6, 7), (3, 4, 6), (3, 5, 7)]
AROUND = 16  # words compared on either side of a seed
WIDTH = 2 * AROUND + SPAN
_FACTORS = np.random.default_rng(4).integers(1, 1 << 63, SPAN, dtype=np.uint64) | np.uint64(1)


def split_words(text: str) -> list[str]:
    """The words of a text in lower case; where a script has no spaces, its letters."""
    pattern = WORD_OR_LETTER if not text.isascii() and HAS_UNSPACED.search(text) else WORD
    return pattern.findall(text.lower())


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` words (fewer than a window) that begin at each word."""
    last = max(len(words) - length + 1, 0)
    mixed = np.full(last, 100 + length, np.uint64)
    for i in range(length):
        part = words[i : i + last] * _FACTORS[i]
        mixed += part ^ (part >> np.uint64(32))
    return mixed * np.uint64(0x9E3779B97F4A7C15)


def seeds(words: np.ndarray) -> Iterator[np.ndarray]:
    """For each of ``IGNORED``, the hash of the window that begins at each word."""
    last = max(len(words) - SPAN + 1, 0)
    parts = [words[i : i + last] * factor for i, factor in enumerate(_FACTORS)]
    parts = [part ^ (part >> np.uint64(32)) for part in parts]
    whole = np.sum(parts, axis=0, dtype=np.uint64)
    for number, ignored in enumerate(IGNORED, 1):
        mixed = whole + np.uint64(number)
        for position in ignored:
            mixed -= parts[position]
        yield mixed * np.uint64(0x9E3779B97F4A7C15)


def seed_rows(
    rows: DataFrame, key: str, text: str, only: HashFilter | None = None, short_lengths: Iterable[int] = range(1, SPAN)
) -> DataFrame:
    """``id``, ``seeds``, ``around`` (hashes of the words about them) and ``n_words`` for each place of the text.

    A text shorter than a window has one seed, its whole.  With ``only``, seeds
    that are surely not in that set are left out, and places without any other;
    every run of one of the ``short_lengths`` then has a seed too, given once a
    text.
    """
    chosen = rows.sparkSession.sparkContext.broadcast(only)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in bounded_slices(whole, "text", 1_000_000):
                texts = [split_words(x) for x in column_texts(batch["text"])]
                lengths = np.array(list(map(len, texts)), np.int64)
                words = np.fromiter((xxh3_64_intdigest(w) for ws in texts for w in ws), np.uint64, lengths.sum())
                text_of = np.repeat(np.arange(len(texts)), lengths)
                begins = np.cumsum(lengths) - lengths
                ends = begins + lengths
                short = np.maximum(words.astype(np.uint32), 1)  # 0 stands for "no word here"
                places, found = [], []
                for hashes in seeds(words):
                    at = chosen.value.may_hold(hashes) if chosen.value else np.arange(len(hashes))
                    at = at[text_of[at] == text_of[at + SPAN - 1]]
                    places.append(at)
                    found.append(hashes[at])
                for length in short_lengths:
                    hashes = runs(words, length)
                    if chosen.value:
                        at = chosen.value.may_hold(hashes)
                        at = at[at + length <= ends[text_of[at]]]
                        at = at[np.unique(np.stack([text_of[at].view(np.uint64), hashes[at]]), axis=1, return_index=True)[1]]
                    else:
                        at = begins[lengths == length]
                    places.append(at)
                    found.append(hashes[at])
                order = np.argsort(np.concatenate(places), kind="stable")
                found = np.concatenate(found)[order].view(np.int64)
                places, firsts = np.unique(np.concatenate(places)[order], return_index=True)
                firsts = np.append(firsts, len(found))
                for begin in range(0, len(places), 20_000):
                    part = places[begin : begin + 20_000]
                    cuts = firsts[begin : begin + len(part) + 1]
                    own = text_of[part]
                    near = part[:, None] + np.arange(-AROUND, SPAN + AROUND)
                    inside = (near >= begins[own][:, None]) & (near < ends[own][:, None])
                    around = np.where(inside, short[np.clip(near, 0, len(short) - 1)], 0).astype(np.uint32)
                    lists = pa.ListArray.from_arrays(pa.array(cuts - cuts[0], pa.int32()), pa.array(found[cuts[0] : cuts[-1]]))
                    yield pa.record_batch(
                        [batch["id"].take(pa.array(own)), lists, pa.array([x.tobytes() for x in around], pa.binary()),
                         pa.array(lengths[own])],
                        ["id", "seeds", "around", "n_words"],
                    )

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(
        run, f"id {kind}, seeds array<long>, around binary, n_words long"
    )


def best_overlap(document: np.ndarray, item: np.ndarray, need: np.ndarray) -> np.ndarray:
    """The most equal words in any run of ``need`` words of the item, row by row."""
    equal = np.cumsum(np.pad((document == item) & (item > 0), ((0, 0), (1, 0))), axis=1)
    present = np.cumsum(np.pad(item > 0, ((0, 0), (1, 0))), axis=1)
    ends = np.arange(WIDTH + 1)
    begins = np.maximum(ends - need[:, None], 0)
    full = present - np.take_along_axis(present, begins, 1) == need[:, None]
    return np.where(full, equal - np.take_along_axis(equal, begins, 1), 0).max(1)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
    item_text: str = "text", passage: int = 16, least_equal: float = 0.75,
) -> DataFrame:
    """Pairs of ``key`` and ``item`` that share a passage, with its equal words as ``matched_words``.

    A passage is a run of ``passage`` words of the item (the whole item if that
    is shorter) of which at least the share ``least_equal`` stand at the same
    places in the document.  Items of fewer than eight words match word for word
    only.  Case and punctuation don't count; texts without words match nothing.
    """
    known = settle(seed_rows(benchmark, item, item_text), "benchmark-seeds").dropDuplicates(["id", "around", "n_words"])
    lengths = [r["n_words"] for r in known.filter(F.col("n_words") < SPAN).select("n_words").distinct().collect()]
    known = known.select("*", F.explode("seeds").alias("seed"))
    hits = seed_rows(docs, key, text, HashFilter(known.select("seed"), "seed"), lengths)
    hits = settle(hits.select("id", "seeds", "around"), "document-seeds")
    hits = hits.select(F.col("id").alias("doc"), F.col("seeds").alias("doc_seeds"), F.col("around").alias("doc_around"),
                       F.explode("seeds").alias("seed"))
    # Two places that have several seeds in common are compared once.
    once = F.array_min(F.array_intersect("doc_seeds", "seeds")) == F.col("seed")
    pairs = hits.join(known, "seed").filter(once).select("doc", "doc_around", "id", "around", "n_words")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            document, own = (
                np.frombuffer(b"".join(batch[c].to_pylist()), np.uint32).reshape(-1, WIDTH) for c in ("doc_around", "around")
            )
            need = np.minimum(batch["n_words"].to_numpy(), passage)
            equal = best_overlap(document, own, need)
            found = pa.array(equal >= np.ceil(least_equal * need))
            yield pa.record_batch([batch["doc"], batch["id"], pa.array(equal)], ["doc", "id", "n"]).filter(found)

    kinds = docs.schema[key].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()
    matches = pairs.mapInArrow(compare, f"doc {kinds[0]}, id {kinds[1]}, n long")
    return matches.groupBy(F.col("doc").alias(key), F.col("id").alias(item)).agg(F.max("n").alias("matched_words"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item it leaks."""
    return find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
