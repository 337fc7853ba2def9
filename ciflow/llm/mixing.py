"""Mixing a corpus to target shares by source, language and topic at once.

Iterative proportional fitting rakes the sampling rates of all (source,
language, topic) cells until the sampled tokens meet every list of target
shares; documents are then drawn with their cell's rate.
"""

from __future__ import annotations

import base64
import os
import re
import warnings
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from ciflow.llm.common import bounded_slices, column_texts, key_fraction, read_table, settle

# What tells a text's subject: long words, and pairs of characters in scripts without spaces.
SUBJECT_WORD = re.compile(r"[^\W\d_\u3040-\u30ff\u3400-\u9fff]{6,}|[\u3040-\u30ff\u3400-\u9fff]{2}")
BUCKETS, TOPICS = 1024, 16  # at most so many topics
BLOCK, BLOCK_CLUSTERS = 2000, 32  # rows that a task clusters at once, and into how many
WORDS = "__subject_words"
SAME_SUBJECT = 0.5  # correlation of two topics' words
OTHER = "(other)"
# How the tokenizer splits a text, but for the white space between words, which it shares out differently.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"


def tokenizer_of(path: str) -> tiktoken.Encoding:
    """The tokenizer of a file of ranks; a task loads it anew, so that its memory is free afterwards."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=PIECE, mergeable_ranks=ranks, special_tokens={})


def word_counts(text: str) -> np.ndarray:
    """How often a text has the subject words of each bucket."""
    words = SUBJECT_WORD.findall(text)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    return np.bincount((hashes % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS).astype(np.float32)


def packed(vector: np.ndarray) -> bytes:
    """The places of a vector that aren't 0, each with its value."""
    at = vector.nonzero()[0]
    return np.stack([at, vector[at]], axis=1).astype(np.float32).tobytes()


def entries(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, place and value of everything in vectors that :func:`packed` wrote."""
    found = column.to_pylist()
    pairs = np.frombuffer(b"".join(found), np.float32).reshape(-1, 2)
    return np.repeat(np.arange(len(found)), [len(x) // 8 for x in found]), pairs[:, 0].astype(np.int64), pairs[:, 1]


def unpacked(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors that :func:`packed` wrote, a row each."""
    vectors = np.zeros((len(column), BUCKETS), np.float32)
    row, place, value = entries(column)
    vectors[row, place] = value
    return vectors


def in_order(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of a table and how many texts each stands for, in one order in every run."""
    vectors, sizes = unpacked(table["vector"]), table["n"].to_numpy().astype(np.float32)
    order = sorted(range(len(vectors)), key=lambda i: (vectors[i].tobytes(), sizes[i]))
    return vectors[order], sizes[order]


def cluster(sums: np.ndarray, sizes: np.ndarray, pull: np.ndarray, most: int, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Puts rows of like direction together, in at most ``most`` clusters; returns their sums and sizes.

    A row is the sum of the unit vectors of ``sizes`` texts, so it moves a centre as
    much as they would.  The first centres are rows as unlike each other as possible,
    those with more ``pull`` before others, so the result doesn't vary.
    """
    points = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    chosen, nearest = [0], points @ points[0]
    while len(chosen) < min(most, len(points)):
        chosen.append(int((pull * (1 - nearest)).argmax()))
        nearest = np.maximum(nearest, points @ points[chosen[-1]])
    centres = points[chosen]
    for _ in range(rounds):
        own = (points @ centres.T).argmax(1)
        member = (own == np.arange(len(centres))[:, None]).astype(np.float32)
        joint = member @ sums
        length = np.linalg.norm(joint, axis=1, keepdims=True)
        moved = np.where(length > 0, joint / np.maximum(length, 1e-9), centres)
        if np.allclose(moved, centres, atol=1e-5):
            break
        centres = moved
    used = member.any(1)
    return joint[used], (member @ sizes)[used]


def join_alike(sums: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The directions of clusters, where those of one subject that was cut apart are one again."""
    centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    while len(centres) > 1:
        apart = centres - sizes @ centres / sizes.sum()  # what all texts share says nothing
        apart /= np.linalg.norm(apart, axis=1, keepdims=True) + 1e-9
        alike = apart @ apart.T - 2 * np.eye(len(centres), dtype=np.float32)
        a, b = sorted(np.unravel_index(alike.argmax(), alike.shape))
        if alike[a, b] < SAME_SUBJECT:
            break
        joint = sizes[a] * centres[a] + sizes[b] * centres[b] + 1e-9
        centres[a], sizes[a] = joint / np.linalg.norm(joint), sizes[a] + sizes[b]
        centres, sizes = np.delete(centres, b, 0), np.delete(sizes, b)
    return centres


def count_words(docs: DataFrame, tokenizer: str | None = None, text: str = "text") -> DataFrame:
    """Adds the counts of each text's subject words, for the topics, and ``n_tokens`` if there is a ``tokenizer``.

    ``tokenizer`` is a file of byte-pair ranks.  Columns so named are replaced.
    """
    docs = docs.drop(WORDS, *["n_tokens"] * bool(tokenizer))
    schema = T.StructType([*docs.schema.fields]).add(WORDS, T.BinaryType())
    if tokenizer:
        schema = schema.add("n_tokens", T.LongType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer_of(tokenizer).encode_ordinary if tokenizer else None
        for whole in batches:
            for batch in bounded_slices(whole, text):
                texts = list(column_texts(batch[text]))
                columns = [*batch.columns, pa.array([packed(word_counts(x)) for x in texts], pa.binary())]
                if encode:
                    columns.append(pa.array([len(encode(x)) for x in texts], pa.int64()))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(run, schema)


def texts_with(counted: DataFrame) -> np.ndarray:
    """In how many texts each bucket's words occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            row, place, _ = entries(batch["vector"])
            np.add.at(found, place, batch["n"].to_numpy()[row])
        yield pa.record_batch([pa.array(np.arange(BUCKETS)), pa.array(found)], ["bucket", "n"])

    sums = counted.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(BUCKETS, np.int64)
    found[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return found


def fit_topics(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The topics of a corpus, learnt from all its texts; the result weighs each bucket for each topic.

    ``docs`` may come from :func:`count_words`; otherwise their words are counted now.

    Words count by how often a text has them and how few texts do (TF-IDF).  A text
    belongs to the topic with the greatest sum of weights.  Tasks cluster a block of
    texts each, then blocks of those clusters, until one block is left.
    """
    counted = docs if WORDS in docs.columns else count_words(docs.select(text), text=text)
    counted = counted.select(F.col(WORDS).alias("vector")).filter(F.length("vector") > 0)
    rows = settle(counted.groupBy("vector").agg(F.count(F.lit(1)).alias("n")), "subject-words")  # copies are one row
    total, left = rows.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    weights = np.zeros((BUCKETS, TOPICS), np.float32)
    if not total:
        return weights
    rarity = np.log((1 + total) / (1 + texts_with(rows))).astype(np.float32) + np.float32(0.01)

    def of_texts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts, sizes = in_order(table)
        points = np.log1p(counts) * rarity
        return points * (sizes / np.linalg.norm(points, axis=1))[:, None], sizes, np.ones_like(sizes)

    def of_clusters(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sums, sizes = in_order(table)
        return sums, sizes, sizes

    read = of_texts
    while left > BLOCK:

        def run(table: pa.Table) -> pa.Table:
            sums, sizes = cluster(*read(table), BLOCK_CLUSTERS, rounds=10)
            return pa.table({"vector": pa.array(map(packed, sums), pa.binary()), "n": pa.array(sizes.astype(np.int64))})

        block = F.pmod(F.xxhash64("vector"), F.lit(-(-left // BLOCK))).alias("block")
        rows = settle(rows.select("vector", "n", block).groupBy("block").applyInArrow(run, "vector binary, n long"), "clusters")
        left, read = rows.count(), of_clusters
    centres = join_alike(*cluster(*read(rows.toArrow()), TOPICS))
    weights[:, : len(centres)] = rarity[:, None] * centres.T
    return weights


def add_topics(docs: DataFrame, topics: np.ndarray, tokenizer: str, text: str = "text") -> DataFrame:
    """Adds ``topic`` and ``n_tokens`` to ``docs``; columns so named are replaced.

    ``topics`` are those of :func:`fit_topics`, ``tokenizer`` is a file of byte-pair
    ranks.  A text without subject words has topic 0, a null text also no tokens.
    ``docs`` that come from :func:`count_words` keep the tokens counted there.
    """

    @F.arrow_udf(T.IntegerType())
    def topic(words: pa.Array) -> pa.Array:
        parts = [words.slice(at, 1000) for at in range(0, len(words), 1000)]
        found = [(np.log1p(unpacked(part)) @ topics).argmax(1) for part in parts]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *found]), pa.int32())

    counted = docs if WORDS in docs.columns else count_words(docs, tokenizer, text)
    others = [c for c in counted.columns if c not in (WORDS, "topic", "n_tokens")]
    return counted.select(*others, topic(WORDS).alias("topic"), "n_tokens")


def rake(tokens: np.ndarray, values: list[np.ndarray], targets: list[np.ndarray], share: float, rounds: int = 10_000) -> np.ndarray:
    """Sampling rates (0 to 1) of cells with so many ``tokens``.

    ``values`` has a list per dimension with the number of each cell's value,
    ``targets`` one with the share of tokens that each value should get.  The
    rates aim at ``share`` of all tokens.  A cell that would have to be repeated
    stays at rate 1 and the others make up for it as far as they can; a warning
    tells if the targets are missed by more than a hundredth of all tokens.
    """
    wanted = share * tokens.sum()
    rates = np.where(tokens > 0, share, 0.0)
    for _ in range(rounds):
        before = rates
        for value, target in zip(values, targets, strict=True):
            now = np.bincount(value, tokens * rates, len(target)).astype(float)
            scale = np.divide(target * wanted, now, out=np.ones_like(now), where=now > 0)
            rates = np.minimum(rates * scale[value], 1.0)
        if np.abs(rates - before).max(initial=0) < 1e-7:
            break
    missed = [np.abs(np.bincount(v, tokens * rates, len(t)) - t * wanted).max(initial=0) for v, t in zip(values, targets, strict=True)]
    if max(missed, default=0) > 0.01 * wanted:
        warnings.warn(f"some target shares can't be met: {max(missed) / wanted:.0%} of the tokens are off", stacklevel=2)
    return rates


def category(column: str, rule: Mapping[str, float] | float) -> Column:
    """The column as text; nulls, and values that a list of shares does not name, are the rest."""
    value = F.col(column).cast("string")
    if isinstance(rule, Mapping):
        value = F.when(value.isin(list(rule)), value)
    return F.coalesce(value, F.lit(OTHER))


def mix(
    docs: DataFrame, targets: Mapping[str, Mapping[str, float] | float], share: float = 0.5,
    key: str = "doc_id", tokens: str = "n_tokens", seed: int = 6,
) -> DataFrame:
    """Adds ``sampling_rate`` and ``sampled`` to ``docs`` (columns so named are replaced).

    ``targets`` maps columns to the share of tokens that each value should get,
    or to an exponent that tempers today's shares (1 keeps them, 0 makes them
    equal).  Every value counts on its own, however many there are; the driver
    holds one row per combination of values that occurs.  Whether a document is
    drawn depends on its key alone; a null key counts as the middle of the range.
    """
    docs = docs.drop("sampling_rate", "sampled")
    names = [f"__cell{i}" for i in range(len(targets))]
    cell = [category(column, rule).alias(name) for name, (column, rule) in zip(names, targets.items(), strict=True)]
    cells = docs.select(*cell, F.col(tokens).alias("n")).groupBy(*names).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("double").alias("n"))
    cells = cells.toArrow().combine_chunks()
    sizes, values, wanted = cells["n"].to_numpy(), [], []
    for name, rule in zip(names, targets.values(), strict=True):
        coded = pa.concat_arrays(cells[name].chunks or [pa.array([], pa.string())]).dictionary_encode()
        values.append(coded.indices.to_numpy().astype(np.int64))
        now = np.bincount(values[-1], sizes, len(coded.dictionary)).astype(float)
        if isinstance(rule, Mapping):
            aim, total = np.array([rule.get(x, 0.0) for x in coded.dictionary.to_pylist()], float), sum(rule.values())
        else:
            aim = np.power(now / max(now.sum(), 1), rule, out=np.zeros_like(now), where=now > 0)
            total = aim.sum()
        wanted.append(aim / max(total, 1e-12))
    rates = pa.table([*(cells[name] for name in names), pa.array(rake(sizes, values, wanted, share))], [*names, "sampling_rate"])
    schema = T.StructType([*(T.StructField(name, T.StringType()) for name in names), T.StructField("sampling_rate", T.DoubleType())])
    known = settle(docs.sparkSession.createDataFrame(rates, schema), "sampling-rates")
    rated = docs.select("*", *cell).join(known, names, "left").drop(*names)  # one row per cell
    drawn = F.coalesce(key_fraction(F.col(key), seed), F.lit(0.5)) < F.col("sampling_rate")
    return rated.withColumn("sampled", drawn)


TARGETS = {"source": 0.5, "lang": 0.7, "topic": 0.5}


def with_sampling(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``docs`` with their topic, tokens, sampling rate and whether they are drawn, by :data:`TARGETS`.

    ``docs`` has ``doc_id``, ``source``, ``lang`` and ``text``.  The tokenizer defaults
    to ``byte_bpe_multi_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = settle(count_words(docs, tokenizer), "word-counts")
    return mix(add_topics(docs, fit_topics(docs), tokenizer), TARGETS)


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sampling rate of every document and whether it is drawn, with flatter sources, languages and topics."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "lang", "text")
    return with_sampling(docs).drop("text")
