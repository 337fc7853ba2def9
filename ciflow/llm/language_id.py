"""Language identification: which language is each part of a text written in?

A word's script narrows the candidate languages, character trigrams score the
word for each of them, and a Viterbi pass with a switching penalty labels runs
of words, so a quotation in another language becomes a span of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ciflow.llm.common import bounded_slices, column_texts, kept, key_fraction, read_table

UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")

# First code point of each script's range, with the script; "" covers the rest.
SCRIPTS = [
    (0x0000, ""), (0x0041, "latin"), (0x0250, ""), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
    (0x0590, "hebrew"), (0x0600, "arabic"), (0x0780, ""), (0x0900, "devanagari"), (0x0980, "indic"),
    (0x0E00, "thai"), (0x0E80, ""), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, ""),
    (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, ""), (0x3040, "kana"), (0x3100, ""),
    (0x3400, "han"), (0xA000, ""), (0xAC00, "hangul"), (0xD7B0, ""), (0x20000, "han"),
]
_STARTS = np.array([start for start, _ in SCRIPTS])


def script_of(word: str) -> str:
    """The script of a word's first letter, by code-point range."""
    return SCRIPTS[int(np.searchsorted(_STARTS, ord(word[0]), side="right")) - 1][1]


def trigrams(word: str) -> list[str]:
    """A word's letters, each with its neighbours; a blank stands for the word's edge."""
    padded = f" {word.lower()} "
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


def letter_table() -> np.ndarray:
    """Each code point's lower-case letter, 0 for what is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for i in range(0x110000):
        letter = chr(i)
        if letter.isalpha():
            small = letter.lower()
            table[i] = ord(small) if len(small) == 1 else i
    return table


def packed(before: np.ndarray, letter: np.ndarray, after: np.ndarray) -> np.ndarray:
    """A number for every three letters."""
    return (before << np.uint64(42)) | (letter << np.uint64(21)) | after


class LanguageModel:
    """Trigram log-probabilities and fitting scripts, per language in ``languages`` order.

    Trigrams are looked up by hash, in whatever script they are.  ``log_probs`` has
    a row for each known one, and a first row for all others.
    """

    SLOTS = 20  # as a power of two

    def __init__(self, counts: dict[str, np.ndarray], scripts: dict[str, np.ndarray], languages: list[str]):
        self.languages = languages
        self.fits = np.array([scripts.get(name, np.zeros(len(languages), bool)) for _, name in SCRIPTS])
        grams = sorted(gram for gram in counts if len(gram) == 3)
        codes = np.array([[0 if c == " " else ord(c) for c in gram] for gram in grams], np.uint64).reshape(-1, 3)
        sums = np.array([counts[gram] for gram in grams], float).reshape(len(grams), len(languages))
        sums = np.concatenate([np.zeros((1, len(languages))), sums])
        self.keys = np.concatenate([np.zeros(1, np.uint64), packed(*codes.T)])
        self.log_probs = np.log((sums + 0.1) / (sums.sum(0) + 0.1 * len(sums))).astype(np.float32)
        self.often = sums.sum(1)

    @classmethod
    def _slot(cls, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - cls.SLOTS)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row of the trigram in each slot; of those that share a slot, the most frequent one."""
        table = np.zeros(1 << self.SLOTS, np.int32)
        order = np.argsort(self.often, kind="stable")
        table[self._slot(self.keys[order])] = order
        return table

    def score(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and end code point of each word, and its score per language.

        A word's best language has score 0; a word in a script that no learnt
        language uses scores 0 for all of them.
        """
        codes = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
        letters = kept(letter_table)[codes].astype(np.uint64)
        inside = letters > 0
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, end = edges[::2], edges[1::2]
        if not len(first):
            return first, end, np.zeros((0, len(self.languages)), np.float32)
        at = np.flatnonzero(inside)
        keys = packed(letters[at - 1], letters[at], letters[at + 1])
        rows = self.rows[self._slot(keys)]
        rows = np.where(self.keys[rows] == keys, rows, 0)
        total = np.add.reduceat(self.log_probs[rows], np.concatenate([[0], np.cumsum(end - first)[:-1]]))
        fits = self.fits[np.searchsorted(_STARTS, codes[first + 1], side="right") - 1]
        total = np.where(fits, total, -1e6)
        total = np.maximum(total - total.max(1, keepdims=True), -100)
        return first, end, np.where(fits.any(1, keepdims=True), total, 0).astype(np.float32)


def train(
    docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
    sample_documents: int = 4000, max_grams: int = 15_000, least_script_share: float = 0.01,
) -> LanguageModel:
    """Learns from rows whose text and language are both given.

    About ``sample_documents`` labelled rows of each language are used, chosen by
    a hash of ``key``, and each language's ``max_grams`` most frequent trigrams are
    kept.  So a language is learnt alike whether it makes up most of the corpus or
    very little of it.  Both numbers bound the model, not the texts it can label.
    Without labelled rows the model knows no language and labels everything as
    undetermined.
    """
    labelled = docs.filter(F.col(text).isNotNull() & F.col(lang).isNotNull())
    sizes = labelled.groupBy(lang).agg(F.count(F.lit(1)).alias("n")).collect()  # one row per language
    shares = F.create_map(*[F.lit(x) for name, n in sizes for x in (name, sample_documents / n)]) if sizes else F.lit(None)
    share = F.element_at(shares, F.col(lang)) if sizes else F.lit(0.0)
    sample = labelled.filter(F.coalesce(key_fraction(F.col(key), 17), F.lit(0.0)) < share).select(
        F.col(lang).alias("lang"), F.col(text).alias("text")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for label, words in zip(batch["lang"].to_pylist(), map(WORD.findall, column_texts(batch["text"])), strict=True):
                for word, n in Counter(words).items():
                    found[label, "script", script_of(word)] += n * len(word)
                    for gram in trigrams(word):
                        found[label, "gram", gram] += n
            if found:
                labels, kinds, items = zip(*found, strict=True)
                yield pa.record_batch([labels, kinds, items, list(found.values())], ["lang", "kind", "item", "n"])

    counts = sample.mapInArrow(count, "lang string, kind string, item string, n long")
    sums = counts.groupBy("lang", "kind", "item").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "item"))
    rows = sums.withColumn("place", place).filter((F.col("kind") == "script") | (F.col("place") <= max_grams)).collect()
    languages = sorted({r["lang"] for r in rows})
    number = {name: i for i, name in enumerate(languages)}
    table: dict[str, dict[str, np.ndarray]] = {"gram": {}, "script": {}}
    for r in rows:
        table[r["kind"]].setdefault(r["item"], np.zeros(len(languages)))[number[r["lang"]]] = r["n"]
    letters = np.maximum(sum(table["script"].values(), np.zeros(len(languages))), 1)
    fitting = {script: n / letters >= least_script_share for script, n in table["script"].items()}
    return LanguageModel(table["gram"], fitting, languages)


def never_switches(scores: np.ndarray, lengths: np.ndarray, label: np.ndarray, switch_penalty: float) -> np.ndarray:
    """Which texts are best labelled with their one ``label`` throughout.

    That holds if no run of words gains more than the penalty in any other
    language: the largest sum over a run is the most that the running total
    rises above an earlier value.
    """
    text_of = np.repeat(np.arange(len(lengths)), lengths)
    gain = scores - scores[np.arange(len(scores)), label[text_of]][:, None]
    total = np.cumsum(gain, axis=0, dtype=np.float64)
    before = np.concatenate([np.zeros((1, scores.shape[1])), total[:-1]])
    fall = 1e4 + 200.0 * len(scores)  # takes each text below all before it, so the minimum starts afresh
    lowest = np.minimum.accumulate(before - fall * text_of[:, None], axis=0) + fall * text_of[:, None]
    switches = np.zeros(len(lengths), bool)
    switches[text_of[((total - lowest) > switch_penalty).any(1)]] = True
    return ~switches


def viterbi(scores: np.ndarray, lengths: np.ndarray, switch_penalty: float) -> np.ndarray:
    """The best label of every word, for texts whose words lie one after the other in ``scores``.

    All texts advance together, one word a step, the longest first.
    """
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    came_from = np.zeros(scores.shape, np.int8 if scores.shape[1] < 128 else np.int32)
    stay = np.arange(scores.shape[1], dtype=came_from.dtype)
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), side="left")  # texts with more than t words
    value = np.zeros((len(lengths), scores.shape[1]), np.float32)
    for t in range(longest):
        at = starts[: active[t]] + t
        now = value[: active[t]]
        best = now.argmax(1)
        switched = now[np.arange(len(now)), best][:, None] - switch_penalty
        came_from[at] = np.where(now >= switched, stay, best[:, None])
        now = np.maximum(now, switched) + scores[at]
        value[: active[t]] = now - now.max(1, keepdims=True)
    labels = np.zeros(len(scores), came_from.dtype)
    state = value.argmax(1)
    for t in range(longest - 1, -1, -1):
        at = starts[: active[t]] + t
        labels[at] = state[: active[t]]
        state[: active[t]] = came_from[at, state[: active[t]]]
    return labels


SPAN = T.StructType().add("start", T.IntegerType()).add("end", T.IntegerType()).add("lang", T.StringType())


def identify(
    docs: DataFrame, model: LanguageModel, text: str = "text", switch_penalty: float = 12.0
) -> DataFrame:
    """Adds ``lang_pred``, ``lang_score`` and ``lang_spans`` to ``docs`` (columns so named are replaced).

    ``lang_pred`` is the language of most letters, ``und`` for a null text or
    one without letters.  ``lang_score`` (0 to 1) is the share of letters in
    that language's spans, counting only words in a script that some learnt
    language uses.  ``lang_spans`` gives code-point ranges, ends exclusive.
    """
    languages = model.languages
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "lang_score", "lang_spans")
    fields = [*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())]
    schema = T.StructType(fields).add("lang_spans", T.ArrayType(SPAN))

    def label(texts: list[str]) -> tuple[list, list, list]:
        model = shared.value
        sizes = np.array(list(map(len, texts)), np.int64)
        begins = np.concatenate([[0], np.cumsum(sizes + 1)])
        first, end, scores = model.score("\n".join(texts))
        cuts = np.searchsorted(first, begins)
        lengths = np.diff(cuts)
        text_of = np.repeat(np.arange(len(texts)), lengths)
        letters = end - first
        sums = np.zeros((len(texts), len(languages)))
        np.add.at(sums, text_of, scores)
        labels = sums.argmax(1)[text_of]
        mixed = ~never_switches(scores, lengths, sums.argmax(1), switch_penalty)
        labels[mixed[text_of]] = viterbi(scores[mixed[text_of]], lengths[mixed], switch_penalty)
        by_language = np.zeros((len(texts), len(languages)))
        np.add.at(by_language, (text_of, labels), letters)
        best = by_language.argmax(1)
        known = scores.any(1) | (len(languages) == 1)
        sure = np.bincount(text_of, letters * (known & (labels == best[text_of])), len(texts))
        sure = sure / np.maximum(by_language.sum(1), 1)
        predicted = [languages[k] if n else UNDETERMINED for k, n in zip(best, lengths, strict=True)]
        turns = np.flatnonzero(np.diff(labels, prepend=-1) | np.diff(text_of, prepend=-1))
        ends = end[np.append(turns[1:], len(end)) - 1] if len(turns) else end
        spans: list[list] = [[] for _ in texts]
        for t, a, b, k in zip(text_of[turns].tolist(), first[turns].tolist(), ends.tolist(), labels[turns].tolist(), strict=True):
            spans[t].append({"start": a - int(begins[t]), "end": b - int(begins[t]), "lang": languages[k]})
        return predicted, sure.tolist(), spans

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in bounded_slices(whole, text, 1_000_000):
                texts = list(column_texts(batch[text]))
                if languages:
                    predicted, sure, spans = label(texts)
                else:
                    predicted, sure, spans = [UNDETERMINED] * len(texts), [0.0] * len(texts), [[]] * len(texts)
                kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(predicted, pa.string()), pa.array(sure, pa.float64()), pa.array(spans, kind)],
                    schema.fieldNames(),
                )

    return docs.mapInArrow(run, schema)


def held_out(key: Column) -> Column:
    """Marks the fifth of the documents that training never sees."""
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labels of four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs.filter(~held_out(F.col("doc_id"))))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
        F.size("lang_spans").alias("spans"),
    )
