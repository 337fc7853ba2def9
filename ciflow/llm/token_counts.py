"""Token counts at every prefix of a text, for truncation and budget questions without re-encoding.

A byte-pair encoding has one property that makes this cheap: the encoding of a
prefix ends in the one token that fits behind the encoding of what precedes it.
So the count at each prefix follows from the count one token earlier.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import accumulate, chain
from os.path import commonprefix

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ciflow.llm.common import CHUNK, BoundedCache, bounded_slices, column_texts, kept, read_table

# How byte-level tokenizers split a text before merging bytes.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPACES = regex.compile(r"\s*")
SPACE_LETTER = "\u0120"  # byte-level vocabularies write a blank so


class PrefixCounter:
    """Exact token counts of every prefix of a chunk of text, for one byte-level tokenizer file."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self.tokenize = tokenizer.model.tokenize
        self.vocab = tokenizer.get_vocab(with_added_tokens=False)
        self.longest = max(map(len, self.vocab))
        with open(path, encoding="utf-8") as f:
            added = json.load(f).get("added_tokens", [])
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in added) or r"(?!)")
        self.as_letters = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.pairs: dict[tuple[str, str], bool] = {}
        self.pieces: dict[str, bytes] = {}
        # The piece worked out last: its letters; the last token, the count and its change after each.
        self.letters, self.last, self.counts, self.changes = "", [""], [0], bytearray()

    def fits(self, pair: tuple[str, str]) -> bool:
        """Whether the second token can follow the first: merging both again gives the two."""
        if len(self.pairs) > 1_000_000:
            self.pairs.clear()
        merged = [t.value for t in self.tokenize("".join(pair))]
        known = self.pairs[pair] = merged == [token for token in pair if token]
        return known

    def piece(self, text: str) -> bytes:
        """The change of the count at each character of a piece that no split cuts.

        What it shares with the piece before is not worked out again, so sorted pieces are fastest.
        """
        if text in self.pieces:
            return self.pieces[text]
        visible = text.isascii() and text.isprintable()
        letters = text.replace(" ", SPACE_LETTER) if visible else self.as_letters(text)[0][0]
        vocab, longest, pairs, fits = self.vocab, self.longest, self.pairs, self.fits
        last, counts, changes = self.last, self.counts, self.changes
        shared = len(commonprefix((letters, self.letters)))
        self.letters = ""  # until this piece is done
        del last[shared + 1 :], counts[shared + 1 :], changes[shared:]
        begin = shared - len(last[shared])
        for end in range(shared + 1, len(letters) + 1):
            # Only one token fits; most often it is the last one with one more letter, else a short one.
            for start in chain((begin,), range(end - 1, max(0, end - longest) - 1, -1)):
                token = letters[start:end]
                if token in vocab:
                    key = (last[start], token)
                    if pairs[key] if key in pairs else fits(key):
                        last.append(token)
                        changes.append((counts[start] + 1 - counts[-1]) & 255)
                        counts.append(counts[start] + 1)
                        begin = start
                        break
            else:
                raise ValueError(f"the vocabulary cannot encode {text[:40]!r}")
        self.letters = letters
        if text.isascii():
            found = bytes(changes)
        else:
            found = _changes([counts[e] for e in accumulate(map(len, map(str.encode, text)))])
        if len(text) < 40:
            if len(self.pieces) > 400_000:
                self.pieces.clear()
            self.pieces[text] = found
        return found

    def plain(self, text: str) -> list[int]:
        """Counts after each character of a chunk without special tokens."""
        counts: list[int] = []
        for piece in PIECE.findall(text):
            own = _counts(self.piece(piece))
            if piece in ("'re", "'ve", "'ll"):  # cut short, it splits into its apostrophe and a letter
                own = [1, 2, own[2]]
            before = counts[-1] if counts else 0
            counts += [before + n for n in own] if before else own
        spaces = SPACES.match(text).end()
        if spaces > 1:  # white space at the end of a prefix is one piece, before a word it is two
            counts[:spaces] = _counts(self.piece(text[:spaces]))
        return counts

    def chunk(self, text: str) -> list[int]:
        """Counts after each character; a special token's text counts as one once complete."""
        counts: list[int] = []
        at = 0
        for found in self.special.finditer(text):
            before = counts[-1] if counts else 0
            begin, end = found.span()
            whole = (self.plain(text[at:begin])[-1] if begin > at else 0) + 1
            counts += [before + n for n in [*self.plain(text[at : end - 1]), whole]]
            at = end
        before = counts[-1] if counts else 0
        return counts + [before + n for n in self.plain(text[at:])] if at < len(text) else counts

    def steps(self, text: str) -> bytes:
        """The change of the count at each character, one signed byte each."""
        if text.isascii() and text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):
            return self.piece(text)  # as most chunks are
        if "'" in text or text[1:2].isspace() or self.special.search(text):
            return _changes(self.chunk(text))
        return b"".join(map(self.piece, PIECE.findall(text)))


def _changes(counts: list[int]) -> bytes:
    return bytes([(after - before) & 255 for before, after in zip([0, *counts], counts, strict=False)])


def _counts(changes: bytes) -> list[int]:
    return list(accumulate(memoryview(changes).cast("b")))


def counter_of(path: str) -> tuple[PrefixCounter, BoundedCache]:
    """The counter of a tokenizer file with a cache for the chunks it has counted."""
    return PrefixCounter(path), BoundedCache(16_000_000)


def count_prefixes(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Adds ``token_steps`` and ``n_tokens`` to ``docs`` (columns so named are replaced).

    ``token_steps`` holds, for every character, by how much the token count of
    the text up to it changes (a signed byte): the running sum is the exact
    count of every prefix.  ``n_tokens`` is the sum, the count of the whole text.
    A null text counts as empty.  Texts are worked out chunk by chunk, each
    distinct chunk once per task.
    """
    docs = docs.drop("token_steps", "n_tokens")
    schema = T.StructType([*docs.schema.fields]).add("token_steps", T.BinaryType()).add("n_tokens", T.LongType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = kept(counter_of, tokenizer)
        for whole in batches:
            for batch in bounded_slices(whole, text, 4_000_000):
                chunks = [CHUNK.findall(x) for x in column_texts(batch[text])]
                known.learn((c for cs in chunks for c in cs), lambda new: map(counter.steps, new))
                steps = [b"".join(map(known.__getitem__, cs)) for cs in chunks]
                totals = [int(np.frombuffer(x, np.int8).sum(dtype=np.int64)) for x in steps]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(steps, pa.binary()), pa.array(totals, pa.int64())], schema.fieldNames()
                )

    return docs.mapInArrow(run, schema)


@F.pandas_udf(T.LongType())
def _tokens_before(steps: pd.Series, length: pd.Series) -> pd.Series:
    return steps.combine(length, lambda s, n: int(np.frombuffer(s, np.int8, min(max(n, 0), len(s))).sum(dtype=np.int64)))


@F.pandas_udf(T.LongType())
def _longest_prefix(steps: pd.Series, budget: pd.Series) -> pd.Series:
    def longest(s: bytes, most: int) -> int:
        within = np.flatnonzero(np.cumsum(np.frombuffer(s, np.int8), dtype=np.int64) <= most)
        return int(within[-1]) + 1 if len(within) else 0

    return steps.combine(budget, longest)


def tokens_before(steps: Column, length: Column) -> Column:
    """The token count of the first ``length`` characters, from ``token_steps``."""
    return _tokens_before(steps, length.cast("long"))


def longest_prefix(steps: Column, budget: Column) -> Column:
    """The most characters whose encoding has at most ``budget`` tokens, from ``token_steps``."""
    return _longest_prefix(steps, budget.cast("long"))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 512
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    ``tokenizer`` is a byte-level tokenizer file; by default ``byte_bpe_50k.json``
    in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = count_prefixes(docs, path)
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
