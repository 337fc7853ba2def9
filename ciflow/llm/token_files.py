"""Token ids as Arrow files of equal-length sequences, for training jobs that read at random.

All documents, in ascending key order, form one stream of token ids.  It is cut
into sequences of one length and written as Arrow IPC files: a column ``ids``
and a column ``mask`` (false where the last sequence of a file is padded), both
fixed-size lists.  Every record batch but the last holds the same number of
sequences, so sequence ``i`` is found by division and read in place from a
memory-mapped file.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ciflow.llm.common import CHUNK, BoundedCache, bounded_slices, column_texts, kept, read_table, settle
from ciflow.session import fresh_dir

SEQUENCES_PER_BATCH = 64
# Texts whose letters stay as they are when normalised, and have one lower-case letter each.
LATIN = re.compile("[\t-\r -~\u00c0-\u012f\u0131-\u024f]*")
BYTES_AS_LETTERS = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
NOT_BLANK_FOR_ALL = re.compile("[\x1c-\x1f]")  # Python splits words here, tokenizers don't


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store that holds ``path`` (a local path or any address that Arrow knows) and the path in it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


class SequenceWriter:
    """Writes a stream of token ids into one Arrow file of equal-length sequences."""

    def __init__(self, path: str, length: int, dtype: np.dtype):
        store, inside = file_system(path)
        self.length, self.dtype = length, dtype
        self.sink = store.open_output_stream(inside)
        lists = [pa.list_(pa.from_numpy_dtype(dtype), length), pa.list_(pa.bool_(), length)]
        self.schema = pa.schema([pa.field("ids", lists[0]), pa.field("mask", lists[1])])
        self.writer = pa.ipc.new_file(self.sink, self.schema)
        self.rest = np.zeros(0, dtype)

    def _write(self, ids: np.ndarray, filled: int) -> None:
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(values), self.length)
            for values in (ids, np.arange(len(ids)) < filled)
        ]
        self.writer.write_batch(pa.record_batch(columns, schema=self.schema))

    def add(self, ids: np.ndarray) -> None:
        ids = np.concatenate([self.rest, ids])
        whole = SEQUENCES_PER_BATCH * self.length
        for at in range(0, len(ids) - whole + 1, whole):
            self._write(ids[at : at + whole], whole)
        self.rest = ids[len(ids) - len(ids) % whole :]

    def close(self) -> None:
        if len(self.rest):
            padding = -len(self.rest) % self.length
            self._write(np.concatenate([self.rest, np.zeros(padding, self.dtype)]), len(self.rest))
        self.writer.close()
        self.sink.close()


class SequenceFile:
    """Random access to a file of sequences; a local file is memory-mapped and never copied whole."""

    def __init__(self, path: str):
        store, inside = file_system(path)
        local = isinstance(store, fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(inside) if local else store.open_input_file(inside))
        self.length = self.reader.schema.field("ids").type.list_size
        self.held: tuple[int, pa.RecordBatch] | None = None

    def _batch(self, number: int) -> pa.RecordBatch:
        if self.held is None or self.held[0] != number:
            self.held = (number, self.reader.get_batch(number))
        return self.held[1]

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and the mask of a sequence."""
        batch, row = self._batch(number // SEQUENCES_PER_BATCH), number % SEQUENCES_PER_BATCH
        return (
            batch["ids"][row].values.to_numpy(),
            batch["mask"][row].values.to_numpy(zero_copy_only=False),
        )

    def tokens(self, first: int, count: int) -> np.ndarray:
        """``count`` ids of the stream from position ``first`` on."""
        size, parts = SEQUENCES_PER_BATCH * self.length, []
        while count > 0:
            ids = self._batch(first // size)["ids"].flatten().to_numpy()
            parts.append(ids[first % size : first % size + count])
            first, count = first + len(parts[-1]), count - len(parts[-1])
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32)


class WordEncoder:
    """Encodes texts word by word for tokenizers that drop white space, each distinct word once."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype(np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self.known = BoundedCache(12_000_000, self._encode_word)
        with open(path, encoding="utf-8") as f:
            described = json.load(f)
        self.split, self.lowered = _word_split(described)
        self.special = [t["content"].lower() for t in described.get("added_tokens", [])]

    def _plain(self, text: str) -> str | None:
        """The text as normalised, if it is in Latin script and holds no special token in either case."""
        if self.lowered is None or not LATIN.fullmatch(text):
            return None
        small = text.lower()
        return None if any(map(small.__contains__, self.special)) else small if self.lowered else text

    def _encode_whole(self, text: str) -> bytes:
        return array(self.dtype.char, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _encode_word(self, word: str) -> bytes:
        """Plain words go to the merge rules at once, piece by piece; others through the whole tokenizer."""
        plain = self._plain(word)
        if plain is None:
            return self._encode_whole(word)
        if not (plain.isascii() and plain.isalpha()):  # else one piece, as most words are
            pieces = self.split.findall(plain)
            if pieces != [word]:
                return b"".join(map(self.known.__getitem__, pieces))
        elif plain != word:
            return self.known[plain]
        letters = plain if plain.isascii() else BYTES_AS_LETTERS(plain)[0][0]
        return array(self.dtype.char, [token.id for token in self.tokenizer.model.tokenize(letters)]).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as the tokenizer gives them for the whole text."""
        if not self.split:
            return list(map(self._encode_whole, texts))
        self.known.trim()
        found = []
        for text in texts:
            text = self._plain(text) or text  # normalised at once, it has fewer different words
            words = CHUNK.findall(text) if NOT_BLANK_FOR_ALL.search(text) else text.split()
            found.append(b"".join(map(self.known.__getitem__, words)))
        return found


# What a normaliser may do without changing such words, but for their case.
HARMLESS = {"NFC", "Replace", "Lowercase"}


def _word_split(tokenizer: dict) -> tuple[regex.Pattern | None, bool | None]:
    """How a tokenizer's description splits text: a pattern, if it drops white space, so that words can be encoded alone.

    Also whether it lowers letters first, or None if its other steps keep words
    from going to the merge rules directly.
    """
    steps = (tokenizer.get("pre_tokenizer") or {}).get("pretokenizers", [])
    if not (steps and steps[0].get("type") == "Split" and steps[0].get("behavior") == "Removed" and steps[0].get("invert")):
        return None, None
    normalizer = tokenizer.get("normalizer") or {}
    before = normalizer.get("normalizers", [normalizer] if normalizer else [])
    plain = all(n["type"] in HARMLESS and (n["type"] != "Replace" or n["pattern"] == {"Regex": r"\s+"}) for n in before)
    letters = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}
    pattern = steps[0]["pattern"]["Regex"]
    alone = not re.search(r"\(\?<?[=!]", pattern)  # a piece is cut the same without its neighbours
    direct = plain and alone and len(steps) == 2 and letters.items() <= steps[1].items()
    return regex.compile(pattern), any(n["type"] == "Lowercase" for n in before) if direct else None


def write_sequences(
    docs: DataFrame, tokenizer: str, folder: str, key: str = "doc_id", text: str = "text",
    length: int = 2048, end_id: int = 1,
) -> DataFrame:
    """Encodes ``docs`` into sequence files under ``folder`` and returns where each document lies.

    A null text counts as empty; ``end_id`` closes every document.  Rows with
    the same key follow each other by text, null keys come first.  The index has
    ``key``, ``file``, ``first`` (position in that file's stream), ``n_tokens``
    and ``start`` (tokens of all documents before it).  Files of failed or
    repeated task attempts are not in the index; readers go by the index.
    """
    ordered = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange("key")
    ordered = ordered.sortWithinPartitions("key", "text")
    key_type = docs.schema[key].dataType.simpleString()
    store, inside = file_system(folder)
    store.create_dir(inside, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, position = kept(WordEncoder, tokenizer), None, 0
        end = np.array([end_id], encoder.dtype).tobytes()
        name = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.arrow"
        for whole in batches:
            for batch in bounded_slices(whole, "text", 4_000_000):
                if not batch.num_rows:
                    continue
                out = out or SequenceWriter(name, length, encoder.dtype)
                ids = [x + end for x in encoder.encode(list(column_texts(batch["text"])))]
                out.add(np.frombuffer(b"".join(ids), encoder.dtype))
                sizes = np.array(list(map(len, ids)), np.int64) // encoder.dtype.itemsize
                first = position + np.cumsum(sizes) - sizes
                position += int(sizes.sum())
                yield pa.record_batch([batch["key"], [name] * len(ids), first, sizes], ["key", "file", "first", "n_tokens"])
        if out:
            out.close()

    index = ordered.mapInArrow(write, f"key {key_type}, file string, first long, n_tokens long")
    index = settle(index, "token-index")
    files = index.groupBy("file").agg(F.min("key").alias("lowest"), F.sum("n_tokens").alias("n"))
    before = Window.orderBy(F.asc_nulls_first("lowest"), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    placed = index.join(F.broadcast(files), "file")  # one row per file
    return placed.select(F.col("key").alias(key), "file", "first", "n_tokens", (F.col("before") + F.col("first")).alias("start"))


def read_documents(index: DataFrame, key: str = "doc_id") -> DataFrame:
    """Reads each document's ids back from the files: ``key``, ``start``, ``n_tokens``, ``ids_crc32``.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """
    key_type = index.schema[key].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, opened = None, None
        for batch in batches:
            sums, sizes = [], []
            for file, first, n in zip(*(batch[c].to_pylist() for c in ("file", "first", "n_tokens")), strict=True):
                if file != name:
                    name, opened = file, SequenceFile(file)
                ids = opened.tokens(first, n)
                sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
                sizes.append(len(ids))
            yield pa.record_batch([batch["key"], batch["start"], pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())],
                                  ["key", "start", "n_tokens", "ids_crc32"])

    rows = index.select(F.col(key).alias("key"), "file", "first", "n_tokens", "start")
    found = rows.mapInArrow(read, f"key {key_type}, start long, n_tokens long, ids_crc32 long")
    return found.withColumnRenamed("key", key)


def document_token_files(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None, folder: str | None = None
) -> DataFrame:
    """Writes every document into token files and returns, from those files, its place, length and checksum.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that
    TOKENIZER_DIR names, ``folder`` to a new one in the shared checkpoint folder.
    """
    docs = read_table(spark, data_dir, "documents")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_documents(write_sequences(docs, path, folder or fresh_dir(spark, "token-files")))
