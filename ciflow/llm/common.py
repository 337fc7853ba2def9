"""What the corpus operators share: reading tables, written intermediates, word chunks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ciflow.session import fresh_dir, scratch

Kept = TypeVar("Kept")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The corpus table ``name`` in ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def settle(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder under the shared checkpoint folder and reads it back.

    This cuts the lineage, survives lost executors, and gives the planner the
    table's real size.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settle_alone(spark: SparkSession, name: str, work: Callable[[], DataFrame]) -> DataFrame:
    """Like :func:`settle` for what ``work`` returns; the tables written to get there are deleted."""
    path = fresh_dir(spark, name)
    with scratch(spark):
        found = work()
        schema = found.schema
        found.write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def key_fraction(key: Column, salt: int) -> Column:
    """A number in [0, 1) that depends on ``key`` and ``salt`` alone: the same in every run and task."""
    return F.pmod(F.xxhash64(F.lit(salt), key), F.lit(1 << 52)) / F.lit(float(1 << 52))


# White space as Unicode defines it; a tokenizer's split never joins a chunk's
# last visible character to the white space behind it.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


class BoundedCache(dict):
    """What a task has worked out per word, at first use if ``work_out`` says how; see :meth:`trim`."""

    def __init__(self, limit: int = 8_000_000, work_out: Callable[[str], bytes] | None = None):
        super().__init__()
        self.limit, self.work_out = limit, work_out
        self.held = 0

    def __missing__(self, word: str) -> bytes:
        if self.work_out is None:
            raise KeyError(word)
        found = self[word] = self.work_out(word)
        self.held += len(word) + 8
        return found

    def trim(self) -> None:
        """Starts afresh beyond ``limit`` characters of words; for use between two batches."""
        if self.held > self.limit:
            self.clear()
            self.held = 0

    def learn(self, words: Iterable[str], work_out: Callable[[list[str]], Iterable]) -> None:
        """Makes sure that every one of ``words`` is present, calling ``work_out`` for the new ones together, sorted."""
        self.trim()
        new = sorted(set(words).difference(self))
        if new:
            self.update(zip(new, work_out(new), strict=True))
            self.held += sum(map(len, new)) + 8 * len(new)


@lru_cache(maxsize=1)
def kept(make: Callable[..., Kept], *args: str) -> Kept:
    """What ``make`` returns for ``args``, kept in the worker process for its next tasks.

    Only the last such thing is kept, so the tables and caches of operators that
    run one after the other don't add up in a worker.
    """
    return make(*args)


def release_unused() -> None:
    """Gives freed memory back to the system, which a worker's allocators would hold until it ends."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def column_texts(column: pa.Array) -> Iterator[str]:
    """The strings of an Arrow column, null as the empty text."""
    return (x or "" for x in column.to_pylist())


def bounded_slices(batch: pa.RecordBatch, text: str, limit: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows with about ``limit`` bytes of text each, at least one row.

    What earlier batches took is given back to the system first.
    """
    release_unused()
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(at, to - at)
        at = to
