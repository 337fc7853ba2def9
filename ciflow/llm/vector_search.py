"""Exact nearest vectors by inner product with the threshold algorithm.

The vectors are packed into blocks that keep, for every dimension, a list of
rows sorted by value.  A query walks its lists from the favourable end.  No row
that it has not met yet can score more than the values where it stands allow,
so it stops once that bound is below its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ciflow.llm.common import read_table, settle

SCALE = 1024
MOST_BROADCAST = 32 << 20  # bytes of queries


def pack(vectors: DataFrame, key: str, vector: str, rows: int, sort: bool) -> DataFrame:
    """Blocks of up to ``rows`` vectors of one length: ``n``, ``width``, ``ids``, ``numbers`` and sorted ``lists``.

    Components become ``floor(1024 * x)``.  Vectors that are null or empty, or
    hold a null or non-finite component, are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def block(width: int) -> pa.RecordBatch:
            ids, numbers = (np.concatenate(x) for x in zip(*held.pop(width), strict=True))
            lists = np.argsort(numbers, axis=0, kind="stable").T.astype(np.uint16).tobytes() if sort else b""
            return pa.record_batch(
                [pa.array([len(ids)]), pa.array([width]), pa.array([ids.tobytes()]), pa.array([numbers.tobytes()]), pa.array([lists])],
                ["n", "width", "ids", "numbers", "lists"],
            )

        for batch in batches:
            lists = batch["vector"]
            widths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            for width in np.unique(widths[widths > 0]).tolist():
                at = np.flatnonzero(widths == width)
                values = lists.take(pa.array(at)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
                values = values.reshape(-1, width)
                good = np.isfinite(values).all(1)  # a null component reads as NaN
                ids = batch["id"].to_numpy(zero_copy_only=False)[at][good].astype(np.int64)
                numbers = np.floor(values[good] * SCALE).astype(np.int64)
                while len(ids):
                    room = rows - sum(len(x) for x, _ in held.get(width, []))
                    held.setdefault(width, []).append((ids[:room], numbers[:room]))
                    if len(ids) >= room:
                        yield block(width)
                    ids, numbers = ids[room:], numbers[room:]
        for width in list(held):
            yield block(width)

    chosen = vectors.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    return chosen.mapInArrow(run, "n long, width long, ids binary, numbers binary, lists binary")


def block_top(
    ids: np.ndarray, numbers: np.ndarray, lists: np.ndarray, own: int, query: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ids and scores of a block's ``k`` best rows for a query, ties to the smaller id, ``own`` left out.

    ``lists`` has, per dimension, the rows in ascending order of value.
    """
    used = np.flatnonzero(query)
    weights = query[used]
    walks = np.where((weights > 0)[:, None], lists[used, ::-1], lists[used])  # the favourable end first
    met = ids == own
    best_ids, best = np.zeros(0, np.int64), np.zeros(0, query.dtype)
    depth, step = 0, 16
    while True:
        end = min(depth + step, len(ids))
        new = np.zeros(len(ids), bool)
        new[walks[:, depth:end] if len(used) else slice(None)] = True
        rows = np.flatnonzero(new & ~met)
        met[rows] = True
        best_ids = np.concatenate([best_ids, ids[rows]])
        best = np.concatenate([best, numbers[rows] @ query])
        order = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[order], best[order]
        if end == len(ids) or not len(used):
            return best_ids, best
        bound = (numbers[walks[:, end], used] * weights).sum()
        if len(best) == k and bound < best[-1]:
            return best_ids, best
        depth, step = end, step * 2


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest integer inner product with each query, exactly.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``; ties go to the
    smaller id, and a query never finds the row of its own id.  Only vectors of
    the query's length are compared.  Scores have to fit a 64-bit integer.
    Blocks of queries meet blocks of vectors; each such pair returns ``k`` rows
    a query.
    """
    index = settle(pack(vectors, key, vector, 16_384, sort=True), "vector-blocks")
    asked = settle(pack(queries, key, vector, 1024, sort=False).drop("lists"), "query-blocks")
    asked = asked.select(F.col("width").alias("q_width"), F.col("ids").alias("q_ids"), F.col("numbers").alias("q_numbers"))
    size = asked.agg(F.sum(F.length("q_ids") + F.length("q_numbers"))).first()[0] or 0
    # Every block of vectors meets every block of queries: many queries are dealt out, few are sent to all.
    asked = F.broadcast(asked) if size <= MOST_BROADCAST else asked.hint("shuffle_replicate_nl")
    pairs = index.join(asked, F.col("width") == F.col("q_width")).drop("q_width")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                n, width = row["n"], row["width"]
                ids, q_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["q_ids"], np.int64)
                numbers = np.frombuffer(row["numbers"], np.int64).reshape(n, width)
                asked = np.frombuffer(row["q_numbers"], np.int64).reshape(-1, width)
                lists = np.frombuffer(row["lists"], np.uint16).reshape(width, n)
                if float(np.abs(numbers).max()) * float(np.abs(asked).max()) * width < 2**53:
                    numbers, asked = numbers.astype(np.float64), asked.astype(np.float64)  # exact, and faster
                for own, query in zip(q_ids.tolist(), asked, strict=True):
                    found, scores = block_top(ids, numbers, lists, own, query, k)
                    yield pa.record_batch([pa.array(np.full(len(found), own)), pa.array(found), pa.array(scores.astype(np.int64))],
                                          ["query_id", "vec_id", "score"])

    best = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
