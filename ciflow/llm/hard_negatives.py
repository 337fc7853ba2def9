"""Hard negatives by exact search: rows of another label that score almost as high as a positive.

The vectors are packed into blocks, each with an R-tree: sort-tile-recursive
order puts rows with similar labels and components into the same leaf, and every
node keeps the least and greatest value of each component.  These give an
interval for the inner product of an anchor with any row below the node.  A
search takes the nodes by their upper bound, best first, and drops a node when
its interval lies outside the wanted scores or strictly below the k-th best.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ciflow.llm.common import settle

SCALE = 256
LEAF, FANOUT = 128, 8
BLOCK_ROWS, ANCHOR_ROWS = 16_384, 1024
MOST_BROADCAST = 32 << 20  # bytes of anchors
LEAST, GREATEST = -(1 << 63), (1 << 63) - 1


def tile(points: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """The rows of ``points`` in sort-tile-recursive order; every ``leaf`` of them in turn make up a leaf.

    The first coordinate is cut into slabs of whole leaves, each slab along the
    next coordinate, and so on until a slab is one leaf.
    """
    done, todo = [], [(np.arange(len(points)), 0)]
    while todo:
        rows, axis = todo.pop()
        leaves = -(-len(rows) // leaf)
        if leaves <= 1 or axis == points.shape[1]:
            done.append(rows)
            continue
        slabs = max(2, round(leaves ** (1 / (points.shape[1] - axis))))
        size = leaf * -(-leaves // slabs)
        rows = rows[np.argsort(points[rows, axis], kind="stable")]
        todo += [(rows[i : i + size], axis + 1) for i in range(0, len(rows), size)][::-1]
    return np.concatenate(done) if done else np.zeros(0, np.int64)


class Tree:
    """An R-tree over rows in tiled order: node boxes level by level, the leaves first."""

    def __init__(self, numbers: np.ndarray, labels: np.ndarray):
        points = np.column_stack([labels, numbers])
        starts = np.arange(0, len(points), LEAF)
        low, high = np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts)
        lows, highs, self.children = [low], [high], [None] * len(starts)
        base = 0
        while len(low) > 1:
            starts = np.arange(0, len(low), FANOUT)
            self.children += [range(base + s, base + min(s + FANOUT, len(low))) for s in starts.tolist()]
            base += len(low)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            lows.append(low)
            highs.append(high)
        self.low, self.high = np.concatenate(lows), np.concatenate(highs)

    def intervals(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest inner product that each anchor can have with a row below each node."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        low, high = self.low[:, 1:].T, self.high[:, 1:].T
        return up @ low + down @ high, up @ high + down @ low


def best_in_windows(
    tree: Tree, ids: np.ndarray, labels: np.ndarray, numbers: np.ndarray, own: int, label: int, anchor: np.ndarray,
    bounds: tuple[np.ndarray, np.ndarray], windows: list[tuple[int, int]], k: int, same: bool,
) -> list[list[tuple[int, int]]]:
    """Per window of scores, the ``k`` best rows as (-score, id), of the anchor's label or of any other.

    ``bounds`` are the anchor's rows of :meth:`Tree.intervals`.
    """
    found: list[list[tuple[int, int]]] = [[] for _ in windows]
    # the least score that can still change a window's result; a tie can, by a smaller id
    needed = [low for low, _ in windows]
    lower, upper = bounds[0].tolist(), bounds[1].tolist()
    top = len(upper) - 1
    queue = [(-upper[top], top)]
    while queue:
        bound, node = heappop(queue)
        open_windows = [w for w, (_, high) in enumerate(windows) if needed[w] <= high and -bound >= needed[w] and lower[node] <= high]
        if not open_windows:
            continue
        least, most = tree.low[node, 0], tree.high[node, 0]
        if (not least <= label <= most) if same else least == most == label:
            continue
        if tree.children[node] is not None:
            for child in tree.children[node]:
                heappush(queue, (-upper[child], child))
            continue
        rows = slice(node * LEAF, (node + 1) * LEAF)
        scores = numbers[rows] @ anchor
        fit = ((labels[rows] == label) == same) & (ids[rows] != own)
        for w in open_windows:
            at = np.flatnonzero(fit & (scores >= needed[w]) & (scores <= windows[w][1]))
            if len(at):
                leaf_ids, leaf_scores = ids[rows][at], scores[at]
                first = np.lexsort((leaf_ids, -leaf_scores))[:k]
                new = zip((-leaf_scores[first]).astype(np.int64).tolist(), leaf_ids[first].tolist(), strict=True)
                found[w] = sorted([*found[w], *new])[:k]
                if len(found[w]) == k:
                    needed[w] = -found[w][-1][0]
    return found


def _usable(table: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` of the rows that take part."""
    rows = table.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"))
    return rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull())


def _pack(rows: DataFrame, size: int, tiled: bool) -> DataFrame:
    """Blocks of up to ``size`` rows whose vectors have one length, as arrays in binary columns.

    Components become ``floor(256 * x)``; vectors with a null or non-finite one are left out.
    Rows may carry ``windows``, the scores wanted of each.
    """
    names = ["n", "width", "ids", "labels", "numbers", "lows", "highs"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple]] = {}

        def block(width: int) -> pa.RecordBatch:
            parts = held.pop(width)
            ids, labels, numbers = (np.concatenate(x) for x in list(zip(*parts, strict=True))[:3])
            windows = [w for part in parts for w in part[3]]
            most = max(map(len, windows), default=0)
            padded = [w + [{"low": 1, "high": 0}] * (most - len(w)) for w in windows]
            if tiled:
                spread = np.argsort(-numbers.var(0), kind="stable")  # the most telling components first
                order = tile(np.column_stack([labels, numbers[:, spread]]))
                ids, labels, numbers = ids[order], labels[order], numbers[order]
            edges = (np.array([[x[side] for x in w] for w in padded], np.int64).tobytes() for side in ("low", "high"))
            values = [len(ids), width, ids.tobytes(), labels.tobytes(), numbers.tobytes(), *edges]
            return pa.record_batch([pa.array([v]) for v in values], names)

        for batch in batches:
            widths = pc.list_value_length(batch["vector"]).to_numpy(zero_copy_only=False)
            windows = batch["windows"].to_pylist() if "windows" in batch.schema.names else None
            for width in np.unique(widths).tolist():
                at = np.flatnonzero(widths == width)
                values = batch["vector"].take(pa.array(at)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
                values = values.reshape(len(at), width)
                good = np.isfinite(values).all(1)  # a null component reads as NaN
                at = at[good]
                part = [batch[c].to_numpy(zero_copy_only=False)[at].astype(np.int64) for c in ("id", "label")]
                part += [np.floor(values[good] * SCALE).astype(np.int64), [windows[i] for i in at.tolist()] if windows else []]
                while len(part[0]):
                    room = size - sum(len(p[0]) for p in held.get(width, []))
                    held.setdefault(width, []).append(tuple(p[:room] for p in part))
                    if len(part[0]) >= room:
                        yield block(width)
                    part = [p[room:] for p in part]
        for width in list(held):
            yield block(width)

    return rows.mapInArrow(run, "n long, width long, ids binary, labels binary, numbers binary, lows binary, highs binary")


def _search(index: DataFrame, anchors: DataFrame, k: int, same: bool) -> DataFrame:
    """For every anchor and each of its windows, the ``k`` best rows: ``anchor_id, slot, id, score, rank``."""
    asked = settle(_pack(anchors, ANCHOR_ROWS, tiled=False), "anchor-blocks")
    asked = asked.select(*[F.col(c).alias(f"a_{c}") for c in asked.columns])
    size = asked.agg(F.sum(F.length("a_ids") + F.length("a_numbers") + 2 * F.length("a_lows"))).first()[0] or 0
    # Every block of rows meets every block of anchors: few anchors are sent to all, many are dealt out.
    asked = F.broadcast(asked) if size <= MOST_BROADCAST else asked.hint("shuffle_replicate_nl")
    pairs = index.join(asked, F.col("width") == F.col("a_width"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                get = {c: np.frombuffer(v, np.int64) for c, v in row.items() if isinstance(v, bytes)}
                numbers, asked = (get[c].reshape(n, row["width"]) for c, n in (("numbers", row["n"]), ("a_numbers", row["a_n"])))
                if float(np.abs(numbers).max(initial=0)) * float(np.abs(asked).max(initial=0)) * row["width"] < 2**53:
                    numbers, asked = numbers.astype(np.float64), asked.astype(np.float64)  # exact, and faster
                tree = Tree(numbers, get["labels"])
                lower, upper = tree.intervals(asked)
                lows, highs = (get[c].reshape(row["a_n"], -1).tolist() for c in ("a_lows", "a_highs"))
                out = []
                for i, (own, label) in enumerate(zip(get["a_ids"].tolist(), get["a_labels"].tolist(), strict=True)):
                    windows = list(zip(lows[i], highs[i], strict=True))
                    found = best_in_windows(
                        tree, get["ids"], get["labels"], numbers, own, label, asked[i], (lower[i], upper[i]), windows, k, same
                    )
                    out += [(own, slot, other, -score) for slot, best in enumerate(found) for score, other in best]
                columns = zip(*out, strict=True) if out else [[]] * 4
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "slot", "id", "score"])

    best = pairs.mapInArrow(run, "anchor_id long, slot long, id long, score long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")  # k rows a block at most
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(
    table: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
    key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """For every anchor and each of its best positives, the best rows of other labels in a window of scores.

    Scores are inner products of ``floor(256 * x)``; ties go to the smaller key.
    An anchor's positives are the ``positives`` best rows of its label.  A
    negative's score lies between ``low`` and ``high`` percent of the positive's.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows with a null key, label or vector, or a null or non-finite component,
    take no part; other columns are ignored.  Only vectors of one length are
    compared, and a row never meets rows with its own key.  An anchor without
    positives, or a positive without negatives, has no rows.  Scores have to fit
    a 64-bit integer.
    """
    index = settle(_pack(_usable(table, key, vector, label), BLOCK_ROWS, tiled=True).drop("lows", "highs"), "tree-blocks")
    asking = _usable(anchors, key, vector, label)

    def window(least, most):
        return F.struct(F.lit(least).cast("long").alias("low"), F.lit(most).cast("long").alias("high"))

    anywhere = asking.withColumn("windows", F.array(window(LEAST, GREATEST)))
    near = settle(_search(index, anywhere, positives, same=True), "positives")
    # score * low / 100, rounded up, and score * high / 100, rounded down
    wanted = window(-F.expr(f"(-score * {low} - pmod(-score * {low}, 100)) div 100"), F.expr(f"(score * {high} - pmod(score * {high}, 100)) div 100"))
    per_anchor = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", wanted.alias("window")))).alias("_near"))
    narrowed = asking.join(per_anchor, F.col("id") == F.col("anchor_id")).select("id", "label", "vector", F.col("_near.window").alias("windows"))
    far = _search(index, narrowed, negatives, same=False)
    chosen = near.select(
        "anchor_id", (F.col("rank") - 1).cast("long").alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return far.join(chosen, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
