"""What conversations share from their start, as a prefix trie over all of them.

Every distinct sequence of first turns is a node.  Its conversations lie side by
side when all are sorted by their turns, so the sorted conversations are cut into
shards of similar size, and each shard encodes its part of the trie as balanced
parentheses.  The closing parenthesis of a node delimits its subtree, and
differences of running totals between the two give what the subtree holds.
Nodes that reach over the edge of a shard (the shared spines) come out of several
shards in part; their parts are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ciflow.llm.common import settle
from ciflow.operators.ordered import SLICE, ordered_slices
from ciflow.operators.spread import spread_join

STEP = 16  # bytes that stand for one turn
BLOCK = 256  # parentheses a block


class Parentheses:
    """Balanced parentheses with the least excess of every block, in a tree of minima.

    The excess at a place is the number of parentheses open there.  A node
    closes at the first later place with a smaller excess than at its opening.
    """

    def __init__(self, steps: np.ndarray):
        self.excess = np.cumsum(steps, dtype=np.int64)
        blocks = -(-len(steps) // BLOCK)
        self.blocks = np.full((blocks, BLOCK), np.iinfo(np.int64).max)
        self.blocks.reshape(-1)[: len(steps)] = self.excess
        self.leaves = 1 << max(blocks - 1, 0).bit_length()
        self.least = np.full(2 * self.leaves, np.iinfo(np.int64).max)
        self.least[self.leaves : self.leaves + blocks] = self.blocks.min(1)
        for i in range(self.leaves - 1, 0, -1):
            self.least[i] = min(self.least[2 * i], self.least[2 * i + 1])

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """The place where each of ``opens`` closes."""
        parts = [self._find_close(opens[i : i + 4096]) for i in range(0, len(opens), 4096)]
        return np.concatenate(parts) if parts else opens

    def _find_close(self, opens: np.ndarray) -> np.ndarray:
        level, block = self.excess[opens], opens // BLOCK
        later = np.arange(BLOCK) > (opens % BLOCK)[:, None]
        below = (self.blocks[block] < level[:, None]) & later
        found = block * BLOCK + below.argmax(1)
        far = np.flatnonzero(~below.any(1))
        if len(far):
            level, at = level[far], block[far] + 1 + self.leaves
            while len(missed := np.flatnonzero(self.least[at] >= level)):  # to the right and up, until a minimum is low enough
                at[missed] = np.where(at[missed] % 2, at[missed] + 1, at[missed] // 2)
            while len(inner := np.flatnonzero(at < self.leaves)):  # down again, to its first such block
                left = 2 * at[inner]
                at[inner] = left + (self.least[left] >= level[inner])
            block = at - self.leaves
            found[far] = block * BLOCK + (self.blocks[block] < level[:, None]).argmax(1)
        return found


def _shared(one: bytes, other: bytes) -> int:
    """How many first turns two paths have in common."""
    length = min(len(one), len(other)) // STEP * STEP
    if one[:length] == other[:length]:
        return length // STEP
    differ = np.frombuffer(one, np.uint8, length) != np.frombuffer(other, np.uint8, length)
    return int(differ.argmax()) // STEP


# A member row links a conversation to the node where it ends.  Other rows are nodes, whole ones or parts of one.
MEMBER, WHOLE, PART = 0, 1, 2
_ROWS = pa.schema(
    [("kind", pa.int32()), ("node_id", pa.binary()), ("parent_id", pa.binary())]
    + [(c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
)


def shard_nodes(
    paths: list[bytes], conv_ids: list[int], sizes: list[list[int]], before: bytes | None, after: bytes | None
) -> Iterator[pa.RecordBatch]:
    """The nodes and members of one shard of sorted conversations.

    ``before`` and ``after`` are the paths of the conversations next to the
    shard: what they share with it was opened earlier or stays open.
    """
    opened_before = 0 if before is None else _shared(before, paths[0]) + 1
    stays_open = 0 if after is None else _shared(paths[-1], after) + 1
    steps: list[int] = []
    ends, end_ids = [], []  # per conversation: its place among the parentheses, and its node
    places, depths, weights, parents, firsts, ids = [], [], [], [], [], []
    stack: list[int] = []
    previous = b""
    for i, path in enumerate(paths):
        keep = _shared(previous, path) + 1 if i else 0
        steps += [-1] * (len(stack) - keep)
        del stack[keep:]
        for depth in range(keep, len(path) // STEP + 1):
            parents.append(stack[-1] if stack else -1)
            above = ids[stack[-1]] if stack else b""
            ids.append(hashlib.md5(above + path[STEP * depth - STEP : STEP * depth] if depth else b"").digest())
            weights.append(sizes[i][depth - 1] if depth else 0)
            places.append(len(steps))
            depths.append(depth)
            firsts.append(i)
            stack.append(len(ids) - 1)
            steps.append(1)
        ends.append(len(steps) - 1)
        end_ids.append(ids[stack[-1]])
        previous = path
    last_open = stack[:stays_open]
    steps += [-1] * len(stack)

    bits, place, depth, weight, parent = (np.array(x, np.int64) for x in (steps, places, depths, weights, parents))
    close = Parentheses(bits).find_close(place)
    fresh = np.ones(len(place), bool)
    fresh[:opened_before] = False
    whole = fresh.copy()
    whole[last_open] = False
    first = np.array(firsts, np.int64)
    last = np.searchsorted(np.array(ends), close)  # conversations that end before the node closes
    members = last - first
    # a leaf opens and closes at once; a node that stays open may still get children
    pairs = (bits == 1) & (np.append(bits[1:], 1) == -1)
    if len(last_open) == len(stack):
        pairs[place[stack[-1]]] = False

    def within(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[close] - total[place]

    saved = np.zeros(len(bits), np.int64)
    saved[place] = (members - fresh) * weight  # each node's own text counts once, where it opens
    held = np.array([*conv_ids, np.iinfo(np.int64).max])
    smallest = np.minimum.reduceat(held, np.stack([first, last], 1).reshape(-1))[::2]
    children = np.bincount(parent[fresh & (parent >= 0)], minlength=len(place))
    has_whole_parent = (parent >= 0) & whole[parent]
    none = parent < 0
    columns = [
        pa.array(np.where(whole, WHOLE, PART).astype(np.int32)), pa.array(ids, pa.binary()),
        pa.array([None if none[i] or has_whole_parent[i] else ids[p] for i, p in enumerate(parents)], pa.binary()),
        pa.array(smallest), pa.array(depth), pa.array(smallest[parent], mask=~has_whole_parent), pa.array(members),
        pa.array(children), pa.array(within(pairs)), pa.array(within(saved)),
    ]
    yield pa.RecordBatch.from_arrays(columns, schema=_ROWS)
    n = len(conv_ids)
    columns = [pa.array(np.full(n, MEMBER, np.int32)), pa.array(end_ids, pa.binary()), pa.nulls(n, pa.binary()), pa.array(conv_ids, pa.int64())]
    yield pa.RecordBatch.from_arrays(columns + [pa.nulls(n, pa.int64())] * 6, schema=_ROWS)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row a conversation: ``conv_id``, its turns as a ``path`` of 16 bytes each, and their texts' ``sizes`` in bytes.

    A turn is stood for by a hash of its role and text.  A task holds one
    conversation's hashes at a time, never its texts.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    step = F.substring(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), 1, 2 * STEP)
    hashed = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct(F.col("turn"), step.alias("step"), F.octet_length(text).alias("size")).alias("_turn")
    )
    listed = hashed.groupBy("conv_id").agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))
    paths = listed.select(
        "conv_id", F.unhex(F.array_join(F.col("_turns.step"), "")).alias("path"), F.col("_turns.size").cast("array<long>").alias("sizes")
    )
    if conversations is None:
        return paths
    asked = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).filter(F.col("conv_id").isNotNull()).distinct()
    turnless = asked.join(paths.select("conv_id"), "conv_id", "left_anti")
    return paths.unionByName(turnless.select("conv_id", F.lit(b"").alias("path"), F.array().cast("array<long>").alias("sizes")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The prefix trie of all conversations: its nodes, and the node where each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a conversation's
    turns are taken in the order of ``turn``, null first.  Null roles and texts
    are empty, repeated rows are turns of their own, rows without ``conv_id`` are
    left out, and other columns are ignored.  ``conversations`` may name more
    conversations by ``conv_id``, which have no turns.  Without any conversation
    there are no nodes.

    Nodes: ``node_id``; ``conv_id``, the smallest member; ``depth``;
    ``parent_conv_id``, the parent's smallest member; ``n_convs``, conversations
    that start with the node's turns; ``n_children``; ``n_leaves``, nodes without
    children in its subtree, itself included; and ``saved_tokens``, the bytes of
    text that storing each node of the subtree once saves.
    Members: ``conv_id`` and ``node_id``.
    """
    sliced = ordered_slices(conversation_paths(turns, conversations), [], ["path", "conv_id"])
    # one row a slice: the paths next to it
    edges = sliced.groupBy(SLICE).agg(F.min("path").alias("first"), F.max("path").alias("last"))
    by_slice = Window.orderBy(SLICE)
    edges = edges.select(SLICE, F.lag("last").over(by_slice).alias("before"), F.lead("first").over(by_slice).alias("after"))
    nobody = F.lit(None).cast("long").alias("conv_id"), F.lit(None).cast("array<long>").alias("sizes")
    rows = sliced.select(SLICE, F.lit(0).alias("side"), "path", "conv_id", "sizes")
    for side, path in ((-1, "before"), (1, "after")):
        rows = rows.unionByName(edges.filter(F.col(path).isNotNull()).select(SLICE, F.lit(side).alias("side"), F.col(path).alias("path"), *nobody))
    dealt = rows.repartition(SLICE).sortWithinPartitions(SLICE, "side", "path", "conv_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, near, paths, ids, sizes = None, {}, [], [], []
        for batch in batches:
            for piece, side, path, conv_id, size in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if piece != current and paths:
                    yield from shard_nodes(paths, ids, sizes, near.get(-1), near.get(1))
                    near, paths, ids, sizes = {}, [], [], []
                current = piece
                if side:
                    near[side] = path
                else:
                    paths.append(path)
                    ids.append(conv_id)
                    sizes.append(size)
        if paths:
            yield from shard_nodes(paths, ids, sizes, near.get(-1), near.get(1))

    found = settle(dealt.mapInArrow(run, from_arrow_schema(_ROWS)), "trie-shards")
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    # at most two paths a shard reach over its edges
    spine = settle(
        found.filter(F.col("kind") == PART).groupBy("node_id").agg(
            F.min("parent_id").alias("parent_id"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
            *[F.sum(c).alias(c) for c in sums],
        ),
        "trie-spines",
    )
    parents = spine.select(F.col("node_id").alias("parent_id"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["node_id", "conv_id", "depth", "parent_conv_id", *sums]
    whole = found.filter(F.col("kind") == WHOLE)
    # children of a shared node, such as the root, may be many
    adopted = spread_join(whole.filter(F.col("parent_id").isNotNull()).drop("parent_conv_id"), parents, "parent_id", F.col("node_id"))
    nodes = (
        whole.filter(F.col("parent_id").isNull()).select(*columns)
        .unionByName(adopted.select(*columns))
        .unionByName(spine.join(parents, "parent_id", "left").select(*columns))
    )
    return nodes, found.filter(F.col("kind") == MEMBER).select("conv_id", "node_id")


NO_MEMBERS = hashlib.sha256().hexdigest()


def member_digests(members: DataFrame) -> DataFrame:
    """Per node with conversations that end there: the SHA-256 of their ids, ascending and joined by commas.

    The ids pass as a sorted stream, so a node may have any number of them.
    """
    ordered = members.repartition("node_id").sortWithinPartitions("node_id", "conv_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for node_id, conv_id in zip(batch["node_id"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
                if node_id == current:
                    digest.update(b",%d" % conv_id)
                else:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = node_id, hashlib.sha256(b"%d" % conv_id)
            if done:
                yield pa.record_batch([pa.array(c) for c in zip(*done, strict=True)], ["node_id", "ends_sha256"])
        if digest:
            yield pa.record_batch([pa.array([current]), pa.array([digest.hexdigest()])], ["node_id", "ends_sha256"])

    return ordered.select("node_id", "conv_id").mapInArrow(run, "node_id binary, ends_sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`prefix_trie`, each with a digest of the conversations that end there."""
    nodes, members = prefix_trie(turns, conversations)
    joined = nodes.join(member_digests(members), "node_id", "left")
    return joined.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_MEMBERS))).drop("node_id")
