"""A set of hashes as a bit table of bounded size, to drop most other rows before a join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_BITS, MOST_BITS = 1 << 20, 1 << 26  # 128 KB to 8 MB, whatever the number of hashes
SHIFTS = (0, 13, 26, 38)  # each part of a hash marks one bit


class HashFilter:
    """Says "no" only for hashes that are not in the set; a join has to settle the rest.

    About one in ten thousand other hashes passes.  Beyond some millions of
    hashes in the set more do, which costs time but changes no result.
    """

    def __init__(self, hashes: DataFrame, column: str):
        """``column`` holds 64-bit hashes."""
        self.bits = min(MOST_BITS, max(LEAST_BITS, 1 << (32 * hashes.count()).bit_length()))
        marks = hashes.select(F.explode(F.array(*[F.shiftrightunsigned(column, s) for s in SHIFTS])).alias("mark"))
        slot = F.col("mark").bitwiseAND(F.lit(self.bits - 1))
        words = marks.select(F.shiftright(slot, 5).alias("word"), F.pow(F.lit(2.0), slot % 32).cast("long").alias("bit"))
        found = words.groupBy("word").agg(F.bit_or("bit").alias("bit")).toArrow()
        self.table = np.zeros(self.bits // 32, np.uint32)
        self.table[found["word"].to_numpy()] = found["bit"].to_numpy()

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """The positions of the hashes that may be in the set."""
        hashes = hashes.view(np.uint64)
        at = np.arange(len(hashes))
        for shift in SHIFTS:
            slot = (hashes[at] >> np.uint64(shift)) & np.uint64(self.bits - 1)
            hit = (self.table[slot >> np.uint64(5)] >> (slot & np.uint64(31)).astype(np.uint32)) & np.uint32(1)
            at = at[hit == 1]
        return at
