"""Joins whose left side may hold one key in a large share of its rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 16


def spread_join(
    left: DataFrame, right: DataFrame, key: str, spread_by: Column, how: str = "left", salts: int = SALTS
) -> DataFrame:
    """Joins ``right`` (one row per ``key``) to ``left``, with no key's rows in a single task.

    Rows of ``left`` that share a key are dealt over ``salts`` tasks by the hash
    of ``spread_by``; each row of ``right`` is repeated once per salt, so the
    right side should be small next to the left.  The result has the columns of
    ``left`` and the other columns of ``right``.  Null keys match nothing.
    """
    salt = "__salt"
    dealt = left.withColumn(salt, F.pmod(F.xxhash64(spread_by), F.lit(salts)).cast("int"))
    repeated = right.withColumn(salt, F.explode(F.array(*[F.lit(i) for i in range(salts)])))
    return dealt.join(repeated, [key, salt], how).drop(salt)
