"""Bounded-memory summaries: distinct counts, heavy hitters and quantiles.

Each is one mergeable aggregate: every task builds a small sketch of its rows,
and only sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, columns: dict[str, str], relative_sd: float = 0.01) -> DataFrame:
    """One row: per output name, the HyperLogLog++ estimate of distinct non-null values of its column."""
    return df.agg(*[F.approx_count_distinct(col, relative_sd).alias(name) for name, col in columns.items()])


def heavy_hitters(df: DataFrame, item: str, share: float = 0.01, tracked: int = 65536) -> DataFrame:
    """Items holding at least ``share`` of the rows, with estimated counts, from a frequent-items sketch.

    The sketch tracks ``tracked`` items, so its count error stays far below
    ``share / 5`` of the rows.  Items are reported when their estimate reaches
    ``0.75 * share``: every item at ``share`` qualifies, and none below half of it.
    """
    k = int(2 / share)
    top = F.call_function("approx_top_k", F.col(item), F.lit(k), F.lit(tracked))
    summary = df.agg(F.count(F.lit(1)).alias("_n"), top.alias("_top"))
    found = summary.select("_n", F.explode("_top").alias("_hit"))
    return found.filter(F.col("_hit.count") >= F.lit(0.75 * share) * F.col("_n")).select(
        F.col("_hit.item").alias(item), F.col("_hit.count").cast("long").alias("est_count")
    )


def value_quantiles(df: DataFrame, value: str, probabilities: list[float], accuracy: int = 10000) -> DataFrame:
    """One row per probability ``p``: a value whose rank is within ``1/accuracy`` of ``p``.

    At p = 1 the value is the exact maximum.
    """
    inner = [p for p in probabilities if p < 1.0]
    summary = df.agg(F.percentile_approx(value, inner, accuracy).alias("_q"), F.max(value).alias("_max"))
    rows = [F.struct(F.lit(float(p)).alias("p"), F.col("_q")[i].alias("v")) for i, p in enumerate(inner)]
    if any(p >= 1.0 for p in probabilities):
        rows.append(F.struct(F.lit(1.0).alias("p"), F.col("_max").alias("v")))
    return summary.select(F.explode(F.array(*rows)).alias("_r")).select("_r.p", "_r.v")
