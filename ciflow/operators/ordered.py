"""Order-dependent computations within groups, safe for very large groups.

A window partitioned by the group key sorts each group in a single task, so a
group holding a third of a log would be processed by one task.  Here the rows
are range-partitioned on (group, order) instead: Spark samples the sort key and
cuts the data into ordered slices of similar size, so a large group spans many
slices and a small group usually sits in one.  Each slice is processed on its
own and a small table per (group, slice) stitches the slices of a group together.

For running maxima that table keeps only groups continuing from an earlier
slice: such a group must be the first group of the later slice, so there is at
most one row per slice, a size bounded by the slice count, and it is broadcast.

The slice number is the partition a row landed in, which only holds for that
one shuffle.  So the sliced rows are written once to the shared checkpoint
folder, and both the per-slice work and the stitching table read the same
copy; the written table also survives lost executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ciflow.session import delete_folders, fresh_dir

SLICE = "_slice"
INDEX = "_index"


def _as_cols(cols: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def ordered_slices(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str | Column],
    slices: int | None = None,
    distinct: bool = False,
    indexed: bool = False,
    cached: bool = False,
) -> DataFrame:
    """Range-partitions ``df`` on (group, order) and tags each row with its slice number.

    ``slices`` fixes the number of slices; by default the shuffle's partition
    count applies and adaptive execution sizes the slices.  With ``distinct``,
    rows equal on the group and order columns are kept once; the range
    partitioning already brings them together, so this costs no extra shuffle.
    With ``indexed``, each slice is sorted and ``_index`` rises with the sort
    key, one step per row.

    Slice numbers rise with the sort key: every row of slice ``k`` sorts before
    every row of slice ``k + 1``.  The result is written to (and read back
    from) a fresh folder under the shared checkpoint folder, so the numbers
    stay fixed however often it is read.

    A range exchange reads its input twice, first to sample it.  So the input is
    written too and deleted again, unless it is ``cached`` or a plain table already.
    """
    spark = df.sparkSession
    keys = [*_as_cols(group_cols), *_as_cols(order_cols)]
    source = None
    if not cached:
        source = fresh_dir(spark, "unsliced")
        df.write.parquet(source)
        df = spark.read.schema(df.schema).parquet(source)
    # Without a fixed count, adaptive execution merges neighbouring ranges into
    # slices of its advisory size; merged slices keep their order.
    ranged = df.repartitionByRange(slices, *keys) if slices else df.repartitionByRange(*keys)
    if distinct:
        ranged = ranged.dropDuplicates([*group_cols, *[c for c in order_cols if isinstance(c, str)]])
    tagged = ranged.withColumn(SLICE, F.spark_partition_id())
    if indexed:
        tagged = tagged.sortWithinPartitions(*keys).withColumn(INDEX, F.monotonically_increasing_id())
    path = fresh_dir(spark, "slices")
    tagged.write.parquet(path)
    if source:
        delete_folders(spark, [source])
    return spark.read.schema(tagged.schema).parquet(path)


def _join_carry(local: DataFrame, carry: DataFrame, group_cols: list[str]) -> DataFrame:
    keys = [*group_cols, SLICE]
    renamed = carry.select(*[F.col(k).alias(f"_c_{k}") for k in keys], "_carry")
    cond = reduce(lambda a, b: a & b, [local[k].eqNullSafe(renamed[f"_c_{k}"]) for k in keys])
    # at most one carry row per slice (see the module docstring)
    return local.join(F.broadcast(renamed), cond, "left").drop(*[f"_c_{k}" for k in keys])


def number_within_groups(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str | Column],
    out: str = "number",
    slices: int | None = None,
    offsets: DataFrame | None = None,
    cached: bool = False,
) -> DataFrame:
    """Adds ``out``: the 1-based position of each row within its group, by ``order_cols``.

    Rows that tie on every order column get consecutive numbers in any order.
    Each slice is sorted and its rows indexed in order; a row's number is its
    index minus the index where its group's run in the slice starts, plus the
    rows of the group in earlier slices.  The run table has one row per
    (group, slice), about one per group plus one per slice: with few groups the
    planner broadcasts it and the range exchange is the only shuffle of the rows.
    ``df`` may be ``cached`` (see :func:`ordered_slices`).

    ``offsets`` (the group columns and ``offset``, one row per group) shifts
    each group's numbers: they run on from its offset, from 1 for groups it
    lacks.  The offsets join the run table, not the rows, so a large group
    never meets a join keyed by the group alone.
    """
    sliced = ordered_slices(df, group_cols, order_cols, slices, indexed=True, cached=cached)
    runs = sliced.groupBy(*group_cols, SLICE).agg(F.min(INDEX).alias("_start"), F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*group_cols).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        *group_cols, SLICE, "_start", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_carry")
    )
    if offsets is not None:
        base = offsets.select(*[F.col(g).alias(f"_o_{g}") for g in group_cols], F.col("offset").alias("_base"))
        on = reduce(lambda a, b: a & b, [runs[g].eqNullSafe(base[f"_o_{g}"]) for g in group_cols])
        runs = runs.join(base, on, "left").select(
            *group_cols, SLICE, "_start", (F.col("_carry") + F.coalesce(F.col("_base"), F.lit(0))).alias("_carry")
        )
    keys = [*group_cols, SLICE]
    renamed = runs.select(*[F.col(k).alias(f"_r_{k}") for k in keys], "_start", "_carry")
    cond = reduce(lambda a, b: a & b, [sliced[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    joined = sliced.join(renamed, cond)
    number = F.col(INDEX) - F.col("_start") + 1 + F.col("_carry")
    return joined.withColumn(out, number).drop(*[f"_r_{k}" for k in keys], "_start", "_carry", INDEX, SLICE)


def running_max_before(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str | Column],
    value: str,
    out: str,
    slices: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Adds ``out``: the greatest ``value`` among rows of the same group that sort before the row.

    With ``distinct`` rows equal on the group and order columns are taken once.
    """
    return running_before(df, group_cols, order_cols, {out: ("max", value)}, slices, distinct)


# How the running values of earlier slices and of the own slice combine; each ignores nulls.
_RUNNING = {
    "max": (F.max, F.greatest),
    "min": (F.min, F.least),
    "sum": (F.sum, lambda a, b: F.coalesce(a + b, a, b)),
}


def running_before(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str | Column],
    values: dict[str, tuple[str, str]],
    slices: int | None = None,
    distinct: bool = False,
    keep_slices: bool = False,
) -> DataFrame:
    """Adds running values over the rows of the same group that sort before each row.

    ``values`` names them: ``{"seen": ("sum", "webhooks")}`` adds ``seen``, the sum of
    ``webhooks`` so far.  ``max``, ``min`` and ``sum`` are known; each is null where
    no earlier row has a value.  Rows that tie on every order column are taken in
    any order.  With ``distinct`` rows equal on the group and order columns are
    taken once.

    With ``keep_slices`` the result keeps the slice numbers of its rows.  Given such
    a result, running values over the same groups and order take its slices as they
    are, so the rows are written and range-partitioned only once.
    """
    sliced = df if SLICE in df.columns else ordered_slices(df, group_cols, order_cols, slices, distinct)
    earlier = Window.partitionBy(*group_cols, SLICE).orderBy(*_as_cols(order_cols)).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*group_cols).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.select("*", *[_RUNNING[how][0](c).over(earlier).alias(f"_l_{out}") for out, (how, c) in values.items()])
    totals = sliced.groupBy(*group_cols, SLICE).agg(*[_RUNNING[how][0](c).alias(f"_t_{out}") for out, (how, c) in values.items()])
    carried = F.struct(*[_RUNNING[how][0](f"_t_{out}").over(before).alias(out) for out, (how, _) in values.items()])
    continued = F.count(F.lit(1)).over(before) > 0
    carry = totals.select(*group_cols, SLICE, carried.alias("_carry"), continued.alias("_on")).filter("_on").drop("_on")
    joined = _join_carry(local, carry, group_cols)
    combined = [_RUNNING[how][1](F.col(f"_l_{out}"), F.col(f"_carry.{out}")).alias(out) for out, (how, _) in values.items()]
    return joined.select(*[c for c in sliced.columns if (keep_slices or c != SLICE) and c not in values], *combined)
