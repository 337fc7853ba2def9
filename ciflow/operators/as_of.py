"""Point-in-time joins: what a history of events amounts to at each row's own time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ciflow.operators.ordered import running_before


def as_of(
    rows: DataFrame, events: DataFrame, key: str, at: str, values: dict[str, tuple[str, str]], forward: bool = False
) -> DataFrame:
    """Adds to each row running values over the events of its ``key`` whose ``at`` is not after the row's.

    Both sides have the columns ``key`` and ``at``; ``values`` are those of
    :func:`ciflow.operators.ordered.running_before`, over columns of ``events``.
    With ``forward`` the events not before the row's time count instead.  A value
    is null without such events, and a null key has none.

    Rows and events are laid out on one time line per key, which is cut into
    ordered slices.  So a key that holds a large share of either side is worked
    on by many tasks, and no row is ever paired with the events before it.
    """
    measured = list(dict.fromkeys(column for _, column in values.values()))
    types = dict(zip(events.columns, (f.dataType for f in events.schema.fields), strict=True))
    told = events.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(0).alias("_kind"),
        F.lit(None).cast(rows.schema).alias("_row"), *[F.col(c).alias(f"_v_{c}") for c in measured],
    )
    asked = rows.select(
        F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(1).alias("_kind"),
        F.struct(*rows.columns).alias("_row"), *[F.lit(None).cast(types[c]).alias(f"_v_{c}") for c in measured],
    )
    time = F.col("_at").desc() if forward else F.col("_at").asc()
    running = running_before(
        told.unionByName(asked), ["_key"], [time, "_kind"], {f"_o_{out}": (how, f"_v_{c}") for out, (how, c) in values.items()}
    )
    return running.filter(F.col("_kind") == 1).select("_row.*", *[F.col(f"_o_{out}").alias(out) for out in values])
