"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ciflow.operators.spread import spread_join
from ciflow.session import delete_folders, fresh_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Labels every vertex that has an edge with the least vertex of its component.

    Returns ``(vertex, component)``.  In each round every vertex takes the least
    label among its neighbours, the root of each label takes the least label
    that any of its vertices sees, and then every label is replaced by its own
    label (pointer jumping).  Merging at the roots keeps the number of rounds
    near the logarithm of the longest chain, whatever the order of its names;
    the loop runs until a round changes nothing.  Labels only decrease and
    always name a vertex of the same component, so at that point every edge
    joins equal labels, which are the component's least vertex.

    Every round's labels are written as a table under the shared checkpoint
    folder and read back: that cuts the lineage, survives lost executors, and
    starts each round from the table's real size.  Tables of earlier rounds are
    deleted.  The join on the label, which
    a giant component shares, is dealt over many tasks.
    """
    spark = edges.sparkSession
    written: list[str] = []

    def settle(df: DataFrame, name: str) -> DataFrame:
        written.append(fresh_dir(spark, f"components-{name}"))
        df.write.parquet(written[-1])
        return spark.read.schema(df.schema).parquet(written[-1])

    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))
    )
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = settle(both, "edges")
    first = both.groupBy("a").agg(F.min("b").alias("m"))
    labels = settle(first.select(F.col("a").alias("v"), F.least("a", "m").alias("label")), "labels-0")
    round_no = 0
    while True:
        round_no += 1
        seen = (
            both.join(labels.select(F.col("v").alias("b"), F.col("label").alias("seen")), "b")
            .groupBy(F.col("a").alias("v"))
            .agg(F.min("seen").alias("seen"))
        )
        offers = labels.join(seen, "v").select("v", "label", F.least("label", "seen").alias("offer"))
        offers = settle(offers, f"offers-{round_no}")
        if offers.filter(F.col("offer") < F.col("label")).isEmpty():
            delete_folders(spark, [written[0], written[-1]])  # the labels are what is left
            return labels.select(F.col("v").alias("vertex"), F.col("label").alias("component"))
        at_root = offers.groupBy(F.col("label").alias("v")).agg(F.min("offer").alias("root_offer"))
        merged = offers.join(at_root, "v", "left").select("v", F.least("offer", "root_offer").alias("label"))
        merged = settle(merged, f"merged-{round_no}")
        moved = merged.filter(F.col("label") < F.col("v")).select(F.col("v").alias("label"), F.col("label").alias("next"))
        jumped = spread_join(merged, moved, "label", F.col("v"))
        labels = settle(jumped.select("v", F.coalesce("next", "label").alias("label")), f"labels-{round_no}")
        delete_folders(spark, written[1:-1])
        del written[1:-1]
