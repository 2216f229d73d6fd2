"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(
    edges: DataFrame, checkpoint: Callable[[DataFrame], DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """``(by..., node, component)`` for every node of ``edges`` (``by..., a, b``).

    The component is its smallest node. Each round takes the smallest label
    among a node and its neighbours and then jumps to that label's own label,
    so long chains settle in few rounds; it ends only when no label moves.
    ``checkpoint`` cuts the lineage of the edges and of every round.
    """
    by = list(by)
    ends = edges.select(*by, "a", "b").filter("a is not null and b is not null")
    both = checkpoint(ends.unionByName(ends.select(*by, F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = checkpoint(
        both.groupBy(*by, F.col("a").alias("node")).agg(F.min("b").alias("_least"))
        .select(*by, "node", F.least("node", "_least").alias("component"))
    )
    while True:
        reached = (
            both.join(labels.withColumnRenamed("node", "b"), [*by, "b"])
            .groupBy(*by, F.col("a").alias("node"))
            .agg(F.min("component").alias("_reached"))
        )
        stepped = labels.join(reached, [*by, "node"]).select(
            *by, "node", F.col("component").alias("_old"), F.least("component", "_reached").alias("component")
        )
        jump = labels.select(*by, F.col("node").alias("component"), F.col("component").alias("_jump"))
        moved = checkpoint(
            stepped.join(jump, [*by, "component"], "left").select(
                *by, "node", "_old", F.least("component", F.coalesce("_jump", "component")).alias("component")
            )
        )
        labels = moved.select(*by, "node", "component")
        if moved.filter("component <> _old").isEmpty():
            return labels
