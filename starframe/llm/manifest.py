"""A Merkle tree over the rows of a table, with a proof for every row.

The rows of each group (a source) are the leaves of a tree: sixteen
neighbours hash to their parent, level by level, until one node remains. The
nodes that remain of all groups, in the order of the groups, are the leaves
of a last tree, whose root stands for the whole table. Whoever holds a row
and its proof, the siblings on the way up, can check the row against the root
without any other row.

On each level windows give a node its siblings as lagged and led values of
fixed offsets, masked by the node's slot and the length of its run; the first
node of a run makes the parent. Positions come from ranges of rows, so no
group is sorted in one task.

Null groups and keys come first. Rows that repeat a key are ordered by their
digests. An empty table gives an empty manifest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starframe.llm.common import stored

FANOUT = 16
PROOF = "array<struct<left:string,right:string>>"


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(*values: Column | str) -> Column:
    """The digest of a row: each value with its length in bytes before it, a null as ``-``."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and its proof."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, level: digest(F.concat(level["left"], node, level["right"])))


def proof_digest(proof: Column | str) -> Column:
    """One digest over all siblings of a proof, from the leaf's level up."""
    return digest(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""))


def _numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``_tree`` (ascending with the group), ``_at`` (from 0) and ``_n`` (leaves of the tree)."""
    keys = [group, *order, "_spread"]
    ranged = rows.withColumn("_spread", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = stored(
        ranged.drop("_spread").withColumns({"_part": F.spark_partition_id(), "_seq": F.monotonically_increasing_id()})
    )
    # One row for each group and range.
    runs = placed.groupBy(group, "_part").agg(F.min("_seq").alias("_from"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select(
        F.col(group).alias("_group"), F.col("_part").alias("_range"), "_from", F.min("_from").over(whole).alias("_tree"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"), F.sum("_rows").over(whole).alias("_n"),
    )
    here = (F.col("_part") == F.col("_range")) & F.col(group).eqNullSafe(F.col("_group"))
    return placed.join(starts, here).withColumn("_at", F.col("_seq") - F.col("_from") + F.col("_before")).drop(
        "_part", "_seq", "_range", "_group", "_from", "_before"
    )


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``_run`` and the siblings ``_left`` and ``_right`` of each node."""
    run = Window.partitionBy("_tree", "_run").orderBy("_at")
    slot, length = F.col("_at") % FANOUT, F.least(F.lit(FANOUT), F.col("_n") - F.col("_run") * FANOUT)
    left = [F.when(slot >= k, F.lag("_node", k).over(run)).otherwise("") for k in range(FANOUT - 1, 0, -1)]
    right = [F.when(slot + k < length, F.lead("_node", k).over(run)).otherwise("") for k in range(1, FANOUT)]
    return nodes.withColumn("_run", F.expr(f"_at div {FANOUT}")).withColumns({"_left": F.concat(*left), "_right": F.concat(*right)})


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level: a run's first node hashes it; a node that is alone in its tree stays as it is."""
    first = _with_siblings(nodes).filter(F.col("_at") % FANOUT == 0)
    return first.select(
        "_tree", F.col("_run").alias("_at"), F.ceil(F.col("_n") / FANOUT).cast("long").alias("_n"),
        F.when(F.col("_n") > 1, digest(F.concat("_node", "_right"))).otherwise(F.col("_node")).alias("_node"),
    )


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The levels of all trees, from the leaves to one node for each tree."""
    levels, most = [leaves], leaves.agg(F.max("_n")).first()[0] or 0
    while most > 1:
        levels.append(stored(_parents(levels[-1])))
        most = -(-most // FANOUT)
    return levels


def _with_proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with what ``tops`` says of the nodes that remain: each level puts its siblings before their ``proof``."""
    above = tops
    for nodes in reversed(levels[:-1]):
        carried = above.select("_tree", F.col("_at").alias("_run"), *[c for c in above.columns if c in ("subroot", "root", "proof")])
        siblings = F.array(F.struct(F.col("_left").alias("left"), F.col("_right").alias("right")))
        step = F.when(F.col("_n") > 1, siblings).otherwise(F.array().cast(PROOF))
        joined = _with_siblings(nodes).join(carried, ["_tree", "_run"])
        above = joined.withColumn("proof", F.concat(step, "proof")).drop("_run", "_left", "_right")
    return above


def merkle_manifest(
    rows: DataFrame, columns: Sequence[str], group: str = "source", order: str = "doc_id", keep: Sequence[str] = ()
) -> DataFrame:
    """``(<order>, <keep>..., leaf, subroot, root, proof)`` for every row.

    ``columns`` are hashed into the leaf. ``proof`` lists, from the leaf's
    level up, the siblings to the ``left`` and to the ``right`` of the path.
    """
    hashed = stored(
        rows.select(
            F.col(group).alias("_by"), F.col(order).alias("_key"), leaf_digest(*columns).alias("_node"),
            F.struct(F.lit(0).alias("_none"), *keep).alias("_kept"),
        )
    )
    levels = _levels(_numbered(hashed, "_by", ["_key", "_node"]).drop("_by"))
    subroots = levels[-1].select(F.lit(0).alias("_all"), F.col("_tree").alias("_source"), "_node")
    forest = _levels(_numbered(subroots, "_all", ["_source"]).drop("_all"))
    roots = _with_proofs(forest, forest[-1].withColumns({"root": F.col("_node"), "proof": F.array().cast(PROOF)}))
    tops = roots.select(F.col("_source").alias("_tree"), F.col("_node").alias("subroot"), "root", "proof")
    return _with_proofs(levels, levels[-1].join(tops, "_tree")).select(
        F.col("_key").alias(order), *[F.col("_kept")[c].alias(c) for c in keep], F.col("_node").alias("leaf"), "subroot", "root", "proof"
    )
