"""Mixing of document sources to target weights through a tree of groups.

A token budget is handed down a tree, for example domain, language, source.
Every group's share follows the weights of its siblings. What a group cannot
supply, at ``max_epochs`` passes over its documents, goes to its siblings, and
only what they all cannot supply reaches the siblings of their parent. A leaf
then gives whole passes and the beginning of one more, in a seeded order of
its own for every pass. Where that beginning ends well before the budget,
because the next document is too long, the rest is handed on in the same way.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starframe.llm.common import checkpointed

#: Documents that are put in order together where a pass ends.
SLOT_DOCUMENTS = 4096
#: How often budgets are handed out; all but the last time, leaves that spend too little pass on the rest.
ROUNDS = 3
#: Part of its budget that a leaf may leave unspent and still be asked for more.
UNSPENT = 0.001
#: Parts into which the documents of a leaf are dealt for a join.
JOIN_PARTS = 64
WORD = r"[^\x20\x09-\x0D]+"


def _weight(path: list[str], size: Column, weights: Mapping[tuple[str, ...], float], temperature: float) -> Column:
    """The given weight of a group, else its size to the power ``temperature``."""
    usual = F.pow(size.cast("double"), F.lit(temperature))
    given = {k: w for k, w in weights.items() if len(k) == len(path)}
    if not given:
        return usual
    table = F.create_map(*chain.from_iterable((F.lit("\x1f".join(k)), F.lit(float(w))) for k, w in given.items()))
    return F.coalesce(F.try_element_at(table, F.concat_ws("\x1f", *path)), usual)


def _share(groups: DataFrame, parent: list[str]) -> DataFrame:
    """``budget`` of each group from ``total`` of its parent: by ``weight``, at most ``capacity``.

    Groups are filled in order of capacity per weight; those whose capacity is
    below their share of what is left are full, the others split the rest.
    """
    family = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    order = family.orderBy("_ratio", "_path")
    before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    ratio = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(F.lit(float("inf")))
    ranked = (
        groups.withColumn("_ratio", ratio)
        .withColumn("_level", F.try_divide(F.col("total") - before, left))
        .withColumn("_full", F.coalesce(F.col("_ratio") <= F.col("_level"), F.lit(False)))
    )
    taken = F.coalesce(F.sum(F.when(F.col("_full"), F.col("capacity"))).over(family), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("_full"), F.col("weight"))).over(family)
    rest = F.coalesce(F.try_divide(F.col("weight") * (F.col("total") - taken), open_weight), F.lit(0.0))
    return ranked.withColumn("budget", F.when(F.col("_full"), F.col("capacity")).otherwise(F.greatest(rest, F.lit(0.0))))


def leaf_budgets(
    leaves: DataFrame,
    levels: Sequence[str],
    weights: Mapping[tuple[str, ...], float],
    budget: int | None,
    max_epochs: int,
    temperature: float,
) -> DataFrame:
    """``leaves`` (``levels``, ``tokens``) with the token ``budget`` of each, handed down level by level.

    A leaf supplies ``max_epochs`` times its tokens, or its ``limit`` where there is such a column and it is set.
    """
    levels = list(levels)
    supply = F.col("tokens").cast("double") * max_epochs
    sized = leaves.withColumn("capacity", F.coalesce("limit", supply) if "limit" in leaves.columns else supply)
    whole = F.sum("tokens").cast("double")
    asked = whole if budget is None else F.lit(float(budget))
    above = sized.agg(F.least(asked, F.sum("capacity")).alias("total"))
    for depth in range(len(levels)):
        path = levels[: depth + 1]
        groups = sized.groupBy(*path).agg(F.sum("capacity").alias("capacity"), F.sum("tokens").alias("_size"))
        groups = groups.join(above, path[:-1]) if depth else groups.join(F.broadcast(above))
        weighed = groups.withColumn("weight", _weight(path, F.col("_size"), weights, temperature))
        shared = _share(weighed.withColumn("_path", F.concat_ws("\x1f", *path)), path[:-1])
        above = shared.select(*path, F.col("budget").alias("total"))
    return leaves.join(above.withColumnRenamed("total", "budget"), levels)


def _deal(rows: DataFrame, leaves: DataFrame, names: list[str]) -> DataFrame:
    """``rows`` joined to their leaf; those of a large leaf are dealt to many tasks."""
    dealt = rows.withColumn("_part", F.monotonically_increasing_id() % JOIN_PARTS)
    copies = leaves.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(JOIN_PARTS - 1).cast("long"))))
    return dealt.join(copies, [*names, "_part"]).drop("_part")


def _passes(sizes: DataFrame, budgets: DataFrame, names: list[str], max_epochs: int, turn: Column) -> DataFrame:
    """Per leaf the whole ``epochs``, the turn at which the pass after them stops, and the tokens ``spent`` by then."""
    whole = F.floor(F.col("budget") / F.col("tokens") + F.lit(1e-9))
    plan = checkpointed(
        budgets.withColumn("epochs", F.least(whole, F.lit(max_epochs)).cast("long"))
        .withColumn("rest", F.greatest(F.col("budget") - F.col("epochs") * F.col("tokens"), F.lit(0.0)))
        .withColumn("slots", F.ceil(F.col("n_docs") / SLOT_DOCUMENTS))
        .select(*names, "limit", "budget", F.col("tokens").alias("leaf_tokens"), "epochs", "rest", "slots")
    )
    # Where a leaf's last pass ends: first the slot, from sums, then the document in that slot.
    slot = F.floor((F.col("turn") / F.lit(2.0**64) + 0.5) * F.col("slots"))
    placed = _deal(sizes, plan.select(*names, "epochs", "rest", "slots"), names).withColumn("turn", turn).withColumn("slot", slot)
    by_slot = placed.groupBy(*names, "slot").agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
    so_far = F.sum("tokens").over(Window.partitionBy(*names).orderBy("slot"))
    ending = (
        by_slot.withColumn("so_far", so_far)
        .filter("so_far > rest and so_far - tokens <= rest and tokens > 0")
        .select(*names, "slot", (F.col("so_far") - F.col("tokens")).alias("before"))
    )
    in_slot = F.sum("tokens").over(Window.partitionBy(*names).orderBy("turn"))
    stops = (
        placed.join(ending, [*names, "slot"])
        .withColumn("so_far", F.col("before") + in_slot)
        .groupBy(*names)
        .agg(
            F.min(F.when(F.col("so_far") > F.col("rest"), F.col("turn"))).alias("stop"),
            F.greatest(F.max("before"), F.max(F.when(F.col("so_far") <= F.col("rest"), F.col("so_far")))).alias("begun"),
        )
    )
    spent = F.col("epochs") * F.col("leaf_tokens") + F.coalesce("begun", F.lit(0))
    return checkpointed(plan.join(stops, names, "left").withColumn("spent", spent.cast("double")))


def mix_documents(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[tuple[str, ...], float] | None = None,
    budget: int | None = None,
    max_epochs: int = 4,
    temperature: float = 0.7,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` mixed to target weights, with the pass ``_epoch`` (from 1) in which each row was drawn.

    ``levels`` names the tree from the root down, e.g. domain, language,
    source, with the column that gives each; null counts as ''. ``weights``
    maps paths such as ``("web", "en")`` to weights among siblings; a group
    without one weighs its tokens to the power ``temperature``. ``budget`` is
    in tokens (words); None stands for as many as the documents hold. A
    document is drawn as often as its leaf's passes say, at most
    ``max_epochs`` times. The last pass stops before the first document that
    would exceed the leaf's budget; a leaf that thereby leaves more than
    ``UNSPENT`` of it hands the rest to its siblings, then to its ancestors'.
    Equal rows are drawn together. A leaf without any word gives nothing.
    """
    names, weights = [f"_level{n}" for n in range(len(levels))], weights or {}
    marked = docs.withColumns(
        {n: F.coalesce(c.cast("string"), F.lit("")) for n, c in zip(names, levels.values())}
        | {"_key": F.xxhash64(F.col(id_col), F.col(text_col))}
    )
    counted = marked.select(*names, "_key", F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).alias("tokens"))
    sizes = checkpointed(counted.groupBy(*names, "_key").agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("n_docs")))
    leaves = checkpointed(sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.sum("n_docs").alias("n_docs")))
    sizes, turn = sizes.drop("n_docs"), F.xxhash64(F.lit(seed), F.col("epochs"), F.col("_key"))
    limited = leaves.withColumn("limit", F.lit(None).cast("double"))
    for _ in range(ROUNDS):
        budgets = leaf_budgets(limited, names, weights, budget, max_epochs, temperature).filter("tokens > 0")
        plan = _passes(sizes, budgets, names, max_epochs, turn)
        short = F.when(F.col("spent") < F.col("budget") * (1 - UNSPENT), F.col("spent"))
        limited = leaves.join(plan.select(*names, F.coalesce("limit", short).alias("limit")), names, "left")
    drawn = _deal(marked, plan.select(*names, "epochs", "stop"), names).withColumn(
        "_copies", F.col("epochs") + F.when(turn < F.col("stop"), 1).otherwise(0)
    )
    return (
        drawn.filter("_copies > 0")
        .withColumn("_epoch", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
        .select(*[docs[c] for c in docs.columns], "_epoch")
    )
