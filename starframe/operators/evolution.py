"""What became of a cluster: its state over time, the fates of its binaries and the past of its mergers.

These tables combine snapshots with the runs' event logs. Members of pairs
are looked up with joins on ``(sim, time, name)``, so no snapshot and no run
is gathered in one task; only tables of one row per snapshot are ordered per
run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starframe import params
from starframe.functions.columns import is_compact, nan_to_null, norm3, pair_hi, pair_lo
from starframe.operators.histories import particle_histories
from starframe.operators.populations import PAIR, compact_categories, with_primordial_flag
from starframe.operators.profiles import mass_radii

SNAP = ["sim", "ttot"]


def _members(pairs: DataFrame, keep: list[str], first: str, second: str) -> DataFrame:
    """One row per member of each pair: the ``keep`` columns, ``name``, the ``other`` one and the member's number."""
    both = [
        F.struct(F.lit(number).alias("slot"), F.col(me).alias("name"), F.col(other).alias("other"))
        for number, me, other in ((1, first, second), (2, second, first))
    ]
    return pairs.select(*keep, F.inline(F.array(*both)))


def merger_progenitors(events: DataFrame, stars: DataFrame, binaries: DataFrame, primordial: DataFrame) -> DataFrame:
    """Each merger of two compact objects with what the snapshots up to it say about its members.

    ``stars`` and ``binaries`` are rows in use at every snapshot time. Repeated
    events stay repeated; a member never seen has null time and mass and no
    partners. ``channel`` is 'primordial', 'dynamical' (bound to each other at
    some time) or 'unseen'.
    """
    event = ["sim", "merger_type", "time_nb", "time_myr", "name1", "name2", "kw1", "kw2"]
    merged = events.filter(is_compact("kw1") & is_compact("kw2")).groupBy(*event).agg(F.count(F.lit(1)).alias("_n"))
    members = _members(merged, [*event, "_n"], "name1", "name2")
    past = particle_histories(stars, binaries, names=members.select("sim", "name")).select(
        F.col("sim").alias("_sim"), F.col("name").alias("_name"), "ttot", "mass", "companion_name"
    )
    before = (F.col("sim") == F.col("_sim")) & (F.col("name") == F.col("_name")) & (F.col("ttot") <= F.col("time_nb"))

    def of(slot: int, column: str) -> Column:
        return F.when(F.col("slot") == slot, F.col(column))

    seen = members.join(past, before, "left").groupBy(*event, "_n").agg(
        *[F.max(of(k, "ttot")).alias(f"last_ttot{k}") for k in (1, 2)],
        *[F.max_by("mass", of(k, "ttot")).alias(f"last_mass{k}") for k in (1, 2)],
        *[F.size(F.collect_set(of(k, "companion_name"))).cast("long").alias(f"n_partners{k}") for k in (1, 2)],
        F.min(F.when(F.col("companion_name") == F.col("other"), F.col("ttot"))).alias("first_bound_ttot"),
    )
    channel = (
        F.when(F.col("is_primordial"), "primordial")
        .when(F.col("first_bound_ttot").isNotNull(), "dynamical")
        .otherwise("unseen")
    )
    return (
        with_primordial_flag(seen, primordial)
        .withColumns({"channel": channel, "_copy": F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n")))})
        .select(
            *event, "last_ttot1", "last_ttot2", "last_mass1", "last_mass2",
            "n_partners1", "n_partners2", "first_bound_ttot", "channel",
        )
    )


def merger_trees(events: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Each merger with the size of the tree of earlier mergers behind it.

    An event builds on the earlier events of its run that share a member with
    it, and on what those build on. The last earlier time of a member leads to
    all its times before, so a link to that one is enough. Known stretches of
    links are joined end to end, which doubles their length, until none is
    new. Repeated events stay repeated; a null name or time links to nothing.
    ``checkpoint`` cuts the lineage of every round.
    """
    event = ["sim", "time_nb", "name1", "name2"]
    merged = checkpoint(events.select(*event).distinct())
    members = _members(merged, ["sim", "time_nb"], "name1", "name2").drop("slot").filter("name is not null and time_nb is not null")
    seen = members.select("sim", "name", "time_nb").distinct().withColumn(
        "last", F.lag("time_nb").over(Window.partitionBy("sim", "name").orderBy("time_nb"))
    )
    # A node is a star at the time of a merger.
    nodes = checkpoint(seen.select("sim", "name", "time_nb", F.struct("name", "time_nb").alias("node"), F.struct("name", F.col("last").alias("time_nb")).alias("before")))
    stars = checkpoint(
        members.groupBy("sim", F.struct("name", "time_nb").alias("node"))
        .agg(F.array_union(F.collect_set("other"), F.array(F.first("name"))).alias("names"))
    )
    links = (
        stars.select("sim", "node", F.explode("names").alias("name"), F.col("node.time_nb").alias("time_nb"))
        .join(nodes.filter("before.time_nb is not null").select("sim", "name", "time_nb", "before"), ["sim", "name", "time_nb"])
        .select("sim", "node", F.col("before").alias("below"), F.lit(1).alias("steps"))
    )
    itself = nodes.select("sim", "node", F.col("node").alias("below"), F.lit(0).alias("steps"))
    reach, known = checkpoint(links.unionByName(itself)), None
    while True:
        size = reach.agg(F.count(F.lit(1)), F.sum("steps")).first()
        if size == known:
            break
        further = reach.select("sim", F.col("node").alias("below"), F.col("below").alias("_end"), F.col("steps").alias("_more"))
        reach, known = checkpoint(
            reach.join(further, ["sim", "below"])
            .groupBy("sim", "node", F.col("_end").alias("below"))
            .agg(F.max(F.col("steps") + F.col("_more")).alias("steps"))
        ), size

    own = merged.select(*event, F.explode(F.array("name1", "name2")).alias("name"))
    behind = (
        own.join(nodes.filter("before.time_nb is not null").select("sim", "name", "time_nb", F.col("before").alias("node")), ["sim", "name", "time_nb"])
        .join(reach, ["sim", "node"])
        .join(stars.withColumnRenamed("node", "below"), ["sim", "below"])
        .select(*event, F.explode("names").alias("name"), "steps", F.col("below.time_nb").alias("time"))
    )
    tree = (
        own.select(*event, "name", F.lit(-1).alias("steps"), F.col("time_nb").alias("time")).unionByName(behind).groupBy(*event)
        .agg((F.max("steps") + 2).alias("generation"), F.count_distinct("name").alias("n_stars"), F.min("time").alias("first_time_nb"))
    )
    rows, tree = events.alias("e"), tree.alias("t")
    same = [F.col(f"e.{c}").eqNullSafe(F.col(f"t.{c}")) for c in event]
    return rows.join(tree, same[0] & same[1] & same[2] & same[3]).select(
        "e.sim", "e.merger_type", "e.time_nb", "e.name1", "e.name2", "e.kw1", "e.kw2", "e.m1", "e.m2", "generation", "n_stars", "first_time_nb"
    )


def binary_fates(headers: DataFrame, stars: DataFrame, binaries: DataFrame, events: DataFrame, primordial: DataFrame) -> DataFrame:
    """One row per run and unordered pair: when it was listed, its orbit then, and how it ended.

    ``fate`` looks at the run's next snapshot after the last listing:
    'merged', 'survived' (there is none), 'exchanged' (a member has another
    partner), 'dissolved', 'one_left' or 'both_left' (by the members that
    still have star rows). A pair that parts and forms again is one row.
    """
    pair = ["sim", *PAIR]
    listed = binaries.select("sim", "ttot", "row_index", pair_lo().alias("lo_name"), pair_hi().alias("hi_name"), nan_to_null("a_au").alias("a"))
    spans = listed.repartition(*pair).groupBy(*pair, "ttot").agg(F.min_by("a", "row_index").alias("a")).groupBy(*pair).agg(
        F.min("ttot").alias("first_ttot"),
        F.max("ttot").alias("last_ttot"),
        F.count(F.lit(1)).alias("n_seen"),
        F.min_by("a", "ttot").alias("first_a_au"),
        F.max_by("a", "ttot").alias("last_a_au"),
    )
    following = headers.select(
        "sim", F.col("ttot").alias("last_ttot"), F.lead("ttot").over(Window.partitionBy("sim").orderBy("ttot")).alias("next_ttot")
    )
    spans = spans.join(following, ["sim", "last_ttot"])

    time = F.col("time_nb")
    merged = (
        events.select("sim", pair_lo().alias("lo_name"), pair_hi().alias("hi_name"), "time_nb")
        .join(spans.select(*pair, "last_ttot", "next_ttot"), pair)
        .filter((time >= F.col("last_ttot")) & (F.col("next_ttot").isNull() | (time <= F.col("next_ttot"))))
        .select(*pair, F.lit(True).alias("merged"))
        .distinct()
    )
    ended = _members(spans.filter("next_ttot is not null"), [*pair, F.col("next_ttot").alias("ttot")], *PAIR)
    present = stars.select(*SNAP, "name", F.lit(False).alias("bound")).unionByName(
        _members(binaries, SNAP, "name1", "name2").select(*SNAP, "name", F.lit(True).alias("bound"))
    )
    after = ended.join(present, [*SNAP, "name"]).groupBy(*pair).agg(
        F.max("bound").alias("exchanged"),
        *[F.max(~F.col("bound") & (F.col("slot") == k)).alias(f"single{k}") for k in (1, 2)],
    )
    fate = (
        F.when(F.col("merged"), "merged")
        .when(F.col("next_ttot").isNull(), "survived")
        .when(F.col("exchanged"), "exchanged")
        .when(F.col("single1") & F.col("single2"), "dissolved")
        .when(F.col("single1") | F.col("single2"), "one_left")
        .otherwise("both_left")
    )
    known = primordial.select(*pair, "is_primordial")
    return spans.join(merged, pair, "left").join(after, pair, "left").join(known, pair, "left").select(
        *pair, F.coalesce("is_primordial", F.lit(False)).alias("is_primordial"),
        "first_ttot", "last_ttot", "n_seen", "first_a_au", "last_a_au", fate.alias("fate"),
    )


def gw_merger_forecast(
    events: DataFrame, fates: DataFrame, binaries: DataFrame, primordial: DataFrame, cap_myr: float = params.GW_TAU_CAP_MYR
) -> DataFrame:
    """Mergers of black holes with black holes or neutron stars that a run leads to, by channel.

    'in_cluster' are those that happened in the run. Pairs still bound at the
    end ('retained') and those whose members both left ('ejected') merge when
    the inspiral from their last orbit ends; only times below ``cap_myr``
    count. ``binaries`` are enriched rows.
    """
    source = F.array_contains(compact_categories(), "gw_source")
    columns = ["sim", "channel", "name1", "name2", "stellar_type", "primary_mass", "mass_ratio", "from_ttot", "merge_time_myr"]
    inside = events.filter(source).select(
        "*", F.lit("in_cluster").alias("channel"), F.col("time_nb").alias("from_ttot"), F.col("time_myr").alias("merge_time_myr")
    )
    ends = fates.select(
        "sim", *PAIR, F.col("last_ttot").alias("ttot"), F.when(F.col("fate") == "survived", "retained").when(F.col("fate") == "both_left", "ejected").alias("channel")
    ).filter("channel is not null")
    orbit = ["name1", "name2", "kw1", "kw2", "stellar_type", "primary_mass", "mass_ratio", "time_myr", "tau_gw_myr"]
    last = (
        binaries.join(ends, ["sim", *PAIR, "ttot"]).groupBy("sim", *PAIR, "channel", "ttot")
        .agg(F.min_by(F.struct(*orbit), "row_index").alias("_row")).select("sim", "channel", F.col("ttot").alias("from_ttot"), "_row.*")
    )
    later = last.filter(source).withColumn("merge_time_myr", F.col("time_myr") + F.col("tau_gw_myr")).filter(F.col("merge_time_myr") < cap_myr)
    found = inside.select(columns).unionByName(later.select(columns))
    return with_primordial_flag(found, primordial).select("sim", "channel", *PAIR, *columns[4:7], "is_primordial", *columns[7:])


def cluster_objects(stars: DataFrame, binaries: DataFrame) -> DataFrame:
    """Binaries as one body each, and the stars that are in none, with position, distance and black-hole content."""
    hole, m1, m2 = params.KW_BH, nan_to_null("m1"), nan_to_null("m2")
    in_binary = _members(binaries, SNAP, "name1", "name2").select(*SNAP, "name").distinct()

    def distance(x: str) -> Column:
        return nan_to_null(norm3(*[F.col(f"{x}{k}") - F.col(f"rdens_pc{k}") for k in (1, 2, 3)]))

    pairs = binaries.select(
        *SNAP, "row_index", F.lit(True).alias("is_binary"), (m1 + m2).alias("mass"), distance("cm_x").alias("r_pc"),
        *[F.col(f"cm_x{k}").alias(f"x{k}") for k in (1, 2, 3)],
        ((F.col("kw1") == hole).cast("long") + (F.col("kw2") == hole).cast("long")).alias("n_bh"),
        (F.when(F.col("kw1") == hole, m1).otherwise(0.0) + F.when(F.col("kw2") == hole, m2).otherwise(0.0)).alias("bh_mass"),
    )
    mass = nan_to_null("mass")
    single = stars.join(in_binary, [*SNAP, "name"], "left_anti").select(
        *SNAP, "row_index", F.lit(False).alias("is_binary"), mass.alias("mass"), distance("x").alias("r_pc"), "x1", "x2", "x3",
        (F.col("kw") == hole).cast("long").alias("n_bh"), F.when(F.col("kw") == hole, mass).otherwise(0.0).alias("bh_mass"),
    )
    return pairs.unionByName(single)


def cluster_evolution_summary(headers: DataFrame, stars: DataFrame, binaries: DataFrame) -> DataFrame:
    """Per snapshot: objects and their mass, half-mass and core radius, binary fraction and black holes.

    A snapshot without objects has counts and masses 0, and null fraction and half-mass radius.
    """
    objects = cluster_objects(stars, binaries)
    sums = objects.groupBy(*SNAP).agg(
        F.count_if(~F.col("is_binary")).alias("n_single"),
        F.count_if("is_binary").alias("n_binary"),
        *[F.sum(c).alias(to) for c, to in (("mass", "total_mass"), ("n_bh", "n_bh"), ("bh_mass", "bh_mass"))],
    )
    half = mass_radii(objects, (0.5,)).select(*SNAP, F.col("r_approx").alias("half_mass_radius_pc"))
    rows = (
        headers.select(*SNAP, "time_myr", "rc_pc")
        .join(sums, SNAP, "left")
        .join(half, SNAP, "left")
        .fillna(0, ["n_single", "n_binary", "total_mass", "n_bh", "bh_mass"])
    )
    start = F.first("total_mass").over(Window.partitionBy("sim").orderBy("ttot"))
    return rows.select(
        *SNAP, "time_myr", "n_single", "n_binary",
        F.try_divide("n_binary", F.col("n_single") + F.col("n_binary")).alias("binary_fraction"),
        "total_mass", F.try_divide("total_mass", start).alias("mass_fraction"),
        "half_mass_radius_pc", "rc_pc", "n_bh", "bh_mass",
    )
