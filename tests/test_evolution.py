"""Evolution tables on small rows built here: mergers, fates of binaries, cluster summary, profile beside log."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from starframe.operators import density, evolution, histories, profiles
from starframe.plans import refresh as rf
from starframe.plans.store import checkpointer

import numpy as np
import pytest
from test_operators import BIN_COLS, STAR_COLS, binary, star

EVENTS = "sim string, merger_type string, time_nb double, time_myr double, name1 long, name2 long, kw1 int, kw2 int"
PRIMORDIAL = "sim string, lo_name long, hi_name long, is_primordial boolean"


def frames(spark, stars, binaries, events=(), primordial=()):
    return (
        spark.createDataFrame(list(stars), STAR_COLS),
        spark.createDataFrame(list(binaries), BIN_COLS),
        spark.createDataFrame([("s", "coalescence", t, t, a, b, k, k) for t, a, b, k in events], EVENTS),
        spark.createDataFrame([("s", a, b, True) for a, b in primordial], PRIMORDIAL),
    )


def headers(spark, times):
    rows = [("s", float(t), 10.0 * t, 0.5, 0.0, 0.0, 0.0) for t in times]
    return spark.createDataFrame(
        rows, "sim string, ttot double, time_myr double, rc_pc double, rdens_pc1 double, rdens_pc2 double, rdens_pc3 double"
    )


def test_merger_members_are_traced_up_to_the_event(spark):
    stars, binaries, events, primordial = frames(
        spark,
        [star("s", 0.0, 1, 5, 14, 20.0), star("s", 0.0, 2, 6, 14, 10.0), star("s", 3.0, 1, 5, 14, 99.0)],
        [binary("s", 1.0, 1, 6, 5, 14, 14, 11.0, 21.0), binary("s", 2.0, 1, 5, 7, 14, 1, 22.0, 1.0)],
        [(2.5, 5, 6, 14), (2.5, 5, 6, 14), (0.5, 1, 2, 13), (2.5, 8, 9, 1)],
        [(1, 2)],
    )
    rows = evolution.merger_progenitors(events, stars, binaries, primordial).collect()
    assert len(rows) == 3  # the repeated event stays twice, the main-sequence one is none of ours
    seen = [r for r in rows if r["name1"] == 5]
    assert len(seen) == 2 and seen[0] == seen[1]
    r = seen[0]
    assert (r["last_ttot1"], r["last_mass1"], r["n_partners1"]) == (2.0, 22.0, 2)
    assert (r["last_ttot2"], r["last_mass2"], r["n_partners2"]) == (1.0, 11.0, 1)
    assert (r["first_bound_ttot"], r["channel"]) == (1.0, "dynamical")
    (r,) = [r for r in rows if r["name1"] == 1]
    assert (r["last_ttot1"], r["last_mass1"], r["n_partners1"], r["channel"]) == (None, None, 0, "primordial")


TREE_EVENTS = EVENTS + ", m1 double, m2 double"


def merger_rows(events):
    return [("s", "collision", t, t, a, b, 1, 1, 2.0, 1.0) for a, b, t in events]


def brute_force_tree(events, event):
    """Generation, number of stars and first time of one event, by following every link."""
    a, b, t = event
    below = [e for e in events if None not in (t, e[2]) and e[2] < t and ({a, b} - {None}) & {e[0], e[1]}]
    trees = [brute_force_tree(events, e) for e in set(below)]
    names = ({a, b} - {None}).union(*[names for _, names, _ in trees])
    return 1 + max((g for g, *_ in trees), default=0), names, min([t, *[first for *_, first in trees]]) if trees else t


def test_merger_trees_equal_brute_force(spark):
    rng = random.Random(3)
    drawn = [(rng.randrange(12), rng.randrange(12, 24), float(rng.randrange(8))) for _ in range(16)]
    chain = [(100, 101 + n, float(n)) for n in range(9)]
    odd = [(None, 5, 9.0), (None, None, 3.0), (1, 2, None), drawn[0]]
    events = [*drawn, *chain, *odd]
    out = evolution.merger_trees(spark.createDataFrame(merger_rows(events), TREE_EVENTS), checkpointer(spark)).collect()
    found = Counter((r["name1"], r["name2"], r["time_nb"], r["generation"], r["n_stars"], r["first_time_nb"]) for r in out)
    trees = [(e, brute_force_tree(events, e)) for e in events]
    assert found == Counter((*e, generation, len(names), first) for e, (generation, names, first) in trees)


def test_merger_trees_of_no_events_are_empty(spark):
    assert evolution.merger_trees(spark.createDataFrame([], TREE_EVENTS), checkpointer(spark)).count() == 0


def test_every_fate_of_a_binary(spark):
    at_one = [star("s", 1.0, i, name) for i, name in enumerate([7, 8, 9])]
    pairs = [(1, 2), (3, 4), (5, 6), (8, 7), (9, 10), (11, 12)]
    start = [binary("s", 0.0, i, a, b, a=float(i + 1)) for i, (a, b) in enumerate(pairs)]
    later = [binary("s", 1.0, 0, 2, 1, a=float("nan")), binary("s", 1.0, 1, 5, 20)]
    stars, binaries, events, primordial = frames(spark, at_one, start + later, [(0.5, 4, 3, 1), (5.0, 9, 10, 1)], [(1, 2)])
    out = evolution.binary_fates(headers(spark, [0, 1]), stars, binaries, events, primordial)
    found = {(r["lo_name"], r["hi_name"]): r for r in out.collect()}
    assert {k: r["fate"] for k, r in found.items()} == {
        (1, 2): "survived", (5, 20): "survived", (3, 4): "merged", (5, 6): "exchanged",
        (7, 8): "dissolved", (9, 10): "one_left", (11, 12): "both_left",
    }
    r = found[(1, 2)]
    assert (r["first_ttot"], r["last_ttot"], r["n_seen"], r["first_a_au"], r["last_a_au"]) == (0.0, 1.0, 2, 1.0, None)
    assert r["is_primordial"] and not found[(3, 4)]["is_primordial"]


def test_cluster_summary_counts_members_once(spark):
    context = headers(spark, [0, 1]).select("sim", "ttot", "rdens_pc1", "rdens_pc2", "rdens_pc3")
    stars, binaries, *_ = frames(
        spark,
        [star("s", 0.0, 0, 1, 14, 6.0, x=(1.0, 0.0, 0.0)), star("s", 0.0, 1, 2, 1, 2.0, x=(2.0, 0.0, 0.0)), star("s", 0.0, 2, 3, 1, 50.0)],
        [binary("s", 0.0, 0, 3, 4, 14, 1, 5.0, 3.0, cm=(0.0, 3.0, 0.0))],
    )
    out = evolution.cluster_evolution_summary(headers(spark, [0, 1]), *(df.join(context, ["sim", "ttot"]) for df in (stars, binaries)))
    first, empty = out.orderBy("ttot").collect()
    assert (first["n_single"], first["n_binary"], first["total_mass"], first["mass_fraction"]) == (2, 1, 16.0, 1.0)
    assert (first["half_mass_radius_pc"], first["n_bh"], first["bh_mass"]) == (2.0, 2, 11.0)
    assert (empty["n_single"], empty["total_mass"], empty["mass_fraction"]) == (0, 0.0, 0.0)
    assert empty["binary_fraction"] is None and empty["half_mass_radius_pc"] is None


def brute_force_centre(objects):
    """Centre and core radius by looking at every pair; objects are (mass, position)."""
    weighted = []
    for i, (_, at) in enumerate(objects):
        others = sorted((math.dist(at, x), m) for j, (m, x) in enumerate(objects) if i != j)
        reach = others[5][0]
        if reach > 0:
            weighted.append((sum(m for d, m in others if d < reach) / reach**3, at))
    total = sum(w for w, _ in weighted)
    centre = [sum(w * x[k] for w, x in weighted) / total for k in range(3)]
    return centre, math.sqrt(sum(w * w * math.dist(x, centre) ** 2 for w, x in weighted) / sum(w * w for w, _ in weighted))


def test_density_centre_equals_brute_force(spark):
    rng = random.Random(5)
    near = lambda centre, size: tuple(c + rng.gauss(0, size) for c in centre)
    # A dense core in a wide halo, far escapers, a pair at one place and a pile of nine.
    places = [near((3, -2, 1), 0.01) for _ in range(60)] + [near((3, -2, 1), 5) for _ in range(60)]
    places += [(900.0, 0.0, 0.0), (-900.0, 0.0, 0.0), (4.0, 4.0, 4.0), (4.0, 4.0, 4.0)] + [(1.0, 1.0, 1.0)] * 9
    many = [(rng.uniform(0.1, 9), x) for x in places]
    rows = [("s", 0.0, m, *x) for m, x in many] + [("s", 0.0, 1.0, math.nan, 0.0, 0.0)]
    rows += [("s", 1.0, 1.0, float(n), 0.0, 0.0) for n in range(6)] + [("s", 2.0, 1.0, 5.0, 5.0, 5.0)] * 8
    rows += [("s", 3.0, 0.0, float(n), 0.0, 0.0) for n in range(9)]
    objects = spark.createDataFrame(rows, "sim string, ttot double, mass double, x1 double, x2 double, x3 double")
    found = density.density_centres(headers(spark, range(5)), objects, checkpointer(spark)).orderBy("ttot").collect()
    centre, core = brute_force_centre(many)
    r = found[0]
    assert [r.centre_x, r.centre_y, r.centre_z, r.core_radius_pc] == pytest.approx([*centre, core], rel=1e-9)
    assert r.offset_pc == pytest.approx(math.hypot(*centre)) and r.header_rc_pc == 0.5
    assert [r.n_objects for r in found] == [len(many) + 1, 6, 8, 9, 0]
    assert all(r.centre_x is r.core_radius_pc is r.offset_pc is None for r in found[1:])


def test_density_centre_looks_across_blocks_without_copying_places_to_grid_levels(spark):
    rng = np.random.default_rng(7)
    x, m = rng.normal(size=(1500, 3)) * rng.pareto(1.5, size=(1500, 1)), rng.uniform(0.1, 9, 1500)
    objects = spark.createDataFrame([("s", 0.0, *map(float, r)) for r in np.column_stack([m, x])], "sim string, ttot double, mass double, x1 double, x2 double, x3 double")
    plans, keep = [], checkpointer(spark)

    def checkpoint(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return keep(df)

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 200)
    try:
        found = density.density_centres(headers(spark, [0]), objects, checkpoint)
        plans.append(found._jdf.queryExecution().optimizedPlan().toString())
        r = found.first()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    apart = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    reach = np.sort(apart, axis=1)[:, 6]
    w = (np.where((apart > 0) & (apart < reach[:, None]), m, 0).sum(axis=1)) / reach**3
    centre = (w[:, None] * x).sum(axis=0) / w.sum()
    core = math.sqrt((w * w * ((x - centre) ** 2).sum(axis=1)).sum() / (w * w).sum())
    assert [r.centre_x, r.centre_y, r.centre_z, r.core_radius_pc] == pytest.approx([*centre, core], rel=1e-9)
    assert not any("Generate explode" in plan for plan in plans)


def test_profile_beside_the_log_keeps_every_snapshot(spark):
    none = {c: F.lit(None).cast("double") for c in profiles.STAT_COLUMNS}
    one = headers(spark, [0]).select("sim", "ttot", "time_myr", F.lit("50%").alias("shell")).withColumns(
        none | {"nshell": F.lit(4).cast("long"), "sigma2": F.lit(9.0), "vr": F.lit(-1e-12)}
    )
    profile = profiles.every_snapshot(one, headers(spark, [0, 1]))
    assert profile.count() == 38
    log = spark.createDataFrame([("s", 0.0, "sigma", "50%", 2.5), ("s", 7.0, "vr", "50%", 1.0)], "sim string, time_nb double, metric string, shell string, value double")
    out = profiles.profile_log_comparison(profile, log)
    assert out.count() == 38 * 16
    at = {r["metric"]: r for r in out.filter("ttot = 0 and shell = '50%'").collect()}
    assert (at["sigma"]["snapshot_value"], at["sigma"]["log_value"]) == (3.0, 2.5)
    assert (at["vr"]["snapshot_value"], at["vr"]["log_value"], at["nshell"]["snapshot_value"]) == (0.0, None, 4.0)
    assert at["avmass"]["snapshot_value"] is None


def test_type_extracts_reject_unknown_targets_and_count_each_once():
    assert sorted(rf.type_extracts(["BH", 14, "ns"])) == [13, 14]
    with pytest.raises(ValueError):
        rf.type_extracts(["BH", "no such type"])


def test_remnants_are_reported_when_their_type_changes(spark):
    # name: (time, type, companion) rows, made up for the test.
    lives = {
        1: [(0, 1, None), (1, 13, None), (3, 13, 5), (4, 14, 5)], 2: [(0, 14, None), (4, 14, None)],
        3: [(0, 4, 7), (2, 11, None)], 4: [(1, 4, 7), (2, 12, 8)], 5: [(1, 6, None), (2, 10, 1)],
    }
    rows = [("s", n, float(t), t * 2.0, kw, 9.0 - t, c) for n, life in lives.items() for t, kw, c in life]
    frame = spark.createDataFrame(rows, "sim string, name long, ttot double, time_myr double, kw int, mass double, companion_name long")
    found = histories.remnant_formation(frame).orderBy("name", "ttot").collect()
    assert [(r.name, r.ttot, r.prev_ttot, r.prev_kw, r.kw, r.binary_outcome, r.last_ttot, r.retained) for r in found] == [
        (1, 1.0, 0.0, 1, 13, "single", 4.0, True), (1, 4.0, 3.0, 13, 14, "kept", 4.0, True), (3, 2.0, 0.0, 4, 11, "lost", 2.0, False),
        (4, 2.0, 1.0, 4, 12, "exchanged", 2.0, False), (5, 2.0, 1.0, 6, 10, "gained", 2.0, False),
    ]


def test_forecast_takes_sources_that_merge_in_time(spark):
    # Events, fates and last orbits made up for the test.
    event = "sim string, name1 long, name2 long, kw1 int, kw2 int, time_nb double, time_myr double, stellar_type string, primary_mass double, mass_ratio double"
    events = spark.createDataFrame([("s", 2, 1, 14, 13, 5.0, 10.0, "BH-NS", 9.0, 0.2)] * 2 + [("s", 3, 4, 13, 13, 5.0, 10.0, "NS-NS", 1.0, 1.0)], event)
    ends = [(5, 6, "survived"), (7, 8, "both_left"), (9, 10, "one_left"), (11, 12, "survived"), (13, 14, "survived")]
    fates = spark.createDataFrame([("s", a, b, 6.0, fate) for a, b, fate in ends], "sim string, lo_name long, hi_name long, last_ttot double, fate string")
    tau = {5: 100.0, 7: 13000.0, 9: 1.0, 11: 13795.0, 13: None}
    binaries = spark.createDataFrame(
        [("s", t, i, a, b, b, a, 14, 14, "BH-BH", 20.0, 0.5, 2 * t, tau[a] and tau[a] + i) for a, b, _ in ends for t in (5.0, 6.0) for i in (1, 0)],
        "sim string, ttot double, row_index long, lo_name long, hi_name long, name1 long, name2 long, kw1 int, kw2 int, "
        "stellar_type string, primary_mass double, mass_ratio double, time_myr double, tau_gw_myr double",
    )
    primordial = spark.createDataFrame([("s", 7, 8)], "sim string, lo_name long, hi_name long")
    found = evolution.gw_merger_forecast(events, fates, binaries, primordial).collect()
    assert sorted((r.channel, r.lo_name, r.from_ttot, r.merge_time_myr, r.is_primordial) for r in found) == [
        ("ejected", 7, 6.0, 13012.0, True), ("in_cluster", 1, 5.0, 10.0, False), ("in_cluster", 1, 5.0, 10.0, False), ("retained", 5, 6.0, 112.0, False),
    ]
