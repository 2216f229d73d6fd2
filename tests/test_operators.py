"""Operators on small rows built here, including odd rows (ties, nulls, NaN, swapped members)."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from starframe.operators import companions, distributions, geometry, histories, populations, profiles
from starframe.plans import refresh as rf
from starframe.sources import logs

STAR_COLS = (
    "sim string, ttot double, time_myr double, row_index long, name long, kw int, mass double, "
    "x1 double, x2 double, x3 double, v1 double, v2 double, v3 double, source_path string, file_time double, step int"
)
BIN_COLS = (
    "sim string, ttot double, time_myr double, row_index long, name1 long, name2 long, cm_name long, "
    "kw1 int, kw2 int, m1 double, m2 double, a_au double, ecc double, "
    "cm_x1 double, cm_x2 double, cm_x3 double, cm_v1 double, cm_v2 double, cm_v3 double, "
    "source_path string, file_time double, step int"
)


def star(sim, t, i, name, kw=1, mass=1.0, x=(0.0, 0.0, 0.0), v=(0.0, 0.0, 0.0)):
    return (sim, t, t, i, name, kw, mass, *x, *v, f"/a/{sim}/snap.40_0.h5part", 0.0, 1)


def binary(sim, t, i, n1, n2, kw1=1, kw2=1, m1=1.0, m2=1.0, a=10.0, e=0.1, cm=(0.0, 0.0, 0.0), cmv=(0.0, 0.0, 0.0)):
    return (sim, t, t, i, n1, n2, 1000 + i, kw1, kw2, m1, m2, a, e, *cm, *cmv, f"/a/{sim}/snap.40_0.h5part", 0.0, 1)


# --- profiles -----------------------------------------------------------------


def test_profile_regions_on_a_line_of_stars(spark):
    # Four stars of mass 1 at radii 1, 2, 3, 4; total 4, so 50% is reached at the second star.
    rows = [("s", 0.0, 0.0, i, float(m), float(r), 0.0, 0.0, float(r), 0.0, 0.0, 0.0, 2.5)
            for i, (r, m) in enumerate([(1, 1), (2, 1), (3, 1), (4, 1)])]
    df = spark.createDataFrame(
        rows,
        "sim string, ttot double, time_myr double, row_index long, mass double, x_pc double, y_pc double, "
        "z_pc double, r_pc double, v1 double, v2 double, v3 double, rc_pc double",
    )
    out = {r["shell"]: r for r in profiles.lagrangian_profile(df).collect()}
    assert len(out) == 19
    assert out["50%"]["rlagr"] == 2.0 and out["50%"]["nshell"] == 2
    assert out["10%"]["rlagr"] == 1.0 and out["10%"]["nshell"] == 1
    assert out["100%"]["nshell"] == 4 and out["100%"]["avmass"] == 1.0
    assert out["<RC"]["nshell"] == 2 and out["<RC"]["rlagr"] == 2.0
    assert out["50%"]["sigma2"] == 0.0


def test_profile_empty_core_gives_zero_and_nulls(spark):
    rows = [("s", 1.0, 1.0, 0, 1.0, 5.0, 0.0, 0.0, 5.0, 1.0, 0.0, 0.0, 0.1)]
    df = spark.createDataFrame(
        rows,
        "sim string, ttot double, time_myr double, row_index long, mass double, x_pc double, y_pc double, "
        "z_pc double, r_pc double, v1 double, v2 double, v3 double, rc_pc double",
    )
    core = [r for r in profiles.lagrangian_profile(df).collect() if r["shell"] == "<RC"][0]
    assert core["nshell"] == 0 and core["rlagr"] is None and core["vx"] is None


def test_profile_rejects_non_positive_mass(spark):
    rows = [("s", 1.0, 1.0, 0, 0.0, 1.0, 0.0, 0.0, 1.0, 1.0, 0.0, 0.0, 0.1)]
    df = spark.createDataFrame(
        rows,
        "sim string, ttot double, time_myr double, row_index long, mass double, x_pc double, y_pc double, "
        "z_pc double, r_pc double, v1 double, v2 double, v3 double, rc_pc double",
    )
    with pytest.raises(Exception, match="total star mass"):
        profiles.lagrangian_profile(df).collect()


# --- populations ----------------------------------------------------------------


def test_compact_categories_examples(spark):
    rows = [binary("s", 1.0, 0, 1, 2, 14, 14), binary("s", 1.0, 1, 3, 4, 13, 1),
            binary("s", 1.0, 2, 5, 6, 13, 13), binary("s", 1.0, 3, 7, 8, 14, 11)]
    hits = populations.compact_binary_hits(spark.createDataFrame(rows, BIN_COLS))
    got = sorted((r.lo_name, r.category) for r in hits.collect())
    assert got == [(1, "gw_source"), (3, "pulsar"), (3, "xray_binary"), (5, "pulsar")]


def test_lifetimes_never_split_a_swapped_pair(spark):
    rows = [binary("s", 1.0, 0, 100, 200, 13, 1), binary("s", 2.0, 0, 200, 100, 1, 13)]
    hits = populations.compact_binary_hits(spark.createDataFrame(rows, BIN_COLS), keep_row_index=True)
    life = [r for r in populations.compact_binary_lifetimes(hits).collect() if r.category == "pulsar"]
    assert len(life) == 1
    r = life[0]
    assert (r.first_ttot, r.last_ttot, r.n_seen) == (1.0, 2.0, 2)
    assert (r.first_kw1, r.first_kw2, r.last_kw1, r.last_kw2) == (13, 1, 1, 13)
    assert r.first_stellar_type == "NS-MS"


def test_notable_tags_treat_nan_and_null_as_false(spark):
    rows = [binary("s", 1.0, 0, 1, 2, 14, 14, 120.0, 5.0, a=1.0, e=float("nan"))]
    df = spark.createDataFrame(rows, BIN_COLS).withColumn("cm_kw", F.lit(None).cast("int"))
    r = populations.notable_binary_tags(df).collect()[0]
    assert r.imbh and r.extreme_q and not r.high_ecc and not r.mass_transfer and r.any_tag


def test_stellar_type_must_be_given_once_and_known():
    assert populations.resolve_stellar_type(" bh ") == 14
    assert populations.resolve_stellar_type(kw=-1) == -1
    for bad in (dict(), dict(stellar_type="BH", kw=14), dict(stellar_type="XX"), dict(kw=99)):
        with pytest.raises(ValueError):
            populations.resolve_stellar_type(**bad)


def test_companion_components_join_chains(spark):
    rows = [binary("s", 1.0, 0, 1, 2), binary("s", 2.0, 0, 3, 2), binary("s", 3.0, 0, 3, 4),
            binary("s", 3.0, 1, 9, 8), binary("t", 1.0, 0, 1, 5)]
    out = {(r.sim, r.name): (r.component, r.component_size)
           for r in populations.companion_components(spark.createDataFrame(rows, BIN_COLS)).collect()}
    assert out[("s", 4)] == (1, 4) and out[("s", 9)] == (8, 2) and out[("t", 5)] == (1, 2)


# --- histories ---------------------------------------------------------------------


def _histories(spark, stars, bins):
    return histories.particle_histories(
        spark.createDataFrame(stars, STAR_COLS), spark.createDataFrame(bins, BIN_COLS)
    )


def test_history_states_and_member_preference(spark):
    stars = [star("s", 1.0, 0, 10, mass=2.0), star("s", 2.0, 0, 10, mass=2.0), star("s", 2.0, 1, 11)]
    # At t=2 star 10 is member 2 of one pair and member 1 of another: member 1 wins.
    bins = [binary("s", 2.0, 0, 11, 10, m1=1.0, m2=2.0), binary("s", 2.0, 1, 10, 12, m1=2.0, m2=3.0),
            binary("s", 3.0, 0, 10, 10)]
    h = {(r.name, r.ttot): r for r in _histories(spark, stars, bins).collect()}
    assert h[(10, 1.0)].state == "single" and h[(10, 1.0)].companion_name is None
    assert h[(10, 2.0)].state == "binary" and h[(10, 2.0)].companion_name == 12
    assert h[(10, 3.0)].companion_name == 10  # a star listed as both members gives one row
    assert (12, 2.0) not in h  # names seen only in binaries are not tracked


def test_summary_example(spark):
    stars = [star("s", 1.0, 0, 7, kw=1, mass=10.0), star("s", 2.0, 0, 7, kw=1, mass=9.5)]
    bins = [binary("s", 3.0, 0, 7, 8, kw1=2, m1=9.0)]
    r = histories.particle_summary(_histories(spark, stars, bins)).collect()[0]
    assert (r.n_snapshots, r.single_count, r.binary_count) == (3, 2, 1)
    assert (r.initial_mass, r.final_mass, list(r.stellar_types)) == (10.0, 9.0, [1, 2])


def test_nearest_range_and_resampling_examples(spark):
    stars = [star("s", float(t), 0, 1) for t in (1, 2, 3, 4, 5)]
    h = _histories(spark, stars, [])
    assert histories.nearest_snapshot(h, 2.3).collect()[0].ttot == 2.0
    assert histories.nearest_snapshot(h, 2.5).collect()[0].ttot == 2.0  # a tie goes to the earlier time
    assert sorted(r.ttot for r in histories.history_time_range(h, (2, 4)).collect()) == [2.0, 3.0, 4.0]
    assert histories.history_time_range(h, "all").count() == 5
    assert sorted(r.ttot for r in histories.history_resampling(h, 2.0).collect()) == [1.0, 3.0, 5.0]


def test_companion_changes_events(spark):
    stars = [star("s", float(t), 0, 1) for t in (1, 2, 3, 4)]
    bins = [binary("s", 2.0, 0, 1, 5), binary("s", 3.0, 0, 6, 1)]
    ev = {r.ttot: r.event for r in histories.companion_changes(_histories(spark, stars, bins)).collect()}
    assert ev == {2.0: "paired", 3.0: "exchanged", 4.0: "unpaired"}


def test_orbit_extent_caps_and_defaults(spark):
    stars = [star("s", 1.0, 0, 1), star("s", 1.0, 1, 3)]
    bins = [binary("s", 2.0, 0, 1, 2, a=9000.0), binary("s", 2.0, 1, 3, 4, a=float("nan"))]
    out = {r.name: (r.never_binary, r.extent_au)
           for r in histories.orbit_extent_per_star(_histories(spark, stars, bins)).collect()}
    assert out == {1: (False, 5000.0), 3: (False, 1.0)}


# --- geometry ---------------------------------------------------------------------


def test_member_orbits_example(spark):
    rows = [("s", 1.0, 1, 2, 30.0, 10.0, 4.0, 0.0, 0.0, 100.0, 0.3)]
    df = spark.createDataFrame(
        rows, "sim string, ttot double, name1 long, name2 long, m1 double, m2 double, rel_x1 double, "
        "rel_x2 double, rel_x3 double, a_au double, ecc double")
    r = geometry.binary_member_orbits(df).collect()[0]
    assert (r.pos1_1, r.pos2_1, r.a1_au, r.a2_au) == (-1.0, 3.0, 25.0, 75.0)


def test_keplerian_elements_recover_a_known_orbit(spark):
    # A circular orbit in the xy plane: r = 1e-3 pc, speed sqrt(G M / r).
    g, m, r = 4.302e-3, 10.0, 1e-3
    v = math.sqrt(g * m / r)
    rows = [("s", 1.0, 1, 2, 6.0, 4.0, r, 0.0, 0.0, 0.0, v, 0.0)]
    df = spark.createDataFrame(
        rows, "sim string, ttot double, name1 long, name2 long, m1 double, m2 double, rel_x1 double, "
        "rel_x2 double, rel_x3 double, rel_v1 double, rel_v2 double, rel_v3 double")
    e = geometry.keplerian_elements(df).collect()[0]
    assert abs(e.a_au - r * 206264.80624709636) < 1e-6 * e.a_au
    assert e.ecc_calc < 1e-9 and abs(e.inc) < 1e-9


def test_triples_grid_join_equals_brute_force(spark):
    rnd = random.Random(3)
    stars, bins = [], []
    for i in range(300):
        stars.append(star("s", 1.0, i, i + 1, mass=rnd.uniform(0.1, 5),
                          x=tuple(rnd.uniform(-2, 2) for _ in range(3)), v=tuple(rnd.gauss(0, 3) for _ in range(3))))
    for j in range(40):
        a = 10 ** rnd.uniform(0, 5.5)  # 1 au to about 3e5 au: search radii span five decades
        bins.append(binary("s", 1.0, j, 10_000 + 2 * j, 10_001 + 2 * j, m1=rnd.uniform(1, 20), m2=rnd.uniform(1, 20),
                           a=a, cm=tuple(rnd.uniform(-2, 2) for _ in range(3)), cmv=tuple(rnd.gauss(0, 3) for _ in range(3))))
    bins.append(binary("s", 1.0, 99, 1, 2, a=-5.0))  # unbound pairs are skipped
    bins.append(binary("s", 1.0, 98, 3, 4, a=3e5, cm=(0.0, 0.0, 0.0)))  # members that are listed as stars too
    sdf = spark.createDataFrame(stars, STAR_COLS)
    bdf = spark.createDataFrame(bins, BIN_COLS)
    near, bound = Counter(), set()
    for b in bins:
        for s in stars if b[11] > 0 else []:
            d, speed = math.dist(s[7:10], b[13:16]), math.dist(s[10:13], b[16:19])
            if d <= 1000 * b[11] / 206264.80624709636 and s[4] not in (b[4], b[5]):
                near[b[6]] += 1
                m, m3 = b[9] + b[10], s[6]
                if d == 0 or 0.5 * m * m3 / (m + m3) * speed**2 - 4.302e-3 * m * m3 / d < 0:
                    bound.add((b[6], s[4]))
    triples = geometry.hierarchical_triples(sdf, bdf)
    found = [(r.cm_name, r.third_name) for r in triples.collect()]
    assert len(found) == len(bound) and set(found) == bound
    of_binary = Counter(b for b, _ in bound)
    multiples = {r.cm_name: (r.n_candidates, r.n_bound) for r in geometry.higher_order_multiples(sdf, bdf).collect()}
    assert multiples == {b: (n, of_binary[b]) for b, n in near.items() if n > 1}
    plan = triples._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_stars_around_binaries_are_counted_in_portions(spark, monkeypatch):
    monkeypatch.setattr(companions, "PORTION", 200)
    rnd = random.Random(5)
    stars = [star("s", 1.0, i, i + 1, x=tuple(rnd.gauss(0, 2) for _ in range(3)), v=(50.0, 0.0, 0.0)) for i in range(1500)]
    stars += [star("s", 1.0, 1500 + i, 1501 + i, x=(0.5, 0.5, 0.5), v=(0.0, 50.0, 0.0)) for i in range(300)]  # a pile
    stars.append(star("s", 1.0, 1800, 1801, x=(float("nan"),) * 3))  # a star without a position is near nothing
    bins = [binary("s", 1.0, j, 10_000 + 2 * j, 10_001 + 2 * j, a=10 ** rnd.uniform(2, 3.5), cm=tuple(rnd.gauss(0, 1) for _ in range(3)))
            for j in range(250)]
    within = {b[6]: sum(math.dist(s[7:10], b[13:16]) <= 1000 * b[11] / 206264.80624709636 for s in stars) for b in bins}
    found = geometry.higher_order_multiples(spark.createDataFrame(stars, STAR_COLS), spark.createDataFrame(bins, BIN_COLS)).collect()
    assert {r.cm_name: (r.n_candidates, r.n_bound) for r in found} == {b: (n, 0) for b, n in within.items() if n > 1}


def test_orbit_tracks_close_on_themselves(spark):
    g, m, r = 4.302e-3, 10.0, 1e-3
    v = math.sqrt(g * m / r) * 1.1
    rows = [("s", 1.0, 0, 1, 2, 6.0, 4.0, r, 0.0, 0.0, 0.0, v, 0.1)]
    df = spark.createDataFrame(
        rows, "sim string, ttot double, row_index long, name1 long, name2 long, m1 double, m2 double, "
        "rel_x1 double, rel_x2 double, rel_x3 double, rel_v1 double, rel_v2 double, rel_v3 double")
    pts = sorted(geometry.orbit_tracks(df, n=50).collect(), key=lambda p: p.k)
    assert len(pts) == 50
    assert abs(pts[0].x_rel - pts[-1].x_rel) < 1e-6 * abs(pts[0].x_rel)
    assert all(abs(p.x1 + 0.4 * p.x_rel) < 1e-9 * max(1.0, abs(p.x_rel)) for p in pts)


# --- distributions ------------------------------------------------------------------


def test_histogram_cells_add_up_and_edges_are_closed(spark):
    rows = [("s", 1.0, float(x), float(y)) for x, y in [(1, 1), (10, 10), (100, 100), (0, 5), (5, float("nan"))]]
    df = spark.createDataFrame(rows, "sim string, ttot double, a double, b double")
    out = distributions.density_histograms(df, {"p": ("a", "b", True, False)}).collect()
    cells = [r for r in out if r.ix is not None and r.iy is not None]
    assert sum(r.n for r in cells) == 3  # a <= 0 dropped on the log axis, NaN dropped
    assert max(r.ix for r in cells) == 100 and min(r.ix for r in cells) == 1
    assert sum(r.n for r in out if r.iy is None) == 3 and sum(r.n for r in out if r.ix is None) == 3


# --- logs ---------------------------------------------------------------------------------


def _lines(spark, rows):
    return spark.createDataFrame(rows, "sim string, path string, line_no long, line string")


def test_run_parameters_match_whole_keys(spark):
    lines = _lines(spark, [("s", "/r/N-run.inp.init", 1, " &IN RMIN=1.0, NFIX=1 /"),
                           ("s", "/r/N-run.inp.init", 2, " n = 59, N=66")])
    assert logs.run_parameters(lines, ["N"]).collect()[0].value == "59"
    with pytest.raises(Exception):
        logs.run_parameters(lines, ["KZ"]).collect()


def test_merger_restart_rollback_keeps_ties(spark):
    head = "TIME[NB] NAME(I1) NAME(I2) K*(I1) K*(I2) M(I1)[M*] M(I2)[M*]"
    rows = [("s", "/r/logs/coal.24.000", i, t) for i, t in enumerate(["a", "b", "c", "", head], start=1)]
    data = ["1.0 1 2 14 14 10 5", "2.0 3 4 1 1 1 1", "2.0 5 6 1 1 1 1", "1.5 7 8 1 1 1 1", "3.0 9 10 1 1 1 1"]
    rows += [("s", "/r/logs/coal.24.000", 6 + i, d) for i, d in enumerate(data)]
    rows += [("s", "/r/logs/N1k-1.out", 1, " PHYSICAL SCALING:  R* = 2.0  V* = 3.0  M* = 4.0  T* = 5.0")]
    ev = logs.merger_events(_lines(spark, rows)).collect()
    assert sorted(r.name1 for r in ev) == [1, 3, 5, 9]
    assert {r.name1: r.time_myr for r in ev}[9] == 15.0


def test_lagrangian_log_rejects_wrong_width(spark):
    rows = [("s", "/r/logs/lagr.7.000", 1, "h"), ("s", "/r/logs/lagr.7.000", 2, "h"),
            ("s", "/r/logs/lagr.7.000", 3, "1 2 3")]
    with pytest.raises(Exception, match="fields"):
        logs.lagr_rows(_lines(spark, rows)).collect()


# --- refresh -------------------------------------------------------------------------------


def test_changed_file_reasons(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 1, 1)
    catalog = spark.createDataFrame(
        [("s", "/a/x", t0), ("s", "/a/y", t0), ("s", "/a/z", t0)], "sim string, path string, mtime timestamp")
    manifest = spark.createDataFrame(
        [("p", "s", "/a/x", t0, "o", t0), ("p", "s", "/a/y", t0 - dt.timedelta(days=1), "o", t0),
         ("p", "s", "/gone", t0, "o", t0)],
        "product string, sim string, path string, mtime timestamp, options string, processed_at timestamp")
    got = {r.path: r.reason for r in rf.changed_files(catalog, manifest, ["p"]).collect()}
    assert got == {"/a/y": "modified", "/a/z": "new"}
    got = {r.path: r.reason for r in rf.changed_files(catalog, manifest, ["p"], options={"p": "o2"}).collect()}
    assert got["/a/x"] == "options"
    got = {r.path: r.reason for r in rf.changed_files(catalog, manifest, ["p"], force=True).collect()}
    assert got["/a/x"] == "forced"


def test_bytes_columns_are_decoded_and_trimmed(spark):
    from starframe.functions.columns import decode_bytes_columns

    df = spark.createDataFrame([(bytearray(b"  BH  "), 1)], "label binary, n int")
    assert decode_bytes_columns(df).collect()[0].label == "BH"


def test_header_unit_scales_take_the_first_step(spark):
    from starframe.operators.snapshots import header_unit_scales

    df = spark.createDataFrame(
        [("s", "/f", 2, 9.0, 9.0, 9.0, 9.0), ("s", "/f", 1, 2.0, 3.0, 0.5, 1.5)],
        "sim string, source_path string, step int, rbar double, vstar double, zmbar double, tscale double",
    )
    r = header_unit_scales(df).collect()[0]
    assert (r.r, r.v, r.m, r.t) == (2.0, 3.0, 0.5, 1.5)


def test_mass_segregation_ratio(spark):
    # Heavy star at the centre, three light ones outside: the inner regions are heavier than average.
    rows = [("s", 0.0, 0.0, i, m, r, 0.0, 0.0, r, 0.0, 0.0, 0.0, 0.5)
            for i, (r, m) in enumerate([(0.1, 4.0), (1.0, 1.0), (2.0, 1.0), (3.0, 1.0)])]
    df = spark.createDataFrame(
        rows,
        "sim string, ttot double, time_myr double, row_index long, mass double, x_pc double, y_pc double, "
        "z_pc double, r_pc double, v1 double, v2 double, v3 double, rc_pc double",
    )
    seg = {r.shell: r for r in profiles.mass_segregation(profiles.lagrangian_profile(df)).collect()}
    assert seg["100%"].segregation == 1.0 and seg["100%"].mean_mass == 7.0 / 4
    assert seg["10%"].avmass == 4.0 and abs(seg["10%"].segregation - 4.0 / 1.75) < 1e-12
