"""Approximate queries stay within their stated error against exact answers computed here."""

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from starframe import jobs
from starframe.operators.snapshots import SnapshotView
from starframe.sources.tables import Tables

from frames import data_root


def test_approx_radii_are_exact_or_near_fraction(spark):
    root = data_root("sf0.01")
    approx = {(r.sim, r.ttot, r.shell): r.r_approx for r in jobs.approx_lagrangian_radii(spark, root).collect()}
    exact = {
        (r.sim, r.ttot, r.shell): r.rlagr
        for r in jobs.current_mass_lagrangian_profile(spark, root).filter(F.col("shell").isin("10%", "50%", "90%")).collect()
    }
    assert approx.keys() == exact.keys()
    stars = SnapshotView(Tables(spark, root)).enriched_stars
    w = Window.partitionBy("sim", "ttot").orderBy("r_pc", "row_index").rowsBetween(Window.unboundedPreceding, 0)
    frac = stars.select(
        "sim", "ttot", "r_pc", (F.sum("mass").over(w) / F.sum("mass").over(Window.partitionBy("sim", "ttot"))).alias("f")
    ).collect()
    by_snap = {}
    for r in frac:
        by_snap.setdefault((r.sim, r.ttot), []).append((r.r_pc, r.f))
    for (sim, t, shell), r in approx.items():
        if r == exact[(sim, t, shell)]:
            continue
        f = float(shell.rstrip("%")) / 100
        assert any(abs(rr - r) == 0 and abs(ff - f) <= 0.01 + 1e-12 for rr, ff in by_snap[(sim, t)])


def test_approx_census_within_five_percent(spark):
    root = data_root("sf0.1")
    approx = {(r.sim, r.category): r.approx_pairs for r in jobs.approx_compact_census(spark, root).collect()}
    exact = {}
    for r in jobs.compact_binary_census(spark, root).collect():
        for c in ("gw_source", "pulsar", "xray_binary"):
            if r[c] > 0:
                exact[(r.sim, c)] = r[c]
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(1, math.ceil(0.05 * n))
