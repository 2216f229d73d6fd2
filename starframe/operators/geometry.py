"""Geometry: third bodies around binaries, binary orbits and galactic frames.

Stars around binaries are counted and tested in :mod:`starframe.operators.companions`.
All orbit formulas are native column arithmetic.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starframe import params
from starframe.functions.columns import cross3, dot3, finite, nan_to_null, norm3, on_grid, safe_div
from starframe.operators import companions

SNAP = ["sim", "ttot"]
BINARY_ROW = ["sim", "ttot", "cm_name", "name1", "name2"]

def _wanted_binaries(binaries: DataFrame, search_factor: float) -> DataFrame:
    """Binary rows with a finite orbit and the radius to search."""
    return binaries.filter(finite("a_au") & (F.col("a_au") > 0)).select(
        *BINARY_ROW, "row_index", "kw1", "kw2", "a_au", "ecc", (F.col("m1") + F.col("m2")).alias("bin_mass"),
        "cm_x1", "cm_x2", "cm_x3", "cm_v1", "cm_v2", "cm_v3",
        (F.lit(search_factor) * F.col("a_au") / F.lit(params.AU_PER_PC)).alias("radius_pc"),
    )


def _distance() -> Column:
    dx = [F.col(f"x{k}") - F.col(f"cm_x{k}") for k in (1, 2, 3)]
    return F.sqrt(dot3(dx, dx))


def hierarchical_triples(stars: DataFrame, binaries: DataFrame, search_factor: float = 1000.0) -> DataFrame:
    """Every (binary row, star) pair of a snapshot that is bound and within ``search_factor`` semi-major axes.

    Bound are pairs of negative energy or at distance zero. Stars named as a
    member are excluded. Returns the binary's identity and orbit, the star's
    name, mass and type, the distance and the energy (null at distance zero).
    """
    third = stars.select(
        *SNAP, F.col("name").alias("third_name"), F.col("kw").alias("third_kw"), F.col("mass").alias("third_mass"),
        "x1", "x2", "x3", "v1", "v2", "v3",
    )
    pairs = companions.slow_pairs(third, _wanted_binaries(binaries, search_factor)).withColumn("distance_pc", _distance()).filter(
        (F.col("third_name") != F.col("name1")) & (F.col("third_name") != F.col("name2")) & (F.col("distance_pc") <= F.col("radius_pc"))
    )
    dv = [F.col(f"v{k}") - F.col(f"cm_v{k}") for k in (1, 2, 3)]
    m_b, m_3 = F.col("bin_mass"), F.col("third_mass")
    mu = safe_div(m_b * m_3, m_b + m_3)
    energy = 0.5 * mu * dot3(dv, dv) - safe_div(F.lit(params.G_PC_KMS2_MSUN) * m_b * m_3, F.col("distance_pc"))
    found = pairs.withColumn("energy", F.when(F.col("distance_pc") > 0, nan_to_null(energy)))
    return found.filter((F.col("distance_pc") == 0) | (F.col("energy") < 0)).select(
        *BINARY_ROW, "row_index", "third_name", "distance_pc", "energy", "bin_mass", "third_mass", "a_au", "ecc", "kw1", "kw2", "third_kw"
    )


def higher_order_multiples(stars: DataFrame, binaries: DataFrame, search_factor: float = 1000.0) -> DataFrame:
    """Binary rows with more than one star within ``search_factor`` semi-major axes: how many, and how many are bound."""
    row, bins = [*BINARY_ROW, "row_index"], _wanted_binaries(binaries, search_factor)
    # Members that are listed as stars too were counted with the rest.
    members = bins.withColumn("name", F.explode(F.array_distinct(F.array("name1", "name2"))))
    own = members.join(stars.select(*SNAP, "name", "x1", "x2", "x3"), [*SNAP, "name"]).filter(_distance() <= F.col("radius_pc"))
    bound = hierarchical_triples(stars, binaries, search_factor)
    counts = (
        companions.stars_within(stars, bins, row)
        .join(own.groupBy(*row).agg(F.count(F.lit(1)).alias("_own")), row, "left")
        .join(bound.groupBy(*row).agg(F.count(F.lit(1)).alias("n_bound")), row, "left")
    )
    candidates = F.col("_n") - F.coalesce("_own", F.lit(0))
    return counts.select(*BINARY_ROW, candidates.alias("n_candidates"), F.coalesce("n_bound", F.lit(0)).alias("n_bound")).filter(
        "n_candidates > 1"
    )


# --- binary orbits ----------------------------------------------------------


def binary_member_orbits(binaries: DataFrame) -> DataFrame:
    """Member positions about the barycentre and member orbit sizes (zero when M = 0)."""
    m1, m2 = F.col("m1"), F.col("m2")
    m = m1 + m2
    ok = m != 0
    f1 = F.when(ok, -m2 / m).otherwise(F.lit(0.0))
    f2 = F.when(ok, m1 / m).otherwise(F.lit(0.0))
    return binaries.select(
        "sim", "ttot", "name1", "name2",
        *[(f1 * F.col(f"rel_x{k}")).alias(f"pos1_{k}") for k in (1, 2, 3)],
        *[(f2 * F.col(f"rel_x{k}")).alias(f"pos2_{k}") for k in (1, 2, 3)],
        F.when(ok, nan_to_null("a_au") * m2 / m).otherwise(F.lit(0.0)).alias("a1_au"),
        F.when(ok, nan_to_null("a_au") * m1 / m).otherwise(F.lit(0.0)).alias("a2_au"),
        "ecc",
    )


TWO_PI = 2.0 * math.pi
_TINY = 1e-14


def keplerian_elements(binaries: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Semi-major axis, eccentricity, inclination, node and periapsis from the relative state.

    ``keep`` names input columns carried through unchanged.
    """
    r = [F.col(f"rel_x{k}") for k in (1, 2, 3)]
    v = [F.col(f"rel_v{k}") for k in (1, 2, 3)]
    mu = F.lit(params.G_PC_KMS2_MSUN) * (F.col("m1") + F.col("m2"))
    h = cross3(r, v)
    s = binaries.select(
        "sim", "ttot", "name1", "name2", *keep,
        *[c.alias(f"_r{k}") for k, c in zip((1, 2, 3), r)],
        *[c.alias(f"_v{k}") for k, c in zip((1, 2, 3), v)],
        *[c.alias(f"_h{k}") for k, c in zip((1, 2, 3), h)],
        mu.alias("_mu"),
        F.coalesce(
            finite("rel_x1") & finite("rel_x2") & finite("rel_x3")
            & finite("rel_v1") & finite("rel_v2") & finite("rel_v3") & finite("m1") & finite("m2"),
            F.lit(False),
        ).alias("_finite"),
    )
    R = [F.col(f"_r{k}") for k in (1, 2, 3)]
    V = [F.col(f"_v{k}") for k in (1, 2, 3)]
    H = [F.col(f"_h{k}") for k in (1, 2, 3)]
    s = s.withColumns(
        {"_rn": F.sqrt(dot3(R, R)), "_hn": F.sqrt(dot3(H, H)), "_vv": dot3(V, V)}
    )
    vxh = cross3(V, H)
    mu_c, rn = F.col("_mu"), F.col("_rn")
    s = s.withColumns(
        {f"_e{k}": safe_div(vxh[k - 1], mu_c) - safe_div(R[k - 1], rn) for k in (1, 2, 3)}
    )
    E = [F.col(f"_e{k}") for k in (1, 2, 3)]
    # n = z x h = (-h_y, h_x, 0)
    s = s.withColumns(
        {
            "_n1": -H[1],
            "_n2": H[0],
            "_ecc": F.sqrt(dot3(E, E)),
        }
    ).withColumn("_nn", F.sqrt(F.col("_n1") * F.col("_n1") + F.col("_n2") * F.col("_n2")))
    nn, ecc = F.col("_nn"), F.col("_ecc")
    inc = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), safe_div(H[2], F.col("_hn")))))
    node = F.when(nn < _TINY, F.lit(0.0)).otherwise(F.pmod(F.atan2(F.col("_n2"), F.col("_n1")), F.lit(TWO_PI)))
    cos_w = safe_div(F.col("_n1") * E[0] + F.col("_n2") * E[1], nn * ecc)
    w = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cos_w)))
    w = F.when(E[2] < 0, F.lit(TWO_PI) - w).otherwise(w)
    peri = F.when((ecc < _TINY) | (nn < _TINY), F.lit(0.0)).otherwise(w)
    a_au = F.lit(params.AU_PER_PC) * safe_div(F.lit(1.0), 2.0 / rn - safe_div(F.col("_vv"), mu_c))
    ok = F.col("_finite") & (rn > 0) & (F.col("_hn") > 0) & (mu_c != 0)
    out = s.select(
        "sim", "ttot", "name1", "name2", *keep,
        F.when(ok, nan_to_null(a_au)).alias("a_au"),
        F.when(ok, nan_to_null(ecc)).alias("ecc_calc"),
        F.when(ok, nan_to_null(inc)).alias("inc"),
        F.when(ok, nan_to_null(node)).alias("node"),
        F.when(ok, nan_to_null(F.pmod(peri, F.lit(TWO_PI)))).alias("periapsis"),
    )
    return out


def orbit_tracks(binaries: DataFrame, n: int = 600) -> DataFrame:
    """``n`` points of each bound binary's relative orbit and member orbits, on the xy plane."""
    el = keplerian_elements(binaries, keep=("m1", "m2"))
    bound = el.filter((F.col("ecc_calc") >= 0) & (F.col("ecc_calc") < 1) & (F.col("a_au") > 0))
    k = F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("k")
    pts = bound.select("*", k)
    nu = F.lit(TWO_PI) * F.col("k") / F.lit(float(n - 1))
    a, e = F.col("a_au"), F.col("ecc_calc")
    r = a * (1.0 - e * e) / (1.0 + e * F.cos(nu))
    px, py = r * F.cos(nu), r * F.sin(nu)
    # Rz(node) Rx(inc) Rz(periapsis) applied to (px, py, 0); only x and y are kept.
    cO, sO = F.cos("node"), F.sin("node")
    ci = F.cos("inc")
    cw, sw = F.cos("periapsis"), F.sin("periapsis")
    x1 = cw * px - sw * py
    y1 = sw * px + cw * py
    # Rx(inc): (x1, y1*ci, y1*si); Rz(node): x = cO*x - sO*y
    y2 = y1 * ci
    x_rel = cO * x1 - sO * y2
    y_rel = sO * x1 + cO * y2
    m1, m2 = F.col("m1"), F.col("m2")
    m = m1 + m2
    f1 = F.when(m != 0, -m2 / m).otherwise(F.lit(0.0))
    f2 = F.when(m != 0, m1 / m).otherwise(F.lit(0.0))
    pts = pts.withColumns({"x_rel": x_rel, "y_rel": y_rel})
    return pts.select(
        "sim", "ttot", "name1", "name2", F.col("k").cast("int").alias("k"),
        "x_rel", "y_rel",
        (f1 * F.col("x_rel")).alias("x1"),
        (f1 * F.col("y_rel")).alias("y1"),
        (f2 * F.col("x_rel")).alias("x2"),
        (f2 * F.col("y_rel")).alias("y2"),
    )


# --- galactic frame -------------------------------------------------------


def orbital_frame_positions(enriched_stars: DataFrame) -> DataFrame:
    """Star positions on the cluster's radial, tangential and normal galactic axes.

    The basis comes from the snapshot's galactic position and velocity that
    every star row carries; snapshots with a degenerate frame are skipped.
    """
    rg = [F.col(f"rg{k}") for k in (1, 2, 3)]
    vg = [F.col(f"vg{k}") for k in (1, 2, 3)]
    lv = cross3(rg, vg)
    s = enriched_stars.withColumns(
        {"_rgn": F.sqrt(dot3(rg, rg)), "_l1": lv[0], "_l2": lv[1], "_l3": lv[2]}
    ).withColumn("_ln", norm3("_l1", "_l2", "_l3"))
    ok = F.lit(True)
    for c in [*rg, *vg]:
        ok = ok & finite(c)
    ok = ok & (F.col("_rgn") > 0) & (F.col("_ln") > 0) & finite("_rgn") & finite("_ln")
    s = s.filter(F.coalesce(ok, F.lit(False)))
    e_r = [c / F.col("_rgn") for c in rg]
    e_l = [F.col(f"_l{k}") / F.col("_ln") for k in (1, 2, 3)]
    e_t = cross3(e_l, e_r)
    p = [F.col("x_pc"), F.col("y_pc"), F.col("z_pc")]
    return s.select(
        "sim", "ttot", "name",
        dot3(p, e_r).alias("radial"),
        dot3(p, e_t).alias("tangential"),
        dot3(p, e_l).alias("normal"),
    )


def galactic_orbit_candidates(scalars: DataFrame, catalog: DataFrame, grid_step: float | None = 1.0) -> DataFrame:
    """Header rows of kept files on the time grid, reduced to the orbit columns."""
    kept = catalog.select("sim", F.col("path").alias("source_path"))
    return scalars.join(kept, ["sim", "source_path"], "left_semi").filter(on_grid("ttot", grid_step)).select(
        "sim", "ttot", "tscale", "rg1", "rg2", "rg3", "vg1", "vg2", "vg3", "source_path", "file_time", "step"
    )


def galactic_orbit_track(candidates: DataFrame) -> DataFrame:
    """One orbit point per snapshot time: the earliest copy wins; repeats are counted."""
    rank = F.struct("file_time", "source_path", "step")
    vals = F.struct("tscale", "rg1", "rg2", "rg3", "vg1", "vg2", "vg3", "source_path", "step")
    agg = candidates.groupBy(*SNAP).agg(
        F.min_by(vals, rank).alias("w"), F.count(F.lit(1)).alias("n_copies")
    )
    return agg.select(
        *SNAP,
        (F.col("ttot") * nan_to_null(F.col("w.tscale"))).alias("time_myr"),
        *[F.col(f"w.{c}").alias(c) for c in ("rg1", "rg2", "rg3", "vg1", "vg2", "vg3", "source_path", "step")],
        "n_copies",
    )
