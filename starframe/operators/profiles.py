"""Current-mass Lagrangian profiles: statistics inside enclosed-mass spheres.

For each snapshot, stars are ordered by distance from the density centre
(ties by ``row_index``). The region of fraction ``f`` runs up to the first
star whose cumulative mass reaches ``f`` times the total. A star belongs to
region ``f`` exactly when the mass strictly inside it is below ``f * total``,
so each star is given its innermost region, the moments are summed per
(snapshot, region) and running sums over the 18 regions give the cumulative
spheres. No star is copied once per region.

The cumulative mass is computed per radius bucket: buckets are narrow bins of
log radius (a monotone function of the sort key), bucket mass totals give
exact offsets, and a window then only sorts one bucket. A snapshot of any
size is therefore never sorted in a single task, and no extra pass is needed
to find bucket edges.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starframe import params
from starframe.functions.columns import safe_div

SNAP = ["sim", "ttot"]

# Radius buckets per factor of two in radius (1/16 octave wide).
BUCKETS_PER_OCTAVE = 16
# Bucket of stars exactly at the density centre (below every other bucket).
CENTRE_BUCKET = -(2**30)

STAT_COLUMNS = [
    "rlagr", "nshell", "avmass", "vx", "vy", "vz", "v", "vr", "vt", "vrot",
    "sigma2", "sigma_r2", "sigma_t2",
]

# Mass-weighted moments summed per region.
_MOMENTS = ["n", "m", "mvx", "mvy", "mvz", "mspeed", "mvr", "mvt", "mvrot", "mv2", "mvr2"]


def radius_bucket(r: str | Column = "r_pc") -> Column:
    """A bucket number that never decreases with radius: bins of 1/16 octave in log radius."""
    c = F.col(r) if isinstance(r, str) else r
    return F.when(c > 0, F.floor(F.log2(c) * BUCKETS_PER_OCTAVE)).otherwise(F.lit(CENTRE_BUCKET)).cast("long")


def snapshot_totals(stars: DataFrame) -> DataFrame:
    """Per snapshot: star count, total mass, bulk velocity and physical time.

    A snapshot whose total mass is not positive raises an error.
    """
    agg = stars.groupBy(*SNAP).agg(
        F.count(F.lit(1)).alias("n_stars"),
        F.sum("mass").alias("m_total"),
        F.sum(F.col("mass") * F.col("v1")).alias("_p1"),
        F.sum(F.col("mass") * F.col("v2")).alias("_p2"),
        F.sum(F.col("mass") * F.col("v3")).alias("_p3"),
        F.first("time_myr", ignorenulls=True).alias("time_myr"),
    )
    m_tot = F.when(
        F.col("m_total") > 0, F.col("m_total")
    ).otherwise(
        F.raise_error(
            F.format_string("snapshot %s at t=%s has total star mass <= 0", F.col("sim"), F.col("ttot").cast("string"))
        )
    )
    return agg.select(
        *SNAP,
        "n_stars",
        "time_myr",
        m_tot.alias("m_total"),
        safe_div("_p1", "m_total").alias("vb1"),
        safe_div("_p2", "m_total").alias("vb2"),
        safe_div("_p3", "m_total").alias("vb3"),
    )


def star_kinematics(stars: DataFrame, totals: DataFrame) -> DataFrame:
    """Velocities relative to the bulk motion, with radial, tangential and rotational parts."""
    return _with_kinematics(stars.drop("time_myr").join(totals, SNAP, "inner"))


_MOMENT_SQL = {
    "m": "mass",
    "mvx": "mass * u1",
    "mvy": "mass * u2",
    "mvz": "mass * u3",
    "mspeed": "mass * sqrt(_v2)",
    "mvr": "mass * _vr",
    "mvt": "mass * _vt",
    "mvrot": "mass * _vrot",
    "mv2": "mass * _v2",
    "mvr2": "mass * _vr * _vr",
}


def _moments(weight: Column | None = None) -> list[Column]:
    """Sums of the region moments, optionally restricted by a boolean ``weight``."""
    if weight is None:
        return [
            F.expr("CAST(count(1) AS BIGINT)").alias("n"),
            *[F.expr(f"sum({e})").alias(name) for name, e in _MOMENT_SQL.items()],
            F.expr("max(r_pc)").alias("rmax"),
        ]
    return [
        F.sum(F.when(weight, F.lit(1)).otherwise(F.lit(0))).cast("long").alias("n"),
        *[F.sum(F.when(weight, F.expr(e))).alias(name) for name, e in _MOMENT_SQL.items()],
        F.max(F.when(weight, F.col("r_pc"))).alias("rmax"),
    ]


_FINISH_SQL = {
    "rlagr": "rmax",
    "nshell": "n",
    "avmass": "try_divide(m, CAST(n AS DOUBLE))",
    "vx": "try_divide(mvx, m)",
    "vy": "try_divide(mvy, m)",
    "vz": "try_divide(mvz, m)",
    "v": "try_divide(mspeed, m)",
    "vr": "try_divide(mvr, m)",
    "vt": "try_divide(mvt, m)",
    "vrot": "try_divide(mvrot, m)",
    "sigma2": "greatest(try_divide(mv2, m) - (pow(try_divide(mvx, m), 2) + pow(try_divide(mvy, m), 2)"
    " + pow(try_divide(mvz, m), 2)), 0D)",
    "sigma_r2": "greatest(try_divide(mvr2, m) - pow(try_divide(mvr, m), 2), 0D)",
}
_FINISH_SQL["sigma_t2"] = f"greatest(({_FINISH_SQL['sigma2']}) - ({_FINISH_SQL['sigma_r2']}), 0D)"


def finish_statistics(df: DataFrame) -> DataFrame:
    """The thirteen statistics from summed moments; an empty region gives nshell 0 and nulls."""
    df = df.withColumn("n", F.expr("CAST(coalesce(n, 0) AS BIGINT)"))
    return df.withColumns(
        {
            k: F.expr(v if k == "nshell" else f"CASE WHEN n <> 0 THEN {v} END")
            for k, v in _FINISH_SQL.items()
        }
    )


_SUMMED = ["m", "mvx", "mvy", "mvz", "mspeed", "mvr", "mvt", "mvrot", "mv2", "mvr2"]


def _cumulative_slots_sql(n_shells: int) -> str:
    """For k = 0..n_shells: moments summed over slots <= k (the core slot n_shells on its own)."""
    sel = f"filter(slots, s -> CASE WHEN k = {n_shells} THEN s.slot = {n_shells} ELSE s.slot <= k END)"
    fields = ["'slot', k", f"'n', aggregate({sel}, 0L, (a, s) -> a + s.n)"]
    fields += [f"'{c}', aggregate({sel}, 0D, (a, s) -> a + coalesce(s.{c}, 0D))" for c in _SUMMED]
    fields.append(f"'rmax', array_max(transform({sel}, s -> s.rmax))")
    return f"transform(sequence(0, {n_shells}), k -> named_struct({', '.join(fields)}))"


def _with_kinematics(s: DataFrame) -> DataFrame:
    """Velocities relative to ``vb1..3`` with radial, tangential and rotational parts."""
    u = [F.col(f"v{k}") - F.col(f"vb{k}") for k in (1, 2, 3)]
    s = s.withColumns({"u1": u[0], "u2": u[1], "u3": u[2]})
    x, y, z = F.col("x_pc"), F.col("y_pc"), F.col("z_pc")
    u1, u2, u3 = F.col("u1"), F.col("u2"), F.col("u3")
    r = F.col("r_pc")
    v2 = u1 * u1 + u2 * u2 + u3 * u3
    hx, hy, hz = y * u3 - z * u2, z * u1 - x * u3, x * u2 - y * u1
    vr = F.when(r > 0, (x * u1 + y * u2 + z * u3) / r).otherwise(F.lit(0.0))
    vrot = F.when(r > 0, F.sqrt(hx * hx + hy * hy + hz * hz) / r).otherwise(F.lit(0.0))
    s = s.withColumns({"_v2": v2, "_vr": vr, "_vrot": vrot})
    return s.withColumn("_vt", F.sqrt(F.greatest(F.col("_v2") - F.col("_vr") * F.col("_vr"), F.lit(0.0))))


def lagrangian_profile(stars: DataFrame, core: Column | None = None) -> DataFrame:
    """Per snapshot, 18 enclosed-mass regions and the core (``r_pc <= rc_pc``): 19 rows.

    ``stars`` are star rows in use with ``x_pc``.. ``r_pc``, ``v1..3``,
    ``mass``, ``row_index``, ``rc_pc`` and ``time_myr``. Two passes over the
    stars: a partial aggregation per (snapshot, radius bucket) gives bucket
    offsets, total mass and bulk velocity; the second pass shuffles rows by
    bucket, takes the running mass inside each bucket, adds its offset,
    assigns shells and sums the moments per shell. The 19 cumulative
    regions are then formed from at most 19 shell rows per snapshot.
    """
    n_shells = len(params.LAGR_FRACTIONS)
    stars = stars.select(
        *SNAP, "time_myr", "row_index", "mass", "x_pc", "y_pc", "z_pc", "r_pc", "v1", "v2", "v3", "rc_pc"
    ).withColumn("_bucket", radius_bucket())
    keys = [*SNAP, "_bucket"]
    per_bucket = stars.groupBy(*keys).agg(
        F.sum("mass").alias("_bm"),
        F.sum(F.col("mass") * F.col("v1")).alias("_p1"),
        F.sum(F.col("mass") * F.col("v2")).alias("_p2"),
        F.sum(F.col("mass") * F.col("v3")).alias("_p3"),
    )
    snap_w = Window.partitionBy(*SNAP)
    before = Window.partitionBy(*SNAP).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("_bm").over(snap_w)
    checked_total = F.when(total > 0, total).otherwise(
        F.raise_error(
            F.format_string("snapshot %s at t=%s has total star mass <= 0", F.col("sim"), F.col("ttot").cast("string"))
        )
    )
    info = per_bucket.select(
        *keys,
        F.coalesce(F.sum("_bm").over(before), F.lit(0.0)).alias("_offset"),
        checked_total.alias("m_total"),
        *[safe_div(F.sum(f"_p{k}").over(snap_w), total).alias(f"vb{k}") for k in (1, 2, 3)],
    )
    # Second pass: running mass inside each bucket, spread by the whole bucket key.
    local = Window.partitionBy("_spread", *keys).orderBy("r_pc", "row_index").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        stars.withColumn("_spread", F.xxhash64(*keys))
        .repartition("_spread")
        .withColumn("_local", F.coalesce(F.sum("mass").over(local), F.lit(0.0)))
        .drop("_spread")
        .join(info, keys, "inner")
    )
    thresholds = F.array(*[F.lit(f) * F.col("m_total") for f in params.LAGR_FRACTIONS])
    inside = F.col("_offset") + F.col("_local")
    reached = F.size(F.filter(thresholds, lambda th: th <= inside))
    # Massless stars beyond the one that completes the total mass lie in no shell.
    shell_idx = F.when((reached < n_shells) | (F.col("mass") > 0), F.least(reached, F.lit(n_shells - 1)))
    kin = _with_kinematics(ranked.withColumn("shell_idx", shell_idx))
    in_core = core if core is not None else (F.col("r_pc") <= F.col("rc_pc"))
    # Each star counts in its innermost shell and, when inside the core, once more as the core.
    slots = F.array_compact(F.array(F.col("shell_idx"), F.when(in_core, F.lit(n_shells))))
    per_slot = (
        kin.withColumn("slot", F.explode(slots))
        .groupBy(*SNAP, "slot")
        .agg(*_moments(), F.first("time_myr", ignorenulls=True).alias("time_myr"))
    )
    fields = ["slot", "n", *_SUMMED, "rmax"]
    per_snap = per_slot.groupBy(*SNAP).agg(
        F.first("time_myr", ignorenulls=True).alias("time_myr"),
        F.collect_list(F.struct(*fields)).alias("slots"),
    )
    cum = per_snap.select(*SNAP, "time_myr", F.inline(F.expr(_cumulative_slots_sql(n_shells))))
    labels = F.array(*[F.lit(s) for s in (*params.SHELL_LABELS, params.CORE_SHELL)])
    out = finish_statistics(cum).withColumn("shell", F.element_at(labels, F.col("slot") + 1))
    return out.select(*SNAP, "time_myr", "shell", *STAT_COLUMNS)


def every_snapshot(profile: DataFrame, headers: DataFrame, shells: tuple[str, ...] = (*params.SHELL_LABELS, params.CORE_SHELL)) -> DataFrame:
    """The profile with rows for snapshots without stars too: ``nshell`` 0 and nulls in every shell."""
    wanted = headers.select(*SNAP, "time_myr", F.explode(F.array(*[F.lit(s) for s in shells])).alias("shell"))
    counts = [c for c in profile.columns if c == "nshell"]
    return wanted.join(profile.drop("time_myr"), [*SNAP, "shell"], "left").fillna(0, counts).select(profile.columns)


#: Variances and the dispersions that are their roots.
DISPERSIONS = {"sigma2": "sigma", "sigma_r2": "sigma_r", "sigma_t2": "sigma_t"}


def profile_long(profile: DataFrame, floor: float = 1e-9) -> DataFrame:
    """One row per snapshot, shell and metric, with dispersion rows; values below ``floor`` in size are 0."""
    value = {c: F.when(F.abs(c) < floor, F.lit(0.0)).otherwise(F.col(c).cast("double")) for c in STAT_COLUMNS}
    value |= {root: F.sqrt(value[square]) for square, root in DISPERSIONS.items()}
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), v.alias("value")) for m, v in value.items()])
    return profile.select(*SNAP, "time_myr", "shell", F.inline(rows))


def profile_log_comparison(profile: DataFrame, log: DataFrame) -> DataFrame:
    """The profile in long form beside the run's own log at the same N-body time (null where the log has none)."""
    logged = log.select("sim", F.col("time_nb").alias("ttot"), "metric", "shell", F.col("value").alias("log_value"))
    own = profile_long(profile).withColumnRenamed("value", "snapshot_value")
    return own.join(logged, [*SNAP, "metric", "shell"], "left").select(
        *SNAP, "time_myr", "metric", "shell", "snapshot_value", "log_value"
    )


def region_statistics(stars: DataFrame, predicate: Column | Callable[[DataFrame], Column]) -> DataFrame:
    """The thirteen statistics for a caller-chosen subset of each snapshot's stars.

    Velocities are taken relative to the bulk motion of all stars of the
    snapshot; an empty region gives ``nshell`` 0 and nulls.
    """
    totals = snapshot_totals(stars)
    kin = star_kinematics(stars, totals)
    pred = predicate(kin) if callable(predicate) else predicate
    # Every snapshot has stars, so the grouped sums already hold one row per snapshot.
    sums = kin.groupBy(*SNAP).agg(*_moments(pred))
    return finish_statistics(sums).select(*SNAP, *STAT_COLUMNS)


def shell_suffix(label: str) -> str:
    """A column-name suffix for a shell label: '0.1%' -> 'p0_1', '50%' -> 'p50', '<RC' -> 'rc'."""
    if label == params.CORE_SHELL:
        return "rc"
    return "p" + label.rstrip("%").replace(".", "_")


def profile_wide(profile: DataFrame) -> DataFrame:
    """One row per snapshot, one column per statistic and shell (``rlagr_p50``, ``nshell_rc``...).

    Built by conditional aggregation over the 19 known shells, so no pivot
    values are collected first: 2 + 13 x 19 columns.
    """
    shells = list(params.SHELL_LABELS) + [params.CORE_SHELL]
    aggs = [
        F.max(F.when(F.col("shell") == s, F.col(c))).alias(f"{c}_{shell_suffix(s)}")
        for c in STAT_COLUMNS
        for s in shells
    ]
    return profile.groupBy(*SNAP).agg(F.first("time_myr", ignorenulls=True).alias("time_myr"), *aggs)


def mass_radii(stars: DataFrame, fractions=(0.1, 0.5, 0.9)) -> DataFrame:
    """Mass radii at a few fractions for monitoring, without the full statistics.

    Bucket mass totals (radius buckets as in the profile) locate the bucket
    holding each boundary; only stars of those buckets are sorted, so the
    cost is one aggregation plus a small window. The radius returned is the
    exact boundary star's.
    """
    totals = stars.groupBy(*SNAP).agg(F.sum("mass").alias("m_total"))
    s = stars.select(*SNAP, "mass", "r_pc", "row_index").withColumn("_bucket", radius_bucket())
    per_bucket = s.groupBy(*SNAP, "_bucket").agg(F.sum("mass").alias("_bm"))
    w = Window.partitionBy(*SNAP).orderBy("_bucket")
    per_bucket = per_bucket.withColumn(
        "_before", F.coalesce(F.sum("_bm").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ).withColumn("_through", F.col("_before") + F.col("_bm"))
    fr = F.array(*[F.struct(F.lit(f).alias("f"), F.lit(params.shell_label(f)).alias("shell")) for f in fractions])
    targets = totals.select(*SNAP, "m_total", F.explode(fr).alias("t")).select(
        *SNAP, "m_total", F.col("t.f").alias("f"), F.col("t.shell").alias("shell")
    )
    # The boundary bucket: the first whose cumulative mass reaches f * total, else the last.
    cand = targets.join(per_bucket, SNAP, "inner").withColumn(
        "_reach", F.col("_through") >= F.col("f") * F.col("m_total")
    )
    chosen = cand.groupBy(*SNAP, "shell", "f", "m_total").agg(
        F.coalesce(F.min(F.when(F.col("_reach"), F.col("_bucket"))), F.max("_bucket")).alias("_bucket")
    ).join(per_bucket.select(*SNAP, "_bucket", "_before"), [*SNAP, "_bucket"], "inner")
    local = s.join(chosen, [*SNAP, "_bucket"], "inner")
    order = Window.partitionBy(*SNAP, "shell").orderBy("r_pc", "row_index").rowsBetween(Window.unboundedPreceding, 0)
    local = local.withColumn("_cum", F.col("_before") + F.sum("mass").over(order))
    return local.groupBy(*SNAP, "shell").agg(
        F.coalesce(
            F.min_by("r_pc", F.when(F.col("_cum") >= F.col("f") * F.col("m_total"), F.struct("r_pc", "row_index"))),
            F.max("r_pc"),
        ).alias("r_approx")
    )


def mass_segregation(profile: DataFrame) -> DataFrame:
    """Mean stellar mass inside each region relative to the whole cluster's mean mass.

    A ratio above one in the inner shells means heavy stars have sunk to the
    centre. Computed from the 19 profile rows of each snapshot.
    """
    whole = F.max(F.when(F.col("shell") == params.SHELL_LABELS[-1], F.col("avmass"))).over(Window.partitionBy(*SNAP))
    return profile.select(
        *SNAP, "time_myr", "shell", "nshell", "avmass", whole.alias("mean_mass")
    ).withColumn("segregation", safe_div("avmass", "mean_mass"))
