"""Per-star histories: one row per tracked star and snapshot time.

A history joins a star's own rows to the binary rows naming it as either
member. Instead of one join per star, every star and every binary member
becomes a row keyed by ``(sim, name, ttot)``; after one shuffle on
``(sim, name)`` the aggregation per time and the window per star both reuse
that partitioning, so any number of stars costs one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starframe.functions.columns import is_compact, nan_to_null, norm3, tau_gw_myr
from starframe.params import DEFAULTS, Thresholds

STAR = ["sim", "name"]
KEY = ["sim", "name", "ttot"]

HISTORY_COLUMNS = [
    "sim", "name", "ttot", "time_myr", "state", "kw", "mass", "companion_name",
    "cm_name", "a_au", "ecc", "partner_mass",
]

# Provenance of each history row (the file and step it came from).
_SOURCE = ["source_path", "file_time", "step"]


def _member_rows(binaries: DataFrame) -> DataFrame:
    """Each binary row twice, once per member, with the partner's name and mass."""
    def member(slot: int, me: str, other: str, m_me: str, m_other: str, kw_me: str):
        return F.struct(
            F.col(me).alias("name"),
            F.lit(slot).alias("slot"),
            F.col(other).alias("companion_name"),
            F.col(m_me).alias("mass"),
            F.col(m_other).alias("partner_mass"),
            F.col(kw_me).alias("kw"),
        )

    members = F.array(
        member(1, "name1", "name2", "m1", "m2", "kw1"),
        member(2, "name2", "name1", "m2", "m1", "kw2"),
    )
    cols = ["sim", "ttot", "time_myr", "row_index", "cm_name", "a_au", "ecc", *_SOURCE]
    extra = [c for c in ("cm_x1", "cm_x2", "cm_x3", "cm_v1", "cm_v2", "cm_v3", "m1", "m2") if c in binaries.columns]
    return binaries.select(*cols, *extra, F.inline(members))


def particle_histories(
    stars: DataFrame,
    binaries: DataFrame,
    names: DataFrame | None = None,
    with_source: bool = False,
    with_geometry: bool = False,
    every_name: bool = False,
) -> DataFrame:
    """History rows of every tracked star (all stars with a star row, or ``names``).

    With ``every_name`` members that have no star row at any time keep their
    rows too, and ``has_star`` says which rows come from one; the rows of a
    snapshot then depend on nothing outside it.

    ``stars`` and ``binaries`` are rows of the winning file and step of each
    snapshot (with ``time_myr``). ``names`` is an optional ``(sim, name)``
    list. A binary row naming the star as member 1 beats one naming it as
    member 2, then the lowest ``row_index``; a star listed as both members
    gives one row.
    """
    geo_star = ["x1", "x2", "x3", "v1", "v2", "v3"] if with_geometry else []
    geo_bin = ["cm_x1", "cm_x2", "cm_x3", "cm_v1", "cm_v2", "cm_v3", "m1", "m2"] if with_geometry else []
    s = stars.select(
        "sim", "name", "ttot", "time_myr",
        F.lit(True).alias("is_star"),
        F.struct("row_index").alias("s_order"),
        F.struct("kw", "mass", *_SOURCE, *geo_star).alias("s"),
        F.lit(None).cast("struct<slot:int,row_index:long>").alias("b_order"),
        F.lit(None).alias("b"),
    )
    m = _member_rows(binaries)
    b_struct = F.struct(
        "kw", "mass", "companion_name", "cm_name", "a_au", "ecc", "partner_mass", *_SOURCE, *geo_bin
    )
    b = m.select(
        "sim", "name", "ttot", "time_myr",
        F.lit(False).alias("is_star"),
        F.lit(None).cast("struct<row_index:long>").alias("s_order"),
        F.lit(None).alias("s"),
        F.struct("slot", "row_index").alias("b_order"),
        b_struct.alias("b"),
    )
    s = s.withColumn("b", F.lit(None).cast(b.schema["b"].dataType))
    b = b.withColumn("s", F.lit(None).cast(s.schema["s"].dataType))
    rows = s.unionByName(b)
    if names is not None:
        rows = rows.join(names.select(*STAR).distinct(), STAR, "left_semi")
    # One shuffle on the star; the per-time aggregation and the per-star window reuse it.
    rows = rows.repartition(*STAR)
    per_time = rows.groupBy(*KEY).agg(
        F.first("time_myr", ignorenulls=True).alias("time_myr"),
        F.min_by("s", "s_order").alias("s"),
        F.min_by("b", "b_order").alias("b"),
        F.max(F.col("is_star").cast("int")).alias("has_star"),
    )
    if names is None and not every_name:
        tracked = F.max("has_star").over(Window.partitionBy(*STAR))
        per_time = per_time.withColumn("_tracked", tracked).filter(F.col("_tracked") == 1).drop("_tracked")
    binary = F.col("b").isNotNull()
    has_s = F.col("s").isNotNull()

    def src(field: str):
        return F.when(has_s, F.col(f"s.{field}")).otherwise(F.col(f"b.{field}"))
    out = per_time.select(
        *KEY,
        "time_myr",
        F.when(binary, F.lit("binary")).otherwise(F.lit("single")).alias("state"),
        F.coalesce(F.col("s.kw"), F.col("b.kw")).alias("kw"),
        F.when(F.col("s").isNotNull(), F.col("s.mass")).otherwise(F.col("b.mass")).alias("mass"),
        F.col("b.companion_name").alias("companion_name"),
        F.col("b.cm_name").alias("cm_name"),
        F.col("b.a_au").alias("a_au"),
        F.col("b.ecc").alias("ecc"),
        F.col("b.partner_mass").alias("partner_mass"),
        *([src(c).alias(c) for c in _SOURCE] if with_source else []),
        *([F.col("s").alias("_s"), F.col("b").alias("_b")] if with_geometry else []),
        *(["has_star"] if every_name else []),
    )
    return out


def history_store_write(histories: DataFrame, path: str) -> None:
    """Store histories in files that each hold a range of stars, and list the ranges.

    Spark sizes the ranges by the data. All rows of a star lie in one file.
    """
    rows = histories.repartitionByRange(*STAR).sortWithinPartitions(*KEY)
    rows.write.mode("errorifexists").parquet(f"{path}/rows")
    stored = histories.sparkSession.read.schema(histories.schema).parquet(f"{path}/rows")
    star = F.struct(*STAR)
    ranges = stored.groupBy(F.col("_metadata.file_name").alias("file")).agg(F.min(star).alias("first"), F.max(star).alias("last"))
    ranges.write.mode("errorifexists").parquet(f"{path}/ranges")


def history_store_lookup(spark, path: str, sim: str, name: int, schema: T.StructType) -> DataFrame:
    """One star's stored history, read from the one file whose range holds it; an unknown star gives an empty table."""
    star = F.struct(F.lit(sim).alias("sim"), F.lit(int(name)).cast("long").alias("name"))
    files = spark.read.parquet(f"{path}/ranges").filter((F.col("first") <= star) & (F.col("last") >= star)).select("file").collect()
    if not files:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*[f"{path}/rows/{r.file}" for r in files])
    return rows.filter((F.col("sim") == F.lit(sim)) & (F.col("name") == F.lit(int(name)).cast("long")))


def particle_summary(histories: DataFrame) -> DataFrame:
    """Per star: counts, time range, first and last mass, types in order of first appearance."""
    state, weighed = F.col("state"), F.struct("ttot", "mass")
    per_type = histories.groupBy(*STAR, "kw").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(state == "single").alias("_single"), F.count_if(state == "binary").alias("_binary"),
        F.min("time_myr").alias("_from"), F.max("time_myr").alias("_to"), F.min(weighed).alias("_first"), F.max(weighed).alias("_last"),
    )
    appeared = F.array_sort(F.collect_list(F.when(F.col("kw").isNotNull(), F.struct(F.col("_first.ttot").alias("t"), "kw"))))
    return per_type.groupBy(*STAR).agg(
        F.sum("_n").alias("n_snapshots"),
        F.min("_from").alias("first_time_myr"),
        F.max("_to").alias("last_time_myr"),
        F.sum("_single").alias("single_count"),
        F.sum("_binary").alias("binary_count"),
        F.min("_first")["mass"].alias("initial_mass"),
        F.max("_last")["mass"].alias("final_mass"),
        F.transform(appeared, lambda x: x["kw"]).alias("stellar_types"),
    )


def remnant_formation(histories: DataFrame) -> DataFrame:
    """One row whenever a star's type becomes that of a white dwarf, neutron star or black hole.

    With the state before, what became of its companion, and whether the star
    is still there at the run's last time. A star's first row never counts.
    """
    star = Window.partitionBy(*STAR)
    before = lambda c: F.lag(c).over(star.orderBy("ttot"))
    moved = histories.withColumns(
        {"prev_ttot": before("ttot"), "prev_kw": before("kw"), "prev_mass": before("mass"), "old_companion": before("companion_name"),
         "last_ttot": F.max("ttot").over(star)}
    )
    formed = moved.filter(
        is_compact("kw") & F.col("prev_ttot").isNotNull() & ~F.col("kw").eqNullSafe(F.col("prev_kw"))
    )
    old, new = F.col("old_companion"), F.col("companion_name")
    outcome = (
        F.when(old.isNull() & new.isNull(), "single").when(old.isNull(), "gained").when(new.isNull(), "lost")
        .when(old == new, "kept").otherwise("exchanged")
    )
    ends = histories.groupBy("sim").agg(F.max("ttot").alias("_end"))
    return formed.join(ends, "sim").select(
        *KEY, "time_myr", "kw", "mass", "prev_ttot", "prev_kw", "prev_mass", "old_companion", new.alias("new_companion"),
        outcome.alias("binary_outcome"), "last_ttot", (F.col("last_ttot") == F.col("_end")).alias("retained"),
    )


def history_state_view(histories_geo: DataFrame, headers: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Per history row: binary flag, effective position, pericentre, centre-of-mass speed, GW time.

    ``histories_geo`` comes from :func:`particle_histories` with
    ``with_geometry=True``; ``headers`` give each snapshot's density centre.
    """
    centre = headers.select("sim", "ttot", "rdens_pc1", "rdens_pc2", "rdens_pc3")
    h = histories_geo.join(centre, ["sim", "ttot"], "left")
    binary = F.col("state") == "binary"
    s, b = F.col("_s"), F.col("_b")

    def eff(k: int):
        return F.when(binary, b[f"cm_x{k}"]).otherwise(s[f"x{k}"]) - F.col(f"rdens_pc{k}")

    tau = tau_gw_myr(b["a_au"], b["ecc"], b["m1"], b["m2"])
    return h.select(
        *KEY,
        binary.alias("is_binary"),
        nan_to_null(eff(1)).alias("eff_x"),
        nan_to_null(eff(2)).alias("eff_y"),
        nan_to_null(eff(3)).alias("eff_z"),
        F.when(binary, nan_to_null(b["a_au"]) * (1.0 - nan_to_null(b["ecc"]))).alias("peri_au"),
        nan_to_null(
            F.when(binary, norm3(b["cm_v1"], b["cm_v2"], b["cm_v3"])).otherwise(norm3(s["v1"], s["v2"], s["v3"]))
        ).alias("cm_speed"),
        F.when(binary & (tau < t.history_tau_null_myr), tau).alias("tau_gw_myr"),
    )


def orbit_extent_per_star(histories: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Per star: never in a binary, and the widest orbit capped at 5000 au (1 by default)."""
    binary = F.col("state") == "binary"
    agg = histories.groupBy(*STAR).agg(
        (~F.bool_or(binary)).alias("never_binary"),
        F.max(F.when(binary, nan_to_null("a_au"))).alias("_amax"),
    )
    return agg.select(
        *STAR,
        "never_binary",
        F.when(F.col("never_binary") | F.col("_amax").isNull(), F.lit(1.0))
        .otherwise(F.least(F.col("_amax"), F.lit(t.orbit_extent_cap_au)))
        .alias("extent_au"),
    )


def nearest_snapshot(histories: DataFrame, t: float) -> DataFrame:
    """Per star, the history row closest to time ``t``; a tie goes to the earlier time."""
    dist = F.abs(F.col("ttot") - F.lit(float(t)))
    return histories.groupBy(*STAR).agg(
        F.min_by(F.struct("ttot", "state"), F.struct(dist, F.col("ttot"))).alias("r")
    ).select(*STAR, "r.ttot", "r.state")


def history_time_range(histories: DataFrame, window: tuple[float, float] | str = (2.0, 4.0)) -> DataFrame:
    """History rows with ``t0 <= ttot <= t1``, or every row for ``'all'``."""
    if window == "all":
        return histories
    t0, t1 = window
    return histories.filter(F.col("ttot").between(float(t0), float(t1)))


def history_resampling(histories: DataFrame, step: float = 1.0, tol: float = 1e-9) -> DataFrame:
    """At most one row per grid interval: the first row at or after each ``t_min + k*step``."""
    per_star = Window.partitionBy(*STAR)
    ordered = per_star.orderBy("ttot")
    t_min = F.min("ttot").over(per_star)
    g = F.floor((F.col("ttot") - t_min) / F.lit(float(step)) + F.lit(tol))
    out = histories.withColumn("_g", g).withColumn("_prev", F.lag("_g").over(ordered))
    return out.filter(F.col("_prev").isNull() | (F.col("_g") > F.col("_prev"))).drop("_g", "_prev")


def lost_star_cutoff(stars: DataFrame, binaries: DataFrame, catalog: DataFrame, max_missing: int = 5) -> DataFrame:
    """Where each history ends: the first file ordinal after ``max_missing`` consecutive absences.

    Only names, times and files are read: how many times of a file list a
    star says both where it is present and how many history rows the file
    gives.
    """
    files = catalog.select("sim", F.col("path").alias("source_path"), "file_ordinal")
    listed = stars.select(*KEY, "source_path", F.lit(True).alias("_star")).unionByName(
        _member_rows(binaries).select(*KEY, "source_path", F.lit(False).alias("_star"))
    )
    present = (
        listed.join(files, ["sim", "source_path"]).repartition(*STAR)
        .groupBy(*KEY, "file_ordinal").agg(F.max("_star").alias("_star"))
        .groupBy(*STAR, "file_ordinal").agg(F.count(F.lit(1)).alias("_rows"), F.max("_star").alias("_star"))
    )
    star, ordinal = Window.partitionBy(*STAR), F.col("file_ordinal")
    before = F.coalesce(F.lag("file_ordinal").over(star.orderBy("file_ordinal")), F.lit(0))
    gaps = present.withColumn("_gap", F.when(ordinal - before > max_missing, before + max_missing))
    n_files = catalog.groupBy("sim").agg(F.max("file_ordinal").alias("_files"))
    last = F.max("file_ordinal").over(star)
    ended = gaps.withColumns({"_first_gap": F.min("_gap").over(star), "_last": last, "_tracked": F.max("_star").over(star)}).join(n_files, "sim")
    cutoff = F.least("_first_gap", F.when(F.col("_files") - F.col("_last") >= max_missing, F.col("_last") + max_missing))
    return (
        ended.filter("_tracked").withColumn("cutoff_ordinal", cutoff.cast("long"))
        .groupBy(*STAR, "cutoff_ordinal")
        .agg(F.coalesce(F.sum(F.when(F.col("cutoff_ordinal").isNull() | (ordinal < F.col("cutoff_ordinal")), F.col("_rows"))), F.lit(0)).alias("n_rows_kept"))
    )


def companion_changes(histories: DataFrame) -> DataFrame:
    """Rows where the companion differs from the previous row's: paired, unpaired or exchanged."""
    w = Window.partitionBy(*STAR).orderBy("ttot")
    out = histories.select(
        *KEY,
        "companion_name",
        F.lag("companion_name").over(w).alias("old_companion"),
        F.row_number().over(w).alias("_rn"),
    ).filter((F.col("_rn") > 1) & ~F.col("companion_name").eqNullSafe(F.col("old_companion")))
    event = (
        F.when(F.col("old_companion").isNull(), F.lit("paired"))
        .when(F.col("companion_name").isNull(), F.lit("unpaired"))
        .otherwise(F.lit("exchanged"))
    )
    return out.select(*KEY, event.alias("event"), "old_companion", F.col("companion_name").alias("new_companion"))


def escaper_census(headers: DataFrame, stars: DataFrame, binaries: DataFrame) -> DataFrame:
    """Per snapshot after a run's first: stars lost since the previous time, their mass, and newcomers.

    Each name's presence is turned into a run of snapshot ordinals; a name
    present at ordinal i and not at i+1 is lost at i+1, and a name present
    at i and not at i-1 is new at i. One window per star does the work.
    """
    times = headers.select("sim", "ttot").distinct()
    tw = Window.partitionBy("sim").orderBy("ttot")
    times = times.select(
        "sim",
        "ttot",
        F.row_number().over(tw).alias("ord"),
        F.lag("ttot").over(tw).alias("prev_ttot"),
        F.lead("ttot").over(tw).isNull().alias("_last"),
    )
    s = stars.select("sim", "ttot", "name", F.lit(0).alias("_src"), F.col("row_index"), F.col("mass"))
    m = _member_rows(binaries).select("sim", "ttot", "name", F.lit(1).alias("_src"), "row_index", "mass")
    # One shuffle on the star: the per-time aggregation and the per-star window both reuse it.
    pres = (
        s.unionByName(m)
        .repartition("sim", "name")
        .groupBy("sim", "ttot", "name")
        .agg(F.min_by("mass", F.struct("_src", "row_index")).alias("mass"))
        .join(times.select("sim", "ttot", "ord", "_last"), ["sim", "ttot"], "inner")
    )
    w = Window.partitionBy("sim", "name").orderBy("ord")
    marks = pres.withColumns(
        {"_next": F.lead("ord").over(w), "_prev": F.lag("ord").over(w)}
    )
    lost = ~F.col("_last") & (F.col("_next").isNull() | (F.col("_next") != F.col("ord") + 1))
    new = (F.col("ord") > 1) & (F.col("_prev").isNull() | (F.col("_prev") != F.col("ord") - 1))
    # Each presence run end is a loss at the next time and each run start is a newcomer: one aggregation.
    changes = F.array_compact(
        F.array(
            F.when(lost, F.struct((F.col("ord") + 1).alias("ord"), F.lit(True).alias("lost"), nan_to_null("mass").alias("mass"))),
            F.when(new, F.struct(F.col("ord").alias("ord"), F.lit(False).alias("lost"), F.lit(None).cast("double").alias("mass"))),
        )
    )
    counts = (
        marks.select("sim", F.inline(changes))
        .groupBy("sim", "ord")
        .agg(
            F.count_if("lost").alias("n_lost"),
            F.sum(F.when(F.col("lost"), F.col("mass"))).alias("mass_lost"),
            F.count_if(~F.col("lost")).alias("n_new"),
        )
    )
    out = times.filter(F.col("ord") > 1).join(counts, ["sim", "ord"], "left")
    return out.select(
        "sim",
        "ttot",
        "prev_ttot",
        F.coalesce("n_lost", F.lit(0)).cast("long").alias("n_lost"),
        F.coalesce("mass_lost", F.lit(0.0)).alias("mass_lost"),
        F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new"),
    )


def last_times(rows: DataFrame) -> DataFrame:
    """Each tracked star's largest time in history rows of every name, its ``mark``."""
    return rows.groupBy(*STAR).agg(F.max("ttot").alias("mark"), F.max("has_star").alias("_star")).filter("_star = 1").drop("_star")


def stars_with_ids(names: Sequence[tuple[str, int]], spark) -> DataFrame:
    """A ``(sim, name)`` list as a DataFrame."""
    return spark.createDataFrame(list(names), "sim string, name long")

