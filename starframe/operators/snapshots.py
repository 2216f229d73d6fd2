"""Snapshots in use and their enriched star and binary rows.

A snapshot is the key ``(sim, ttot)``. The same time can appear in several
files (restarts, bad copies) or twice in one file; exactly one header row
wins: the file with the greatest ``file_time`` (ties: greatest path), and in
it the lowest step. Star and binary rows count only when they come from that
winning file and step. The winner is chosen with a grouped ``max_by`` (a
partial aggregation), so a time with many copies never lands in one task.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starframe import params
from starframe.functions.columns import (
    binding_energy_nb,
    finite,
    kw_label_verbose,
    nan_to_null,
    norm3,
    on_grid,
    pair_hi,
    pair_key,
    pair_label,
    pair_lo,
    safe_div,
    tau_gw_myr,
)
from starframe.params import DEFAULTS, Thresholds
from starframe.sources.catalog import snapshot_catalog
from starframe.sources.logs import initial_star_counts
from starframe.sources.tables import SCHEMAS, Tables

SNAP = ["sim", "ttot"]
SOURCE = ["sim", "source_path", "step"]

_HEADER_VALUES = [f.name for f in SCHEMAS["snap_scalars"].fields if f.name not in ("sim", "ttot")]


def winning_headers(scalars: DataFrame, catalog: DataFrame, grid_step: float | None = 1.0) -> DataFrame:
    """One raw header row per (sim, ttot) from kept files, the winning copy only."""
    kept = catalog.select("sim", F.col("path").alias("source_path"))
    rows = scalars.join(kept, ["sim", "source_path"], "left_semi").filter(on_grid("ttot", grid_step))
    rank = F.struct(F.col("file_time"), F.col("source_path"), (-F.col("step")).alias("neg_step"))
    best = rows.groupBy(*SNAP).agg(
        F.max_by(F.struct(*[F.col(c) for c in _HEADER_VALUES]), rank).alias("h"),
        F.count(F.lit(1)).alias("n_copies"),
    )
    return best.select(*SNAP, "h.*", "n_copies")


def enrich_headers(headers: DataFrame) -> DataFrame:
    """Physical time, speed of light in N-body units, density centre and core radius in pc."""
    v = {c: nan_to_null(c) for c in ("tscale", "vstar", "rbar", "rdens1", "rdens2", "rdens3", "rc")}
    n, ns, nb = (nan_to_null(c) for c in ("n", "n_single", "n_binary"))
    return headers.select(
        "*",
        (F.col("ttot") * v["tscale"]).alias("time_myr"),
        safe_div(F.lit(3e5), v["vstar"]).alias("clight"),
        (v["rdens1"] * v["rbar"]).alias("rdens_pc1"),
        (v["rdens2"] * v["rbar"]).alias("rdens_pc2"),
        (v["rdens3"] * v["rbar"]).alias("rdens_pc3"),
        (v["rc"] * v["rbar"]).alias("rc_pc"),
        F.coalesce(ns + 2.0 * nb == n, F.lit(False)).alias("counts_match"),
    )


HEADER_ENRICHMENT_COLUMNS = [
    "sim", "ttot", "source_path", "step", "time_myr", "clight",
    "rdens_pc1", "rdens_pc2", "rdens_pc3", "rc_pc",
    "rbar", "vstar", "zmbar", "tscale", "t_over_tcr0", "counts_match",
]

# Header columns carried onto star and binary rows.
_CONTEXT = [
    "time_myr", "t_over_tcr0", "rbar", "zmbar", "tscale", "vstar",
    "rdens_pc1", "rdens_pc2", "rdens_pc3", "rc_pc",
    "rg1", "rg2", "rg3", "vg1", "vg2", "vg3",
]


def rows_in_use(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Rows of the winning file and step of each snapshot, with the header's context.

    The header side has one row per snapshot; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles both sides on
    the source key otherwise.
    """
    ctx = headers.select(*SOURCE, *_CONTEXT)
    return rows.join(ctx, SOURCE, "inner")


def enrich_stars(stars: DataFrame, n0: DataFrame | None = None, t: Thresholds = DEFAULTS) -> DataFrame:
    """Centred position, radius, speed, relaxation time, type label and notable-star tags."""
    x = F.col("x1") - F.col("rdens_pc1")
    y = F.col("x2") - F.col("rdens_pc2")
    z = F.col("x3") - F.col("rdens_pc3")
    out = stars.withColumns({"x_pc": x, "y_pc": y, "z_pc": z})
    out = out.withColumns(
        {
            "r_pc": nan_to_null(norm3("x_pc", "y_pc", "z_pc")),
            "speed_kms": nan_to_null(norm3("v1", "v2", "v3")),
            "stellar_type": kw_label_verbose("kw"),
        }
    )
    if n0 is not None:
        out = out.join(n0, "sim", "left")
    else:
        out = out.withColumn("n0", F.lit(None).cast("double"))
    n0c = F.col("n0")
    trh = safe_div(0.1 * n0c, F.when(0.4 * n0c > 0, F.log(0.4 * n0c)))
    mass = nan_to_null("mass")
    out = out.withColumns(
        {
            "t_over_trh0": nan_to_null(safe_div(F.col("t_over_tcr0"), trh)),
            "is_imbh": F.coalesce(
                (F.col("kw") == params.KW_BH) & mass.between(*t.imbh_mass), F.lit(False)
            ),
            "is_ns": F.coalesce(F.col("kw") == params.KW_NS, F.lit(False)),
            "is_fast_halo": F.coalesce(
                (F.col("r_pc") > t.fast_halo_radius_pc) & (F.col("speed_kms") > t.fast_halo_speed_kms),
                F.lit(False),
            ),
        }
    )
    return out.withColumn("is_notable", F.col("is_imbh") | F.col("is_ns") | F.col("is_fast_halo"))


STAR_ENRICHMENT_COLUMNS = [
    "sim", "ttot", "name", "kw", "mass", "time_myr", "t_over_trh0",
    "x_pc", "y_pc", "z_pc", "r_pc", "speed_kms", "stellar_type",
    "is_imbh", "is_ns", "is_fast_halo", "is_notable",
]


def remnant_display(stars: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Display luminosity and temperature: neutron stars and black holes made visible."""
    remnant = F.col("kw").isin(params.KW_NS, params.KW_BH)
    lo, hi = t.teff_display
    return stars.withColumns(
        {
            "lum_display": F.when(remnant, F.lit(t.remnant_lum_factor * t.lum_floor)).otherwise(F.col("lum")),
            "teff_display": F.when(
                remnant, F.when(F.col("teff").isNotNull(), F.least(F.greatest("teff", F.lit(lo)), F.lit(hi)))
            ).otherwise(F.col("teff")),
        }
    )


def enrich_binaries(binaries: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Pair identity, masses, type labels, pericentre, radii sum, binding energy, hardness, GW time."""
    m1, m2 = nan_to_null("m1"), nan_to_null("m2")
    a, e = nan_to_null("a_au"), nan_to_null("ecc")
    out = binaries.withColumns(
        {
            "lo_name": pair_lo(),
            "hi_name": pair_hi(),
            "primary_mass": F.greatest(m1, m2),
            "secondary_mass": F.least(m1, m2),
            "total_mass": m1 + m2,
            "primary_kw": F.greatest("kw1", "kw2"),
            "secondary_kw": F.least("kw1", "kw2"),
            "stellar_type": pair_label("kw1", "kw2"),
            "peri_au": a * (1.0 - e),
            "radius_sum_rsun": nan_to_null("radius1") + nan_to_null("radius2"),
            "ebind_nb": binding_energy_nb("m1", "m2", "a_au", "zmbar", "rbar"),
            "tau_gw_myr": tau_gw_myr("a_au", "ecc", "m1", "m2"),
        }
    )
    return out.withColumns(
        {
            "a_au": a,
            "ecc": e,
            "pair_key": pair_key(),
            "mass_ratio": F.when(
                F.col("primary_mass") != 0, F.col("secondary_mass") / F.col("primary_mass")
            ),
            "radius_sum_au": F.col("radius_sum_rsun") * F.lit(params.AU_PER_RSUN),
            "is_hard": F.coalesce(F.col("ebind_nb") / F.lit(t.eclose) >= 1.0, F.lit(False)),
        }
    )


BINARY_ENRICHMENT_COLUMNS = [
    "sim", "ttot", "name1", "name2", "lo_name", "hi_name", "pair_key",
    "primary_mass", "secondary_mass", "total_mass", "mass_ratio",
    "primary_kw", "secondary_kw", "stellar_type", "a_au", "ecc", "peri_au",
    "radius_sum_rsun", "radius_sum_au", "ebind_nb", "is_hard", "tau_gw_myr",
]


class SnapshotView:
    """All derived snapshot tables of one archive, built lazily and shared.

    Every property is a lazy DataFrame; nothing is computed until an action.
    ``grid_step`` is the sampling step applied to snapshot times (1.0 by
    default; ``None`` keeps every time).
    """

    def __init__(
        self, tables: Tables, t: Thresholds = DEFAULTS, grid_step: float | None = 1.0, materialize: bool = False
    ):
        self.tables = tables
        self.t = t
        self.grid_step = grid_step
        self.materialize = materialize

    @cached_property
    def catalog(self) -> DataFrame:
        return snapshot_catalog(
            self.tables.files, self.t.wait_hours, self.t.sample_every, self.t.exclude_bad
        )

    @cached_property
    def headers(self) -> DataFrame:
        """Enriched winning header rows: one per snapshot in use.

        The table has one row per snapshot and feeds every star and binary
        join. With ``materialize=True`` it is written once to the shared
        checkpoint folder and read from there, which spares long jobs that use
        it many times the work behind it.
        """
        h = enrich_headers(winning_headers(self.tables.scalars, self.catalog, self.grid_step))
        if self.materialize:
            from starframe.plans.store import stored_copy

            h = stored_copy(h)
        return h

    @cached_property
    def n0(self) -> DataFrame:
        return initial_star_counts(self.tables.logs, fail_missing=False)

    @cached_property
    def stars(self) -> DataFrame:
        """Star rows in use with the header context (no derived columns)."""
        return rows_in_use(self.tables.singles, self.headers)

    @cached_property
    def binaries(self) -> DataFrame:
        return rows_in_use(self.tables.binaries, self.headers)

    @cached_property
    def triples(self) -> DataFrame:
        return rows_in_use(self.tables.triples, self.headers)

    @cached_property
    def positioned_stars(self) -> DataFrame:
        """Star rows in use with position relative to the density centre and its radius only."""
        x = [F.col(f"x{k}") - F.col(f"rdens_pc{k}") for k in (1, 2, 3)]
        return self.stars.select(
            "*",
            x[0].alias("x_pc"),
            x[1].alias("y_pc"),
            x[2].alias("z_pc"),
            nan_to_null(F.sqrt(x[0] * x[0] + x[1] * x[1] + x[2] * x[2])).alias("r_pc"),
        )

    @cached_property
    def display_stars(self) -> DataFrame:
        """Positioned star rows with display luminosity and temperature (for diagrams)."""
        return remnant_display(self.positioned_stars, self.t)

    @cached_property
    def enriched_stars(self) -> DataFrame:
        """Star rows with positions, tags and display values (relaxation time left null)."""
        return remnant_display(enrich_stars(self.stars, None, self.t), self.t)

    @cached_property
    def enriched_stars_with_n0(self) -> DataFrame:
        """As :attr:`enriched_stars`, with the relaxation time from each run's initial star count."""
        return remnant_display(enrich_stars(self.stars, self.n0, self.t), self.t)

    @cached_property
    def enriched_binaries(self) -> DataFrame:
        b = enrich_binaries(self.binaries, self.t)
        x = F.col("cm_x1") - F.col("rdens_pc1")
        y = F.col("cm_x2") - F.col("rdens_pc2")
        z = F.col("cm_x3") - F.col("rdens_pc3")
        return b.withColumns({"x_pc": x, "r_pc": nan_to_null(F.sqrt(x * x + y * y + z * z))})


def bulk_velocity(stars: DataFrame, key: list[str] | None = None, threshold: float = 1.0) -> DataFrame:
    """Mass-weighted mean velocity per snapshot (or per ``key``), flagged above ``threshold`` km/s."""
    key = key or SNAP
    m = nan_to_null("mass")
    agg = stars.groupBy(*key).agg(
        F.sum(m).alias("_m"),
        F.sum(m * F.col("v1")).alias("_p1"),
        F.sum(m * F.col("v2")).alias("_p2"),
        F.sum(m * F.col("v3")).alias("_p3"),
    )
    tot = F.when(F.col("_m") != 0, F.col("_m"))
    out = agg.select(
        *key,
        (F.col("_p1") / tot).alias("vbulk1"),
        (F.col("_p2") / tot).alias("vbulk2"),
        (F.col("_p3") / tot).alias("vbulk3"),
    ).withColumn("vbulk", norm3("vbulk1", "vbulk2", "vbulk3"))
    return out.withColumn("flagged", F.col("vbulk") > threshold)


def snapshot_slice(view: SnapshotView, sim: str, ttot: float) -> DataFrame:
    """Stars and binaries of one run at one exact time, with header count checks."""
    at = (F.col("sim") == sim) & (F.col("ttot") == F.lit(float(ttot)))
    head = view.headers.filter(at)
    stars = view.stars.filter(at).select(
        *SNAP, F.lit("single").alias("kind"), F.col("name").alias("name1"), F.lit(None).cast("long").alias("name2")
    )
    bins = view.binaries.filter(at).select(*SNAP, F.lit("binary").alias("kind"), "name1", "name2")
    rows = stars.unionByName(bins)
    counts = rows.groupBy(*SNAP).agg(
        F.count_if(F.col("kind") == "single").alias("_ns"),
        F.count_if(F.col("kind") == "binary").alias("_nb"),
    )
    present = F.lit(True)
    for c in ("n", "n_single", "n_binary", "n_merger"):
        present = present & finite(c)
    checks = head.join(counts, SNAP, "left").select(
        *SNAP,
        present.alias("header_valid"),
        F.coalesce(
            (F.col("n_single") == F.col("_ns")) & (F.col("n_binary") == F.col("_nb")), F.lit(False)
        ).alias("counts_match"),
    )
    return rows.join(checks, SNAP, "inner").select("kind", "name1", "name2", "header_valid", "counts_match")


def table_union(frames: dict[str, list[DataFrame]]) -> dict[str, DataFrame]:
    """Bag union of several snapshot table sets, by column name, missing columns null."""
    out: dict[str, DataFrame] = {}
    for name, dfs in frames.items():
        dfs = [d for d in dfs if d is not None]
        if not dfs:
            continue
        acc = dfs[0]
        for d in dfs[1:]:
            acc = acc.unionByName(d, allowMissingColumns=True)
        out[name] = acc
    return out


def union_counts(unioned: dict[str, DataFrame]) -> DataFrame:
    """One row per unioned table: its row count and number of columns."""
    parts = [
        df.groupBy().agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns")
        )
        for name, df in unioned.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def time_grid_sampling(
    scalars: DataFrame, catalog: DataFrame, step: float | None = 1.0, skip_until: float | None = None
) -> DataFrame:
    """Distinct snapshot times of kept files on the sampling grid, with how many sources hold each."""
    kept = catalog.select("sim", F.col("path").alias("source_path"))
    rows = scalars.join(kept, ["sim", "source_path"], "left_semi").filter(on_grid("ttot", step))
    if skip_until is not None:
        rows = rows.filter(F.col("ttot") >= F.lit(float(skip_until)))
    return rows.groupBy(*SNAP).agg(
        F.count_distinct("source_path", "step").alias("n_sources")
    )


def header_unit_scales(scalars: DataFrame) -> DataFrame:
    """Unit scales of each snapshot file from its first header row (lowest step).

    ``r`` pc per length unit, ``v`` km/s per velocity unit, ``m`` mean mass
    and ``t`` Myr per time unit: an alternative to the output-log scales when
    a run's logs are missing.
    """
    first = scalars.groupBy("sim", "source_path").agg(
        F.min_by(F.struct("rbar", "vstar", "zmbar", "tscale"), "step").alias("h")
    )
    return first.select(
        "sim",
        "source_path",
        F.col("h.rbar").alias("r"),
        F.col("h.vstar").alias("v"),
        F.col("h.zmbar").alias("m"),
        F.col("h.tscale").alias("t"),
    )


# Canonical row order of each product, for sorted writes and readable output.
CANONICAL_ORDER = {
    "binaries_with_stellar_type": ["sim", "ttot", "name1", "name2"],
    "b_type_binaries": ["sim", "ttot", "name1", "name2"],
    "compact_binary_hits": ["sim", "ttot", "category", "lo_name", "hi_name"],
    "compact_binary_lifetimes": ["sim", "first_ttot", "lo_name", "hi_name"],
    "current_mass_lagrangian_profile": ["sim", "ttot"],
}


def canonical_order(df: DataFrame, product: str, within_partitions: bool = False) -> DataFrame:
    """Sort a product by its canonical key: globally, or only inside partitions before a write."""
    keys = CANONICAL_ORDER[product]
    return df.sortWithinPartitions(*keys) if within_partitions else df.orderBy(*keys)
