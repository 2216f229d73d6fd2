"""Binary populations: type selections, primordial pairs, B-type and compact binaries.

Every operator takes binary rows in use (one per bound pair per snapshot,
with ``time_myr`` from the header) and works on the unordered pair
``(lo_name, hi_name)``, so a swap of member order between snapshots never
splits a pair. Counting distinct pairs is a two-phase aggregation: pairs are
de-duplicated map-side before the shuffle, so a run with many sightings of
one pair never sends them all to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starframe import params
from starframe.functions.components import connected_components
from starframe.functions.columns import (
    is_compact,
    kw_label,
    nan_to_null,
    pair_hi,
    pair_key,
    pair_label,
    pair_lo,
    safe_div,
)
from starframe.params import DEFAULTS, Thresholds

SNAP = ["sim", "ttot"]
PAIR = ["lo_name", "hi_name"]

CATEGORIES = ("gw_source", "pulsar", "xray_binary")

_LABEL_TO_KW = {name.lower(): kw for kw, name in params.STELLAR_TYPES.items()}


def resolve_stellar_type(stellar_type: str | None = None, kw: int | None = None) -> int:
    """The type code for exactly one of a label (any case) or a code; anything else is an error."""
    if (stellar_type is None) == (kw is None):
        raise ValueError("give exactly one of stellar_type or kw")
    if stellar_type is not None:
        code = _LABEL_TO_KW.get(str(stellar_type).strip().lower())
        if code is None:
            raise ValueError(f"unknown stellar type label {stellar_type!r}")
        return code
    if int(kw) not in params.STELLAR_TYPES:
        raise ValueError(f"unknown stellar type code {kw!r}")
    return int(kw)


def binaries_with_stellar_type(
    binaries: DataFrame, stellar_type: str | None = None, kw: int | None = None
) -> DataFrame:
    """Binary rows in which either member has the requested type.

    The type is validated before any data is touched.
    """
    code = resolve_stellar_type(stellar_type, kw)
    return binaries.filter((F.col("kw1") == code) | (F.col("kw2") == code)).select(
        "sim", "ttot", "time_myr", "name1", "name2", "kw1", "kw2", "m1", "m2", "a_au", "ecc"
    )


# --- primordial pairs ------------------------------------------------------


def first_files(catalog: DataFrame) -> DataFrame:
    """``(sim, source_path)``: each run's kept file with the smallest name time (ties: path)."""
    return catalog.groupBy("sim").agg(
        F.min_by("path", F.struct("file_time", "path")).alias("source_path")
    )


def _time_zero_rows(raw_binaries: DataFrame, catalog: DataFrame) -> DataFrame:
    return raw_binaries.filter(F.col("ttot") == F.lit(0.0)).join(
        first_files(catalog), ["sim", "source_path"], "left_semi"
    )


def primordial_binaries(raw_binaries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pairs bound at time zero in each run's first file whose names differ by one."""
    rows = _time_zero_rows(raw_binaries, catalog).filter(
        F.abs(F.col("name1") - F.col("name2")) == 1
    )
    return (
        rows.select("sim", pair_lo().alias("lo_name"), pair_hi().alias("hi_name"))
        .distinct()
        .withColumns({"pair_key": pair_key(), "is_primordial": F.lit(True)})
    )


def primordial_errors(raw_binaries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Runs whose first kept file has no binary rows at time zero, with the reason."""
    has = _time_zero_rows(raw_binaries, catalog).select("sim").distinct()
    return (
        catalog.select("sim")
        .distinct()
        .join(has, "sim", "left_anti")
        .withColumn("error", F.lit("no binary rows at time 0.0 in the first kept file"))
    )


def with_primordial_flag(binaries: DataFrame, primordial: DataFrame) -> DataFrame:
    """Adds ``is_primordial``: the row's unordered pair is primordial in its run."""
    keys = primordial.select("sim", *PAIR, F.lit(True).alias("_prim")).distinct()
    out = binaries.withColumns({"lo_name": pair_lo(), "hi_name": pair_hi()})
    return out.join(keys, ["sim", *PAIR], "left").withColumn(
        "is_primordial", F.coalesce(F.col("_prim"), F.lit(False))
    ).drop("_prim")


def primordial_survival(headers: DataFrame, binaries: DataFrame, primordial: DataFrame) -> DataFrame:
    """Per snapshot: primordial pairs of the run, those still bound, and the fraction."""
    keys = primordial.select("sim", *PAIR).distinct()
    n_prim = keys.groupBy("sim").agg(F.count(F.lit(1)).alias("n_primordial"))
    present = (
        binaries.select(*SNAP, pair_lo().alias("lo_name"), pair_hi().alias("hi_name"))
        .distinct()
        .join(keys, ["sim", *PAIR], "left_semi")
        .groupBy(*SNAP)
        .agg(F.count(F.lit(1)).alias("n_bound"))
    )
    out = (
        headers.select(*SNAP)
        .join(n_prim, "sim", "left")
        .join(present, SNAP, "left")
        .select(
            *SNAP,
            F.coalesce("n_primordial", F.lit(0)).cast("long").alias("n_primordial"),
            F.coalesce("n_bound", F.lit(0)).cast("long").alias("n_bound"),
        )
    )
    return out.withColumn(
        "fraction",
        F.when(F.col("n_primordial") > 0, F.col("n_bound") / F.col("n_primordial")),
    )


# --- B-type binaries ------------------------------------------------------


def _is_b_type(kw: str, teff: str, mass: str, t: Thresholds) -> Column:
    te, m = nan_to_null(teff), nan_to_null(mass)
    return F.coalesce(
        (F.col(kw) == params.KW_MS) & te.between(*t.b_type_teff) & m.between(*t.b_type_mass),
        F.lit(False),
    )


def b_type_binaries(binaries: DataFrame, primordial: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Binary rows with a hot main-sequence (B-type) member, flagged when primordial."""
    flagged = binaries.withColumns(
        {
            "b_member1": _is_b_type("kw1", "teff1", "m1", t),
            "b_member2": _is_b_type("kw2", "teff2", "m2", t),
        }
    ).filter(F.col("b_member1") | F.col("b_member2"))
    flagged = flagged.withColumn(
        "n_b_members", F.col("b_member1").cast("int") + F.col("b_member2").cast("int")
    )
    out = with_primordial_flag(flagged, primordial).withColumn("pair_key", pair_key())
    return out.select(
        "sim", "ttot", "name1", "name2", "pair_key", "b_member1", "b_member2", "n_b_members", "is_primordial"
    )


# --- compact binaries -----------------------------------------------------


def compact_categories(kw1: str = "kw1", kw2: str = "kw2") -> Column:
    """The categories a pair of codes falls in (an array of zero to two names)."""
    a, b = F.col(kw1), F.col(kw2)
    bh, ns = params.KW_BH, params.KW_NS
    gw = ((a == bh) & (b == bh)) | ((a == bh) & (b == ns)) | ((a == ns) & (b == bh))
    pulsar = ((a == ns) | (b == ns)) & (a != bh) & (b != bh)
    xray = is_compact(a) != is_compact(b)
    return F.array_compact(
        F.array(
            F.when(gw, F.lit("gw_source")),
            F.when(pulsar, F.lit("pulsar")),
            F.when(xray, F.lit("xray_binary")),
        )
    )


def compact_binary_hits(binaries: DataFrame, keep_row_index: bool = False) -> DataFrame:
    """One row per binary row and compact category it matches."""
    extra = ["row_index"] if keep_row_index else []
    return binaries.select(
        "sim",
        "ttot",
        "time_myr",
        F.explode(compact_categories()).alias("category"),
        pair_lo().alias("lo_name"),
        pair_hi().alias("hi_name"),
        "kw1",
        "kw2",
        *extra,
    )


LIFETIME_COLUMNS = [
    "sim", "category", "lo_name", "hi_name", "first_ttot", "last_ttot",
    "first_time_myr", "last_time_myr", "first_kw1", "first_kw2", "last_kw1", "last_kw2",
    "first_stellar_type", "last_stellar_type", "n_seen",
]


def compact_binary_lifetimes(hits: DataFrame) -> DataFrame:
    """Per category and unordered pair: first and last sighting, types then, and count."""
    order_cols = [F.col("ttot")]
    if "row_index" in hits.columns:
        order_cols.append(F.col("row_index"))
    order = F.struct(*order_cols)
    seen = F.struct("ttot", "time_myr", "kw1", "kw2")
    agg = hits.groupBy("sim", "category", *PAIR).agg(
        F.min_by(seen, order).alias("f"),
        F.max_by(seen, order).alias("l"),
        F.count(F.lit(1)).alias("n_seen"),
    )
    return agg.select(
        "sim", "category", *PAIR,
        F.col("f.ttot").alias("first_ttot"),
        F.col("l.ttot").alias("last_ttot"),
        F.col("f.time_myr").alias("first_time_myr"),
        F.col("l.time_myr").alias("last_time_myr"),
        F.col("f.kw1").alias("first_kw1"),
        F.col("f.kw2").alias("first_kw2"),
        F.col("l.kw1").alias("last_kw1"),
        F.col("l.kw2").alias("last_kw2"),
        pair_label("f.kw1", "f.kw2").alias("first_stellar_type"),
        pair_label("l.kw1", "l.kw2").alias("last_stellar_type"),
        "n_seen",
    )


def merge_lifetimes(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two lifetime tables of disjoint sightings into one (used by streams)."""
    both = a.unionByName(b)
    f = F.struct("first_ttot", "first_time_myr", "first_kw1", "first_kw2", "first_stellar_type")
    last = F.struct("last_ttot", "last_time_myr", "last_kw1", "last_kw2", "last_stellar_type")
    agg = both.groupBy("sim", "category", *PAIR).agg(
        F.min_by(f, "first_ttot").alias("f"),
        F.max_by(last, "last_ttot").alias("l"),
        F.sum("n_seen").alias("n_seen"),
    )
    return agg.select("sim", "category", *PAIR, "f.*", "l.*", F.col("n_seen").cast("long"))


def compact_binary_census(headers: DataFrame, hits: DataFrame) -> DataFrame:
    """Per run: distinct pairs per category (0 when none), files and snapshots scanned, latest time."""
    pairs = hits.select("sim", "category", *PAIR).distinct()
    counts = pairs.groupBy("sim").agg(
        *[F.count_if(F.col("category") == c).alias(c) for c in CATEGORIES]
    )
    scanned = headers.groupBy("sim").agg(
        F.count_distinct("source_path").alias("n_files"),
        F.count_distinct("ttot").alias("n_snapshots"),
        F.max("ttot").alias("latest_ttot"),
    )
    out = scanned.join(counts, "sim", "left")
    return out.select(
        "sim",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in CATEGORIES],
        "n_files",
        "n_snapshots",
        "latest_ttot",
    )


def approx_compact_census(hits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct pairs per run and category (HyperLogLog++, about 1% error)."""
    key = F.xxhash64("lo_name", "hi_name")
    return hits.groupBy("sim", "category").agg(
        F.approx_count_distinct(key, rsd).cast("long").alias("approx_pairs")
    )


def gw_inspiral_candidates(enriched_binaries: DataFrame, cap_myr: float = params.GW_TAU_CAP_MYR) -> DataFrame:
    """BH-BH and BH-NS pairs with an inspiral time under the cap: the shortest, when, how often."""
    gw = F.array_contains(compact_categories(), "gw_source")
    rows = enriched_binaries.filter(gw & F.col("tau_gw_myr").isNotNull() & (F.col("tau_gw_myr") < cap_myr))
    return rows.groupBy("sim", *PAIR).agg(
        F.min("tau_gw_myr").alias("min_tau_gw_myr"),
        F.min_by("ttot", F.struct("tau_gw_myr", "ttot")).alias("ttot_at_min"),
        F.count(F.lit(1)).alias("n_rows"),
    )


# --- tags and censuses ----------------------------------------------------


def notable_binary_tags(binaries: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Eight astrophysical tags per binary row and their OR; null inputs make a tag false."""
    k1, k2 = F.col("kw1"), F.col("kw2")
    m1, m2 = nan_to_null("m1"), nan_to_null("m2")
    e = nan_to_null("ecc")
    bh, ns = params.KW_BH, params.KW_NS
    q = safe_div(F.least(m1, m2), F.greatest(m1, m2))
    both_bh = (k1 == bh) & (k2 == bh)
    cm = F.col("cm_kw") if "cm_kw" in binaries.columns else F.lit(None).cast("int")

    def tag(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    tags = {
        "imbh": tag(((k1 == bh) & m1.between(*t.imbh_mass)) | ((k2 == bh) & m2.between(*t.imbh_mass))),
        "extreme_q": tag(both_bh & (q < t.extreme_mass_ratio)),
        "high_ecc": tag(both_bh & (e > t.high_ecc)),
        "pisn_gap": tag(((k1 == bh) & m1.between(*t.pisn_gap_mass)) | ((k2 == bh) & m2.between(*t.pisn_gap_mass))),
        "bh_ns": tag(((k1 == bh) & (k2 == ns)) | ((k1 == ns) & (k2 == bh))),
        "any_ns": tag((k1 == ns) | (k2 == ns)),
        "mass_transfer": tag((cm > 10) & (F.pmod(cm, F.lit(2)) == 1)),
        "circularised": tag((cm >= 10) & (F.pmod(cm, F.lit(2)) == 0)),
    }
    any_tag = F.lit(False)
    for c in tags.values():
        any_tag = any_tag | c
    return binaries.select(
        "sim", "ttot", "name1", "name2", *[c.alias(n) for n, c in tags.items()], any_tag.alias("any_tag")
    )


def compact_object_stars(enriched_stars: DataFrame) -> DataFrame:
    """Star rows that are white dwarfs, neutron stars or black holes, with their class."""
    return enriched_stars.filter(is_compact("kw")).select(
        "sim", "ttot", "name", "kw", "mass", "r_pc", kw_label("kw").alias("compact_class")
    )


def hard_soft_fractions(headers: DataFrame, enriched_binaries: DataFrame) -> DataFrame:
    """Per snapshot: hard and soft binary counts and fractions (0 without binaries)."""
    counts = enriched_binaries.groupBy(*SNAP).agg(
        F.count(F.lit(1)).alias("n_binaries"), F.count_if("is_hard").alias("n_hard")
    )
    out = headers.select(*SNAP).join(counts, SNAP, "left").select(
        *SNAP,
        F.coalesce("n_binaries", F.lit(0)).cast("long").alias("n_binaries"),
        F.coalesce("n_hard", F.lit(0)).cast("long").alias("n_hard"),
    )
    n = F.col("n_binaries")
    return out.withColumn("n_soft", n - F.col("n_hard")).withColumns(
        {
            "hard_fraction": F.when(n > 0, F.col("n_hard") / n).otherwise(F.lit(0.0)),
            "soft_fraction": F.when(n > 0, F.col("n_soft") / n).otherwise(F.lit(0.0)),
        }
    )


def type_census(stars: DataFrame, binaries: DataFrame) -> DataFrame:
    """Per snapshot: stars per type label and compact binaries per pair label."""
    s = stars.groupBy(*SNAP, kw_label("kw").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    b = (
        binaries.filter(is_compact("kw1") | is_compact("kw2"))
        .groupBy(*SNAP, pair_label("kw1", "kw2").alias("label"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return s.withColumn("population", F.lit("star")).unionByName(
        b.withColumn("population", F.lit("compact_binary"))
    ).select(*SNAP, "population", "label", "n")


# --- families of stars linked by binary membership -------------------------


def companion_components(binaries: DataFrame, checkpoint=None) -> DataFrame:
    """Connected families of stars linked through shared binary membership, per run."""
    pairs = binaries.select("sim", pair_lo().alias("a"), pair_hi().alias("b"))
    labels = connected_components(pairs, checkpoint or (lambda df: df), by=["sim"]).withColumnRenamed("node", "name")
    sizes = labels.groupBy("sim", "component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, ["sim", "component"]).select("sim", "name", "component", "component_size")
