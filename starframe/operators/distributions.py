"""Distributions behind the diagrams: density histograms, scatter points, ranges, shading.

Per-snapshot extents are a partial aggregation joined back to the rows
(broadcast when Spark measures them small, shuffled otherwise), never a
window over a whole snapshot, so one huge snapshot does not end up in one
task. Every preset of a table is handled in one pass by turning each row into
one row per preset.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starframe import params
from starframe.functions.columns import is_compact, nan_to_null
from starframe.params import DEFAULTS

SNAP = ["sim", "ttot"]
GROUP = ["sim", "ttot", "preset"]

HIST_COLUMNS = ["sim", "ttot", "preset", "ix", "iy", "n", "x_min", "x_max", "y_min", "y_max"]


def _axis(c: str, log: bool) -> Column:
    v = nan_to_null(c)
    if log:
        return F.when(v > 0, F.log10(v))
    return v


def _bin(v: str, lo: str, hi: str, bins: int) -> Column:
    """1-based equal-width bin; the maximum goes in the last bin; a zero range is bin 1."""
    width = (F.col(hi) - F.col(lo)) / F.lit(float(bins))
    raw = F.floor((F.col(v) - F.col(lo)) / width).cast("int") + 1
    return F.when(F.col(hi) == F.col(lo), F.lit(1)).otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(bins)))


def density_histograms(
    rows: DataFrame,
    presets: dict[str, tuple[str, str, bool, bool]],
    bins: int = DEFAULTS.hist_bins,
    pretransform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Per snapshot and preset: non-empty 2-D cells and both marginals.

    ``presets`` maps a name to ``(x column, y column, log x, log y)``. Rows
    with a null, NaN or (on a log axis) non-positive value are dropped.
    Cells and both marginals come from one aggregation over grouping sets,
    so the binned rows are produced once and reduced map-side.
    """
    if pretransform is not None:
        rows = pretransform(rows)
    points = F.array(
        *[
            F.struct(F.lit(name).alias("preset"), _axis(x, lx).alias("x"), _axis(y, ly).alias("y"))
            for name, (x, y, lx, ly) in presets.items()
        ]
    )
    long = rows.select(*SNAP, F.inline(points)).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    extents = long.groupBy(*GROUP).agg(
        F.min("x").alias("x_min"), F.max("x").alias("x_max"), F.min("y").alias("y_min"), F.max("y").alias("y_max")
    )
    ext = ["x_min", "x_max", "y_min", "y_max"]
    binned = long.join(extents, GROUP, "inner").select(
        *GROUP, *ext, _bin("x", "x_min", "x_max", bins).alias("ix"), _bin("y", "y_min", "y_max", bins).alias("iy")
    )
    # Cells and both marginals in one aggregation (grouping sets), partial per task.
    key = [*GROUP, *ext]
    out = binned.groupingSets([[*key, "ix", "iy"], [*key, "ix"], [*key, "iy"]], *key, "ix", "iy").agg(
        F.count(F.lit(1)).alias("n")
    )
    return out.select(*GROUP, "ix", "iy", F.col("n").cast("long").alias("n"), *ext)


def star_density_histograms(enriched_stars: DataFrame, pretransform=None) -> DataFrame:
    return density_histograms(enriched_stars, params.STAR_HIST_PRESETS, pretransform=pretransform)


def binary_density_histograms(enriched_binaries: DataFrame, pretransform=None) -> DataFrame:
    return density_histograms(enriched_binaries, params.BINARY_HIST_PRESETS, pretransform=pretransform)


def compact_binary_scatter(enriched_binaries: DataFrame, pretransform=None) -> DataFrame:
    """Point tables behind the compact-binary scatter diagrams, one row per binary row and preset."""
    rows = enriched_binaries.filter(is_compact("kw1") | is_compact("kw2"))
    if pretransform is not None:
        rows = pretransform(rows)
    points = F.array(
        *[
            F.struct(F.lit(name).alias("preset"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
            for name, (x, y) in params.COMPACT_SCATTER_PRESETS.items()
        ]
    )
    return rows.select("sim", "ttot", "name1", "name2", "stellar_type", F.inline(points)).select(
        "sim", "ttot", "name1", "name2", "preset", "x", "y", "stellar_type"
    )


def range_audit(enriched_stars: DataFrame, enriched_binaries: DataFrame) -> DataFrame:
    """Per snapshot, table and column: the value range and whether it leaves the plot limits.

    The range is a wide per-snapshot aggregation, unpivoted afterwards, so
    the long form is built from one small row per snapshot.
    """
    parts = []
    for table, df, limits in (
        ("singles", enriched_stars, params.STAR_LIMITS),
        ("binaries", enriched_binaries, params.BINARY_LIMITS),
    ):
        aggs = []
        for c in limits:
            v = nan_to_null(c)
            aggs += [F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
        wide = df.groupBy(*SNAP).agg(*aggs)
        entries = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__min").alias("min_value"),
                    F.col(f"{c}__max").alias("max_value"),
                    F.lit(float(lo)).alias("lower"),
                    F.lit(float(hi)).alias("upper"),
                )
                for c, (lo, hi) in limits.items()
            ]
        )
        parts.append(
            wide.select(*SNAP, F.lit(table).alias("table_name"), F.inline(entries)).filter(
                F.col("min_value").isNotNull()
            )
        )
    out = parts[0].unionByName(parts[1])
    return out.withColumns(
        {"below": F.col("min_value") < F.col("lower"), "above": F.col("max_value") > F.col("upper")}
    )


LOG_SENTINEL = -10.0


def luminosity_normalisation(enriched_stars: DataFrame) -> DataFrame:
    """Per star row: log10 of the display luminosity scaled to 0..1 within its snapshot."""
    s = enriched_stars.select(
        *SNAP, "name", F.when(nan_to_null("lum_display") > 0, F.log10("lum_display")).alias("s")
    )
    ext = s.groupBy(*SNAP).agg(F.min("s").alias("lo"), F.max("s").alias("hi"))
    out = s.join(ext, SNAP, "left")
    alpha = F.when(F.col("s") == F.lit(LOG_SENTINEL), F.lit(1.0)).when(
        F.col("hi") != F.col("lo"), (F.col("s") - F.col("lo")) / (F.col("hi") - F.col("lo"))
    )
    return out.select(*SNAP, "name", F.when(F.col("s").isNotNull(), alpha).alias("alpha"))
