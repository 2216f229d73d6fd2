"""Observed gravitational-wave events next to simulated compact mergers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starframe.functions.columns import safe_div


def gw_catalog_ratios(catalog: DataFrame) -> DataFrame:
    """Mass ratio per observed event with asymmetric offsets propagated from the mass errors.

    With ``m_min = m + lower`` and ``m_max = m + upper`` (lower offsets are
    negative): ``q_lower_offset = m2_min/m1_max - q`` and
    ``q_upper_offset = m2_max/m1_min - q``; a null or zero divisor gives null.
    """
    m1, m2 = F.col("mass_1_source"), F.col("mass_2_source")
    q = safe_div(m2, m1)
    m1_min = m1 + F.col("mass_1_source_lower")
    m1_max = m1 + F.col("mass_1_source_upper")
    m2_min = m2 + F.col("mass_2_source_lower")
    m2_max = m2 + F.col("mass_2_source_upper")
    return catalog.select(
        "event",
        "mass_1_source",
        q.alias("q"),
        (safe_div(m2_min, m1_max) - q).alias("q_lower_offset"),
        (safe_div(m2_max, m1_min) - q).alias("q_upper_offset"),
    )


def simulated_vs_observed_mergers(compact_mergers: DataFrame, gw_catalog: DataFrame) -> DataFrame:
    """Simulated compact-compact mergers and observed events as one table with error bars."""
    sim = compact_mergers.filter(F.col("selection") == "compact_compact").select(
        F.lit("simulation").alias("origin"),
        F.col("sim").alias("label"),
        "primary_mass",
        "mass_ratio",
        *[F.lit(None).cast("double").alias(c) for c in ("m1_lower", "m1_upper", "q_lower", "q_upper")],
    )
    ratios = gw_catalog_ratios(gw_catalog)
    obs = gw_catalog.select("event", "mass_1_source_lower", "mass_1_source_upper").join(ratios, "event").select(
        F.lit("observed").alias("origin"),
        F.col("event").alias("label"),
        F.col("mass_1_source").alias("primary_mass"),
        F.col("q").alias("mass_ratio"),
        F.col("mass_1_source_lower").alias("m1_lower"),
        F.col("mass_1_source_upper").alias("m1_upper"),
        F.col("q_lower_offset").alias("q_lower"),
        F.col("q_upper_offset").alias("q_upper"),
    )
    return sim.unionByName(obs)
