"""Readers for a run's text logs, delivered one row per line.

Each log is split into restart segments (``<base>.<nnn>``); every segment
repeats its own headers, so header handling is per file, and order is
``(path, line_no)``. Parsing uses built-in string functions (``split``,
``regexp_extract``, ``try_cast``), so lines never leave the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starframe import params
from starframe.functions.columns import pair_label, try_cast
from starframe.functions.scan import chunked_running

# Lines per ordered block when a running aggregate walks a log.
LINE_BLOCK = 100_000


def basename(path: str | Column = "path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.element_at(F.split(p, "/"), -1)


def tokens(line: str | Column = "line") -> Column:
    """White-space separated fields of a line (an empty array for a blank line)."""
    c = F.col(line) if isinstance(line, str) else line
    t = F.trim(c)
    return F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, r"\s+"))


def n_bad_fields(arr: Column) -> Column:
    return F.size(F.filter(arr, lambda x: try_cast(x, "double").isNull()))


def files_named(logs: DataFrame, prefix: str) -> DataFrame:
    """Lines of files whose base name starts with ``prefix``."""
    return logs.filter(basename().startswith(prefix))


# --- run parameters and unit scales --------------------------------------


def run_parameters(logs: DataFrame, keys: Sequence[str] = ("N",), fail_missing: bool = True) -> DataFrame:
    """First ``KEY = value`` of each requested key in each run's input deck.

    The deck is the ``*.inp.init`` file with the smallest path. Keys match
    whole words, ignoring case (``RMIN`` does not match ``N``); the value runs
    to the next comma, white space or '/'. A key missing from a deck raises
    an error when the result is computed.
    """
    decks = logs.filter(basename().endswith(".inp.init"))
    chosen = decks.groupBy("sim").agg(F.min("path").alias("path"))
    lines = decks.join(chosen, ["sim", "path"], "left_semi")
    found = []
    for key in keys:
        pattern = r"(?i)(?<![A-Za-z0-9_])" + re.escape(key) + r"\s*=\s*([^,\s/]+)"
        found.append(
            lines.select(
                "sim",
                F.lit(key).alias("key"),
                "line_no",
                F.regexp_extract("line", pattern, 1).alias("value"),
            ).filter(F.col("value") != "")
        )
    hits = found[0]
    for extra in found[1:]:
        hits = hits.unionByName(extra)
    first = hits.groupBy("sim", "key").agg(F.min_by("value", "line_no").alias("value"))
    wanted = chosen.select("sim", F.explode(F.array(*[F.lit(k) for k in keys])).alias("key"))
    out = wanted.join(first, ["sim", "key"], "left")
    if fail_missing:
        out = out.withColumn(
            "value",
            F.when(
                F.col("value").isNull(),
                F.raise_error(F.concat(F.lit("input deck of run "), F.col("sim"), F.lit(" has no key "), F.col("key"))),
            ).otherwise(F.col("value")),
        )
    return out.select("sim", "key", F.col("value").cast("string").alias("value"))


def initial_star_counts(logs: DataFrame, fail_missing: bool = True) -> DataFrame:
    """``(sim, n0)``: the deck's N for every run that has a deck."""
    return run_parameters(logs, ["N"], fail_missing).select("sim", try_cast("value", "double").alias("n0"))


def _scale(line: Column, name: str) -> Column:
    pattern = r"(?<![A-Za-z<])" + re.escape(name) + r"\s*=\s*([-+0-9.EeDd]+)"
    return try_cast(F.regexp_extract(line, pattern, 1), "double")


def unit_scales(logs: DataFrame) -> DataFrame:
    """Length, velocity, mass and time scales of each run from its first output log.

    Among files named ``N*out`` the one with the lowest number between its
    last '-' and '.out' is used (ties: smallest path), and in it the first line
    holding 'PHYSICAL SCALING'.
    """
    base = basename()
    outs = logs.filter(base.startswith("N") & base.endswith("out")).withColumn(
        "log_no", try_cast(F.regexp_extract(base, r"-(\d+)\.out$", 1), "long")
    )
    chosen = outs.select("sim", "path", "log_no").distinct().groupBy("sim").agg(
        F.min_by("path", F.struct(F.coalesce("log_no", F.lit(2**62)), "path")).alias("path")
    )
    lines = outs.join(chosen, ["sim", "path"], "left_semi").filter(F.col("line").contains("PHYSICAL SCALING"))
    first = lines.groupBy("sim").agg(F.min_by("line", "line_no").alias("line"))
    tail = F.substring_index(F.col("line"), ":", -1)
    return first.select(
        "sim",
        _scale(tail, "R*").alias("r"),
        _scale(tail, "V*").alias("v"),
        _scale(tail, "M*").alias("m"),
        _scale(tail, "T*").alias("t"),
    )


# --- Lagrangian log -------------------------------------------------------

LAGR_WIDTH = 284


def lagr_columns() -> list[tuple[str, str]]:
    """(metric, shell) of each of the 283 value columns after the time."""
    shells = list(params.SHELL_LABELS)
    cols = [("rlagr", s) for s in shells + [params.CORE_SHELL]]
    cols += [("rlagr_s", s) for s in shells] + [("rlagr_b", s) for s in shells]
    for metric in params.PROFILE_METRICS:
        cols += [(metric, s) for s in shells + [params.CORE_SHELL]]
    return cols


def lagr_data_lines(logs: DataFrame, check_width: bool = True) -> DataFrame:
    """Data lines of ``lagr.7*`` files (each file's first two lines skipped), tokenised."""
    lines = (
        files_named(logs, "lagr.7")
        .filter(F.col("line_no") > 2)
        .withColumn("tokens", tokens())
        .filter(F.size("tokens") > 0)
        .withColumn("n_bad_fields", n_bad_fields(F.col("tokens")))
    )
    if check_width:
        lines = lines.withColumn(
            "n_bad_fields",  # the column that readers filter on, so that no line escapes the check
            F.when(
                F.size("tokens") != LAGR_WIDTH,
                F.raise_error(
                    F.format_string(
                        "%s line %d has %d fields, expected %d",
                        F.col("path"), F.col("line_no"), F.size("tokens"), F.lit(LAGR_WIDTH),
                    )
                ).cast("int"),
            ).otherwise(F.col("n_bad_fields")),
        )
    return lines


def lagr_rejected_lines(logs: DataFrame) -> DataFrame:
    """Lagrangian log lines holding a field that is not a number, with the count of such fields."""
    return (
        lagr_data_lines(logs, check_width=False)
        .filter(F.col("n_bad_fields") > 0)
        .select("sim", "path", "line_no", F.col("n_bad_fields").cast("int"))
    )


def lagr_rows(logs: DataFrame) -> DataFrame:
    """One parsed row per (sim, time): the last clean line in log order wins a repeated time."""
    clean = lagr_data_lines(logs).filter(F.col("n_bad_fields") == 0)
    values = F.transform(F.col("tokens"), lambda x: try_cast(x, "double"))
    parsed = clean.select("sim", "path", "line_no", values.alias("values")).withColumn(
        "time", F.try_element_at("values", F.lit(1))  # may be evaluated before blank lines are filtered out
    )
    return parsed.groupBy("sim", "time").agg(
        F.max_by("values", F.struct("path", "line_no")).alias("values")
    )


def lagrangian_log_profile(logs: DataFrame, scales: DataFrame | None = None, with_time_nb: bool = False) -> DataFrame:
    """The run's Lagrangian log in physical units, long form, with dispersion rows.

    One row per (sim, time_myr, metric, shell); ``with_time_nb`` adds the
    log's own N-body time. Radii are scaled by r, mean
    masses by m, velocities by v, variances by v^2, counts stay; a run without
    unit scales keeps its rows with null times and scaled values; sigma,
    sigma_r and sigma_t rows are the square roots of the variance rows.
    """
    if scales is None:
        scales = unit_scales(logs)
    cols = lagr_columns()
    meta = F.expr(
        "array("
        + ", ".join(f"named_struct('metric', '{m}', 'shell', '{s}', 'pos', {i + 2})" for i, (m, s) in enumerate(cols))
        + ")"
    )
    rows = lagr_rows(logs).join(scales, "sim", "left")
    long = rows.select(
        "sim",
        F.col("time").alias("time_nb"),
        (F.col("time") * F.col("t")).alias("time_myr"),
        "r", "v", "m", "values",
        F.explode(meta).alias("c"),
    ).select(
        "sim", "time_nb", "time_myr", "r", "v", "m",
        F.col("c.metric").alias("metric"),
        F.col("c.shell").alias("shell"),
        F.try_element_at("values", F.col("c.pos")).alias("raw"),
    )
    metric = F.col("metric")
    factor = (
        F.when(metric.startswith("rlagr"), F.col("r"))
        .when(metric == "avmass", F.col("m"))
        .when(metric == "nshell", F.lit(1.0))
        .when(metric.startswith("sigma"), F.col("v") * F.col("v"))
        .when(metric.isin("vx", "vy", "vz", "v", "vr", "vt", "vrot"), F.col("v"))
        .otherwise(F.raise_error(F.concat(F.lit("unknown Lagrangian metric "), metric)))
    )
    scaled = long.withColumn("value", F.col("raw") * factor)
    value = F.col("value")
    one = F.struct(metric.alias("metric"), value.alias("value"))
    root = F.struct(
        F.regexp_replace(metric, "2$", "").alias("metric"),
        F.when(value >= 0, F.sqrt(value)).alias("value"),
    )
    emitted = F.when(metric.isin("sigma2", "sigma_r2", "sigma_t2"), F.array(one, root)).otherwise(F.array(one))
    time_nb = ["time_nb"] if with_time_nb else []
    return scaled.select("sim", *time_nb, "time_myr", "shell", F.inline(emitted)).select(
        "sim", *time_nb, "time_myr", "metric", "shell", "value"
    )


def cluster_mass_series(profile_long: DataFrame) -> DataFrame:
    """Total bound mass over time: mean mass times count at the 100% shell, time > 0."""
    return (
        profile_long.filter((F.col("shell") == "100%") & (F.col("time_myr") > 0))
        .groupBy("sim", "time_myr")
        .agg(
            F.max(F.when(F.col("metric") == "avmass", F.col("value"))).alias("avmass"),
            F.max(F.when(F.col("metric") == "nshell", F.col("value"))).alias("nshell"),
        )
        .filter(F.col("avmass").isNotNull() & F.col("nshell").isNotNull())
        .select("sim", "time_myr", (F.col("avmass") * F.col("nshell")).alias("total_mass"))
    )


def profile_series_selection(
    profile_long: DataFrame,
    metric: str = "rlagr",
    shells: Sequence[str] = params.DEFAULTS.profile_shells,
) -> DataFrame:
    """One metric's time series at the chosen shells, time > 0."""
    return profile_long.filter(
        (F.col("metric") == metric) & F.col("shell").isin(*shells) & (F.col("time_myr") > 0)
    ).select("sim", "time_myr", "shell", "value")


# --- tables with a header line -------------------------------------------


def headed_table(lines: DataFrame, header_line: Column | int, skip: Column | None = None) -> DataFrame:
    """Data lines of each file with the file's own header tokens alongside.

    ``header_line`` (a number or a per-row column) names the header line of
    each file; lines up to it and lines where ``skip`` holds are dropped,
    and blank lines are ignored. The header is per file, so repeated headers
    of later segments are never read as data.
    """
    h = header_line if isinstance(header_line, Column) else F.lit(header_line)
    headers = lines.filter(F.col("line_no") == h).select("path", tokens().alias("header"))
    data = lines.filter(F.col("line_no") > h)
    if skip is not None:
        data = data.filter(~skip)
    data = data.withColumn("tokens", tokens()).filter(F.size("tokens") > 0)
    return data.join(headers, "path", "inner")


def field(name: str, cast: str = "double") -> Column:
    """The value under header ``name`` in a headed data line, null when absent or unparsable."""
    pos = F.array_position(F.col("header"), name)
    raw = F.when(pos > 0, F.try_element_at(F.col("tokens"), pos.cast("int")))
    if cast == "long":
        return try_cast(try_cast(raw, "double"), "long")
    if cast == "int":
        return try_cast(try_cast(raw, "double"), "int")
    return try_cast(raw, cast)


_LISTING_FIELDS = (
    ("TIME", "time", "double"),
    ("NAME(I1)", "name1", "long"),
    ("NAME(I2)", "name2", "long"),
    ("K*(I1)", "kw1", "int"),
    ("K*(I2)", "kw2", "int"),
    ("M1[M*]", "m1", "double"),
    ("M2[M*]", "m2", "double"),
    ("ECC", "ecc", "double"),
    ("A[AU]", "a_au", "double"),
    ("P[D]", "period_d", "double"),
    ("EB", "eb", "double"),
)


def binary_listings(logs: DataFrame) -> DataFrame:
    """The run's ``bdat.9`` (header on line 1) and ``bwdat.19`` (line 2) listings, in one pass."""
    base = basename()
    lines = logs.filter(base.startswith("bdat.9") | base.startswith("bwdat.19")).withColumn(
        "listing", F.when(base.startswith("bdat.9"), F.lit("bdat")).otherwise(F.lit("bwdat"))
    )
    header_line = F.when(F.col("listing") == "bdat", F.lit(1)).otherwise(F.lit(2))
    table = headed_table(lines, header_line)
    return table.select(
        "sim", "listing", "path", "line_no", *[field(h, t).alias(c) for h, c, t in _LISTING_FIELDS]
    )


# --- merger events --------------------------------------------------------


def raw_merger_events(logs: DataFrame) -> DataFrame:
    """Collision (``coll.13``) and coalescence (``coal.24``) rows, fields by header name, in one pass."""
    base = basename()
    lines = logs.filter(base.startswith("coll.13") | base.startswith("coal.24")).withColumn(
        "merger_type", F.when(base.startswith("coll.13"), F.lit("collision")).otherwise(F.lit("coalescence"))
    )
    skip = (F.col("merger_type") == "collision") & (F.col("line_no") == 6)
    table = headed_table(lines, 5, skip)
    return table.select(
        "sim",
        "merger_type",
        "path",
        "line_no",
        field("TIME[NB]").alias("time_nb"),
        field("NAME(I1)", "long").alias("name1"),
        field("NAME(I2)", "long").alias("name2"),
        field("K*(I1)", "int").alias("kw1"),
        field("K*(I2)", "int").alias("kw2"),
        field("M(I1)[M*]").alias("m1"),
        field("M(I2)[M*]").alias("m2"),
    )


def drop_restart_rollbacks(events: DataFrame) -> DataFrame:
    """Keep a row only when its time equals the running maximum of it and all earlier rows.

    Order is (path, line_no) within each run and merger type; ties survive.
    The running maximum is computed block by block, so a long log is never
    sorted in one task.
    """
    blocked = events.withColumn("_block", F.floor(F.col("line_no") / LINE_BLOCK))
    ran = chunked_running(
        blocked,
        group_cols=["sim", "merger_type"],
        chunk_cols=["path", "_block"],
        order_cols=["line_no"],
        value="time_nb",
        out="_running_max",
        how="max",
    )
    return ran.filter(F.col("time_nb") == F.col("_running_max")).drop("_block", "_running_max")


def enrich_merger_events(events: DataFrame, scales: DataFrame) -> DataFrame:
    """Physical time, primary and secondary mass and type, mass ratio and pair label."""
    return events.join(scales.select("sim", "t"), "sim", "left").select(
        "sim",
        "merger_type",
        "time_nb",
        (F.col("time_nb") * F.col("t")).alias("time_myr"),
        "name1", "name2", "kw1", "kw2", "m1", "m2",
        F.greatest("m1", "m2").alias("primary_mass"),
        F.least("m1", "m2").alias("secondary_mass"),
        F.try_divide(F.least("m1", "m2"), F.greatest("m1", "m2")).alias("mass_ratio"),
        F.greatest("kw1", "kw2").alias("primary_kw"),
        F.least("kw1", "kw2").alias("secondary_kw"),
        pair_label("kw1", "kw2").alias("stellar_type"),
    )


def merger_events(logs: DataFrame, scales: DataFrame | None = None) -> DataFrame:
    """Collision and coalescence events cleaned of restart rollbacks, in physical units."""
    if scales is None:
        scales = unit_scales(logs)
    return enrich_merger_events(drop_restart_rollbacks(raw_merger_events(logs)), scales)


def compact_mergers(events: DataFrame) -> DataFrame:
    """Events between two black holes ('bh_bh') and two compact objects ('compact_compact')."""
    both_bh = (F.col("kw1") == params.KW_BH) & (F.col("kw2") == params.KW_BH)
    both_compact = F.col("kw1").between(10, 14) & F.col("kw2").between(10, 14)
    sel = F.array_compact(
        F.array(F.when(both_bh, F.lit("bh_bh")), F.when(both_compact, F.lit("compact_compact")))
    )
    return events.select(
        "sim", F.explode(sel).alias("selection"), "merger_type", "time_myr", "primary_mass", "mass_ratio"
    )
