"""Snapshot file catalog: which files a refresh may read, and where files are missing.

The catalog is per file, not per row, so it stays small next to the star
tables; its window functions partition by run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starframe.functions.columns import on_grid, try_cast
from starframe.params import DEFAULTS

FILE_TIME_PATTERN = r"snap\.40_([^/]+)\.h5part$"


def file_time_from_path(path_col: str = "path"):
    """The time of a file's first snapshot, as written in its name."""
    return try_cast(F.regexp_extract(F.col(path_col), FILE_TIME_PATTERN, 1), "double")


def snapshot_catalog(
    files: DataFrame,
    wait_hours: float = DEFAULTS.wait_hours,
    sample_every: float | None = DEFAULTS.sample_every,
    exclude_bad: bool = True,
) -> DataFrame:
    """Kept snapshot files: settled, outside 'bad' directories and on the time grid.

    A file is kept when it was last modified at least ``wait_hours`` before the
    listing, when its immediate parent directory name does not contain 'bad'
    (any case) and when its name time lies on the ``sample_every`` grid. A
    file that was delivered as a whole has no listing time and is settled.
    ``file_ordinal`` numbers the kept files of each run by time, then path.
    """
    settle = F.unix_micros("listed_at") - F.unix_micros("mtime")
    parent = F.element_at(F.split(F.col("path"), "/"), -2)
    kept = (
        files.select("sim", "path", "mtime", "listed_at")
        .withColumn("file_time", file_time_from_path())
        .filter(F.col("file_time").isNotNull())
        .filter(F.col("listed_at").isNull() | (settle >= F.lit(int(round(wait_hours * 3600 * 1_000_000)))))
        .filter(on_grid("file_time", sample_every))
    )
    if exclude_bad:
        kept = kept.filter(~F.coalesce(F.lower(parent).contains("bad"), F.lit(False)))
    order = Window.partitionBy("sim").orderBy("file_time", "path")
    return kept.select(
        "sim", "path", "file_time", "mtime", F.row_number().over(order).cast("long").alias("file_ordinal")
    )


def missing_snapshot_report(catalog: DataFrame, step: float = 1.0) -> DataFrame:
    """Times missing between consecutive kept file times of each run.

    Where a gap differs from ``step`` by more than ten percent, the
    ``round(gap/step) - 1`` grid times inside it are listed, one row each.
    """
    times = catalog.select("sim", "file_time").distinct()
    order = Window.partitionBy("sim").orderBy("file_time")
    pairs = (
        times.withColumn("next_time", F.lead("file_time").over(order))
        .filter(F.col("next_time").isNotNull())
        .withColumn("gap", F.col("next_time") - F.col("file_time"))
        .filter(F.abs(F.col("gap") - F.lit(step)) > F.lit(0.1 * step))
        .withColumn("n_missing", (F.round(F.col("gap") / F.lit(step)) - 1).cast("int"))
        .filter(F.col("n_missing") >= 1)
    )
    return pairs.select(
        "sim",
        F.col("file_time").alias("prev_time"),
        "next_time",
        F.explode(F.sequence(F.lit(1), F.col("n_missing"))).alias("k"),
    ).withColumn("missing_time", F.col("prev_time") + F.col("k") * F.lit(float(step)))
