"""The stored enriched tables of an archive, kept current as snapshot files come, change and go.

The store holds headers, stars, binaries and triples of all snapshots in use,
partitioned by run and span of time, and in these ordered by time and names. A
folder for each single snapshot would cost more than the rows in it. Beside
them lie one summary row for each snapshot, which says what copy was stored,
and the files covered with their modification times. An intake writes only
the snapshots whose copy in use is new, rewritten or another one than before.
It writes the summary after the rows and the files last, so one that dies on
the way is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starframe.operators.snapshots import SnapshotView
from starframe.plans.refresh import COPY, SNAP, only_files_of, times_to_replace
from starframe.plans.store import ProductStore, stored_copy
from starframe.sources.containers import decode_containers
from starframe.sources.tables import SCHEMAS, Tables

#: The rows stored in each table, and the names that order them.
TABLES = {
    "scalars": ("headers", ()),
    "singles": ("enriched_stars_with_n0", ("name",)),
    "binaries": ("enriched_binaries", ("name1", "name2")),
    "triples": ("triples", ("nam1", "nam2", "nam3")),
}
SNAPSHOTS, FILES = "_snapshots", "_files"

#: Stored rows lie in one folder for each run and ``SPAN`` N-body units of time, numbered from time 0.
SPAN = 16
PARTITION = ["sim", "time_span"]


def with_containers(tables: Tables) -> Tables:
    """The decoded archive and its newly delivered containers as one archive."""
    listed = tables.files
    # The listing is the small side: the arrays stay where they are read.
    new = tables.containers.filter("source_path is not null").join(listed.select(F.col("path").alias("source_path")), "source_path", "left_anti")
    delivered, decoded = new.select("sim", F.col("source_path").alias("path")).distinct(), decode_containers(new)
    joined = {name: tables.get(name).select(*SCHEMAS[name].names).unionByName(rows) for name, rows in decoded.items()}
    return tables.with_frames(files=listed.unionByName(delivered, allowMissingColumns=True), **joined)


def _summary(stored: dict[str, DataFrame]) -> DataFrame:
    """One row for each snapshot: its copy, rows in each table, and the masses of its stars and binaries."""
    number = F.count(F.lit(1))
    parts = (
        stored["singles"].groupBy(*SNAP).agg(number.alias("n_stars"), F.sum("mass").alias("star_mass")),
        stored["binaries"].groupBy(*SNAP).agg(number.alias("n_binaries"), F.sum(F.col("m1") + F.col("m2")).alias("binary_mass")),
        stored["triples"].groupBy(*SNAP).agg(number.alias("n_triples")),
    )
    found = stored["scalars"].select(*COPY)
    for part in parts:
        found = found.join(part, SNAP, "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_stars", "n_binaries", "n_triples")]
    return found.select(*COPY, *counts, *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("star_mass", "binary_mass")])


def take_in(store: ProductStore, view: SnapshotView) -> DataFrame:
    """Bring the stored tables up to date with the files of ``view``; return the summary of all stored snapshots.

    Without a new, rewritten or removed file no snapshot row is read.
    """
    # Headers are written once: every table below is joined with them.
    view = SnapshotView(view.tables, view.t, view.grid_step, materialize=True)
    files = view.catalog.select("sim", "path", "mtime")
    seen = store.read(FILES, files.schema).select(F.col("path").alias("_path"), F.col("mtime").alias("_mtime"))
    stale = files.join(seen, (F.col("path") == F.col("_path")) & F.col("mtime").eqNullSafe(F.col("_mtime")), "left_anti")
    stored = store.read(SNAPSHOTS)
    times = times_to_replace(view, stale, stored and stored.select(*COPY))
    if times is None:
        return stored
    times = stored_copy(times)
    changed, written = only_files_of(view, times), {}
    for table, (name, names) in TABLES.items():
        # How many copies of a snapshot the archive holds may change while the snapshot stays.
        rows = getattr(changed, name).drop("n_copies").withColumn("time_span", F.floor(F.col("ttot") / SPAN))
        order = (*PARTITION, "ttot", *names)
        rows = rows.hint("rebalance", *PARTITION).sortWithinPartitions(*order)
        written[table] = store.upsert(table, rows, times, order, partition_by=PARTITION)
    store.upsert(SNAPSHOTS, _summary(written), times)
    store.replace(FILES, files)
    return store.read(SNAPSHOTS)


def stored_rows(summary: DataFrame) -> DataFrame:
    """``(sim, ttot, table_name, n_rows)``: what is stored of each snapshot in each table."""
    counts = {"scalars": F.lit(1).cast("long"), "singles": F.col("n_stars"), "binaries": F.col("n_binaries"), "triples": F.col("n_triples")}
    rows = F.array(*[F.struct(F.lit(t).alias("table_name"), n.alias("n_rows")) for t, n in counts.items()])
    return summary.select(*SNAP, F.inline(rows))


def read_table(store: ProductStore, table: str, sim: str | None = None, columns: list[str] | None = None) -> DataFrame:
    """Rows of a stored table, of one run and in chosen columns where given; an empty table has its columns too."""
    rows = store.read(table).drop("time_span")
    rows = rows if sim is None else rows.filter(F.col("sim") == sim)
    return rows if columns is None else rows.select(*SNAP, *[c for c in columns if c not in SNAP])
