"""Incremental refresh of stored snapshot products.

A refresh compares the kept snapshot files with the manifest of what each
product last processed. With every product the store keeps which copy of each
snapshot it covers, also of snapshots that gave no rows. Replaced are the
snapshots whose copy in use lies in a rewritten file, is another one than
before, or is gone, so a refreshed product always equals a rebuild over the
current files. Only the rows of replaced snapshots are written. They come
first, then the tables derived from the product, its coverage and last the
manifest; an unchanged rerun reads no snapshot rows at all.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starframe.operators import geometry, histories, populations, profiles
from starframe.operators.snapshots import SnapshotView
from starframe.plans.store import ProductStore
from starframe.sources.tables import Tables

SNAP = ["sim", "ttot"]
#: One copy of a snapshot: a time may lie in several files, and twice in one.
COPY = [*SNAP, "source_path", "step"]
#: The view's table of rows in use for each snapshot table.
ROWS = {"singles": "stars", "binaries": "binaries", "triples": "triples"}

PROFILE = "current_mass_profile"
ORBIT = "galactic_orbit"
CENSUS = "compact_binary_census"
BTYPE = "b_type_binaries"
HISTORIES = "particle_histories"

#: Files that a refresh names in the filter of its scans; with more of them due it reads the tables and joins.
NAMED_FILES = 1000


def changed_files(
    catalog: DataFrame,
    manifest: DataFrame,
    products: Sequence[str],
    force: bool = False,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Kept files each product must reprocess, with the first reason that applies.

    Reasons, in order: 'new' (no manifest row for the product and path),
    'modified' (another mtime), 'options' (the product's current options
    differ from those recorded), 'forced'. Every kept file is checked, not
    only the newest, and manifest rows of files no longer kept give nothing.
    """
    options = options or {}
    latest = manifest.groupBy("product", "path").agg(
        F.max_by(F.struct("mtime", "options"), "processed_at").alias("m")
    ).select("product", "path", F.col("m.mtime").alias("seen_mtime"), F.col("m.options").alias("seen_options"))
    files = catalog.select("sim", "path", "mtime").withColumn(
        "product", F.explode(F.array(*[F.lit(p) for p in products]))
    )
    joined = files.join(latest, ["product", "path"], "left")
    wanted = F.create_map(*[x for p, o in options.items() for x in (F.lit(p), F.lit(o))]) if options else None
    changed_opts = (
        F.coalesce(F.try_element_at(wanted, F.col("product")) != F.col("seen_options"), F.lit(False))
        if wanted is not None
        else F.lit(False)
    )
    reason = (
        F.when(F.col("seen_mtime").isNull(), F.lit("new"))
        .when(F.col("seen_mtime") != F.col("mtime"), F.lit("modified"))
        .when(changed_opts, F.lit("options"))
        .when(F.lit(bool(force)), F.lit("forced"))
    )
    return joined.select("product", "sim", "path", "mtime", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def coverage_of(product: str) -> str:
    """The stored table of the snapshot copies that ``product`` covers."""
    return f"{product}/_snapshots"


def _is_empty(df: DataFrame) -> bool:
    return df.limit(1).count() == 0


def _source(files: DataFrame) -> DataFrame:
    return files.select("sim", F.col("path").alias("source_path")).distinct()


def times_to_replace(view: SnapshotView, stale: DataFrame, covered: DataFrame | None) -> DataFrame | None:
    """``(sim, ttot)`` of the snapshots whose stored rows may differ from a rebuild.

    None when no file is stale or gone; snapshot headers are then not read.
    Without a record of what is covered, every snapshot is due.
    """
    if covered is None:
        return view.headers.select(*SNAP)
    if _is_empty(stale) and _is_empty(covered.join(_source(view.catalog), ["sim", "source_path"], "left_anti")):
        return None
    current = view.headers.select(*COPY)
    rewritten = current.join(_source(stale), ["sim", "source_path"], "left_semi")
    begun, ended = current.join(covered, COPY, "left_anti"), covered.join(current, COPY, "left_anti")
    return rewritten.unionByName(begun).unionByName(ended).select(*SNAP).distinct()


@dataclass
class RefreshResult:
    product: str
    rows: DataFrame
    n_stale_files: int
    derived: dict[str, DataFrame] = field(default_factory=dict)


@dataclass
class SnapshotProduct:
    """A per-snapshot product: how to compute its rows for a set of snapshots.

    ``compute(view, times)`` returns the product rows (with ``sim``,
    ``ttot`` and ``source_path``) for the snapshots in ``times``.
    ``replace_by`` is 'time' (replace every row at a stale time) or
    'source' (replace the rows contributed by a stale file). ``tables`` are
    the snapshot tables it reads; those that several products read are read
    once for all of them. ``derived`` names tables computed from the stored
    rows and stored with them; ``order`` is the order of the stored rows.
    """

    name: str
    compute: Callable[[SnapshotView, DataFrame], DataFrame]
    replace_by: str = "time"
    options: str = ""
    finish: Callable[[DataFrame, SnapshotView], DataFrame] | None = None
    tables: tuple[str, ...] = ("scalars",)
    columns: dict[str, tuple[str, ...]] = field(default_factory=dict)
    derived: dict[str, Callable[[DataFrame, SnapshotView], DataFrame]] = field(default_factory=dict)
    order: tuple[str, ...] = ()


def restrict(view: SnapshotView, times: DataFrame) -> SnapshotView:
    """A view whose snapshot tables hold only the given ``(sim, ttot)``, taken from rows the view has persisted."""
    t = times.select(*SNAP)
    headers = view.headers.join(t, SNAP, "left_semi")
    sub = SnapshotView(view.tables, view.t, view.grid_step)
    sub.__dict__["catalog"] = view.catalog
    sub.__dict__["n0"] = view.n0
    sub.__dict__["headers"] = headers
    for name in ROWS.values():
        rows = view.__dict__.get(name)
        if rows is not None and rows.is_cached:
            sub.__dict__[name] = rows.join(t, SNAP, "left_semi")
    return sub


def only_files_of(view: SnapshotView, times: DataFrame) -> SnapshotView:
    """``restrict(view, times)`` whose scans skip the files that hold none of ``times``."""
    sub = restrict(view, times)
    files = [r[0] for r in sub.headers.select("source_path").distinct().limit(NAMED_FILES + 1).collect()]
    if len(files) <= NAMED_FILES:
        named = {table: view.tables.get(table).filter(F.col("source_path").isin(files)) for table in ROWS}
        sub.tables = view.tables.with_frames(**named)
    return sub


def profile_rows(view: SnapshotView, times: DataFrame) -> DataFrame:
    sub = restrict(view, times)
    prof = profiles.every_snapshot(profiles.lagrangian_profile(sub.enriched_stars), sub.headers)
    src = sub.headers.select(*SNAP, "source_path")
    return prof.join(src, SNAP, "inner")


def hit_rows(view: SnapshotView, times: DataFrame) -> DataFrame:
    sub = restrict(view, times)
    return populations.compact_binary_hits(sub.binaries, keep_row_index=True).join(
        sub.headers.select(*SNAP, "source_path"), SNAP, "inner"
    )


def lifetimes_of_hits(hits: DataFrame, view: SnapshotView) -> DataFrame:
    return populations.compact_binary_lifetimes(hits)


def census_of_hits(hits: DataFrame, view: SnapshotView) -> DataFrame:
    return populations.compact_binary_census(view.headers, hits)


def type_extract(kw: int) -> SnapshotProduct:
    """A stored extract of all binary rows with a member of type ``kw``."""

    def compute(view: SnapshotView, times: DataFrame) -> DataFrame:
        sub = restrict(view, times)
        rows = populations.binaries_with_stellar_type(sub.binaries, kw=kw)
        return rows.join(sub.headers.select(*SNAP, "source_path"), SNAP, "inner")

    order = ("ttot", "time_myr", "name1", "name2")
    return SnapshotProduct(f"binaries_with_type_{kw}", compute, tables=("binaries", "scalars"), order=order)


def type_extracts(targets: Sequence[str | int] = ("BH", "NS")) -> dict[int, SnapshotProduct]:
    """One extract per distinct target, a type label or a code; an unknown target is an error."""
    codes = [
        populations.resolve_stellar_type(t) if isinstance(t, str) else populations.resolve_stellar_type(kw=t) for t in targets
    ]
    return {kw: type_extract(kw) for kw in codes}


def refresh_type_extracts(
    spark: SparkSession, tables: Tables, store: ProductStore, targets: Sequence[str | int] = ("BH", "NS")
) -> DataFrame:
    """All extracts of ``targets`` after a refresh that reads each changed snapshot once, with ``target_kw``."""
    extracts = type_extracts(targets)
    done = refresh(spark, tables, store, list(extracts.values()))
    rows = [done[p.name].rows.drop("source_path").select(F.lit(kw).alias("target_kw"), "*") for kw, p in extracts.items()]
    return reduce(DataFrame.unionByName, rows)


def refresh_lifetimes(spark: SparkSession, tables: Tables, store: ProductStore) -> DataFrame:
    """Stored compact-binary lifetimes after a refresh of the hits, with the pairs of their run and category."""
    lifetimes = refresh(spark, tables, store, [CENSUS])[CENSUS].derived["lifetimes"]
    pairs = lifetimes.groupBy("sim", "category").agg(F.count(F.lit(1)).alias("n_pairs"))
    return lifetimes.join(pairs, ["sim", "category"])


def history_rows(view: SnapshotView, times: DataFrame) -> DataFrame:
    sub = restrict(view, times)
    return histories.particle_histories(sub.stars, sub.binaries, with_source=True, every_name=True)


def marks_of_histories(rows: DataFrame, view: SnapshotView) -> DataFrame:
    return histories.last_times(rows)


def refresh_histories(spark: SparkSession, tables: Tables, store: ProductStore) -> DataFrame:
    """Stored histories of every star after a refresh that reads only files with rows not stored yet.

    The stored marks say which stars are tracked and up to what time. A star
    that first appears now also gets the rows it had as a mere member.
    """
    view = SnapshotView(tables, grid_step=None)
    done = refresh(spark, tables, store, [HISTORIES], view=view)[HISTORIES]
    return done.rows.join(done.derived["marks"], ["sim", "name"], "left_semi").drop("has_star")


def btype_rows(view: SnapshotView, times: DataFrame) -> DataFrame:
    """B-type rows without the primordial flag (attached when read, since it depends on the first file)."""
    sub = restrict(view, times)
    none = sub.binaries.sparkSession.createDataFrame([], "sim string, lo_name long, hi_name long")
    rows = populations.b_type_binaries(sub.binaries, none).drop("is_primordial")
    return rows.join(sub.headers.select(*SNAP, "source_path"), SNAP, "inner")


def btype_finish(stored: DataFrame, view: SnapshotView) -> DataFrame:
    prim = populations.primordial_binaries(view.tables.binaries, view.catalog)
    keyed = stored.withColumns(
        {
            "lo_name": F.split("pair_key", "-").getItem(0).cast("long"),
            "hi_name": F.split("pair_key", "-").getItem(1).cast("long"),
        }
    )
    flags = prim.select("sim", "lo_name", "hi_name", F.lit(True).alias("_p"))
    return keyed.join(flags, ["sim", "lo_name", "hi_name"], "left").withColumn(
        "is_primordial", F.coalesce("_p", F.lit(False))
    ).drop("_p", "lo_name", "hi_name")


def orbit_rows(view: SnapshotView, files: DataFrame) -> DataFrame:
    """Orbit candidate rows contributed by the given files."""
    cand = geometry.galactic_orbit_candidates(view.tables.scalars, view.catalog, view.grid_step)
    return cand.join(files.select("sim", F.col("path").alias("source_path")), ["sim", "source_path"], "left_semi")


def orbit_finish(stored: DataFrame, view: SnapshotView) -> DataFrame:
    return geometry.galactic_orbit_track(stored)


BUILT_IN = {
    PROFILE: SnapshotProduct(PROFILE, profile_rows, tables=("singles", "scalars")),
    ORBIT: SnapshotProduct(ORBIT, orbit_rows, replace_by="source", finish=orbit_finish),
    CENSUS: SnapshotProduct(
        CENSUS, hit_rows, tables=("binaries", "scalars"), derived={"lifetimes": lifetimes_of_hits, "census": census_of_hits}
    ),
    BTYPE: SnapshotProduct(BTYPE, btype_rows, finish=btype_finish, tables=("binaries", "scalars")),
    HISTORIES: SnapshotProduct(
        HISTORIES, history_rows, tables=("singles", "binaries", "scalars"), derived={"marks": marks_of_histories}, order=("sim", "name", "ttot")
    ),
}


def refresh(
    spark: SparkSession,
    tables: Tables,
    store: ProductStore,
    products: Sequence[SnapshotProduct | str],
    update: bool = True,
    force: bool = False,
    options: dict[str, str] | None = None,
    view: SnapshotView | None = None,
) -> dict[str, RefreshResult]:
    """Bring several stored products up to date from one read of the stale snapshots.

    Names must be unique. With ``update=False`` only the stored products are
    returned. Tables that several products need are read once for the
    snapshots due in any of them, and each product takes its own part.
    Products without options keep the ones recorded for them.
    """
    prods = [BUILT_IN[p] if isinstance(p, str) else p for p in products]
    names = [p.name for p in prods]
    if len(set(names)) != len(names):
        raise ValueError(f"product names must be unique: {names}")
    view = view or SnapshotView(tables)
    results: dict[str, RefreshResult] = {}
    if not update:
        for p in prods:
            stored = store.read(p.name)
            rows = stored if stored is not None else None
            if rows is not None and p.finish is not None:
                rows = p.finish(rows, view)
            results[p.name] = RefreshResult(p.name, rows, 0)
        return results

    catalog = view.catalog
    given = {p.name: p.options for p in prods if p.options} | (options or {})
    stale_all = changed_files(catalog, store.manifest(), names, force, given).persist()
    held = [stale_all]
    stale = {p.name: stale_all.filter(F.col("product") == p.name) for p in prods}
    due = {}
    for p in prods:
        if p.replace_by == "time":
            covered = None if store.read(p.name) is None else store.read(coverage_of(p.name))
            times = times_to_replace(view, stale[p.name], covered)
            if times is not None:
                due[p.name] = (times.persist(), covered)
                held.append(times)

    shared = None
    if due:
        shared = only_files_of(view, reduce(DataFrame.unionByName, [t for t, _ in due.values()]).distinct())
        shared.__dict__["headers"] = shared.headers.persist()
        held.append(shared.headers)
        for table, name in ROWS.items():
            if sum(table in p.tables for p in prods if p.name in due) > 1:
                shared.__dict__[name] = getattr(shared, name).persist()
                held.append(shared.__dict__[name])

    for p in prods:
        rows = store.read(p.name)
        if p.name in due:
            times, covered = due[p.name]
            fresh = p.compute(shared, times)
            fresh = fresh.orderBy(*p.order) if p.order else fresh
            if covered is None:
                store.replace(p.name, fresh)
            else:
                store.upsert(p.name, fresh, times, p.order)
            rows = store.read(p.name)
        elif p.replace_by == "source":
            rows = _replace_by_source(store, p, view, stale[p.name], rows)
        derived = {}
        for name, derive in p.derived.items():
            kept = None if p.name in due else store.read(f"{p.name}/{name}")
            derived[name] = store.replace(f"{p.name}/{name}", derive(rows, view)) if kept is None else kept
        if p.name in due:
            # Last, so that a refresh that dies before this finds the same snapshots due again.
            copies = shared.headers.join(times, SNAP, "left_semi").select(*COPY)
            if covered is None:
                store.replace(coverage_of(p.name), copies)
            else:
                store.upsert(coverage_of(p.name), copies, times)
        if p.finish is not None:
            rows = p.finish(rows, view)
        results[p.name] = RefreshResult(p.name, rows, stale[p.name].count(), derived)
    for p in prods:
        if results[p.name].n_stale_files:
            store.record_files(p.name, stale[p.name].select("sim", "path", "mtime"), given.get(p.name))
    for df in held:
        df.unpersist()
    return results


def _replace_by_source(
    store: ProductStore, product: SnapshotProduct, view: SnapshotView, stale: DataFrame, stored: DataFrame | None
) -> DataFrame:
    """The product with the rows of stale files replaced and those of files no longer kept removed."""
    source, kept_files = ["sim", "source_path"], _source(view.catalog)
    if stored is None:
        return store.replace(product.name, product.compute(view, view.catalog))
    if _is_empty(stale) and _is_empty(stored.join(kept_files, source, "left_anti")):
        return stored
    kept = stored.join(kept_files, source, "left_semi").join(_source(stale), source, "left_anti")
    return store.replace(product.name, kept.unionByName(product.compute(view, stale), allowMissingColumns=True))


def refresh_counts(results: dict[str, RefreshResult]) -> DataFrame:
    """One row per product: its row count after the refresh and the stale files processed."""
    frames = [
        r.rows.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("product"), "n_rows", F.lit(r.n_stale_files).cast("long").alias("n_stale_files")
        )
        for name, r in results.items()
    ]
    return reduce(DataFrame.unionByName, frames)


def user_reduction(
    name: str,
    fn: Callable[[dict[str, DataFrame]], DataFrame],
    tables: Sequence[str] = ("singles",),
    columns: dict[str, Sequence[str]] | None = None,
) -> SnapshotProduct:
    """Register a caller's per-snapshot reduction as a refreshable product.

    ``fn`` receives the declared tables (rows in use of the snapshots to
    compute, reduced to the declared columns plus the snapshot key) and
    returns rows keyed by ``(sim, ttot)``; refresh replaces them per
    snapshot exactly like the built-in products.
    """
    columns = {k: tuple(v) for k, v in (columns or {}).items()}

    def compute(view: SnapshotView, times: DataFrame) -> DataFrame:
        sub = restrict(view, times)
        frames = {}
        for t in tables:
            df = {"singles": sub.stars, "binaries": sub.binaries, "triples": sub.triples, "scalars": sub.headers}[t]
            if t in columns:
                df = df.select(*SNAP, *[c for c in columns[t] if c not in SNAP])
            frames[t] = df
        out = fn(frames)
        return out.join(sub.headers.select(*SNAP, "source_path"), SNAP, "inner")

    return SnapshotProduct(name, compute, tables=tuple(tables), columns=columns)
