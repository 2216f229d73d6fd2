"""Incremental refresh and streaming equal a rebuild; plans stay distributed and JVM-side."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starframe import jobs
from starframe.operators import histories, populations
from starframe.operators.snapshots import SnapshotView
from starframe.plans import refresh as rf
from starframe.plans import store as st
from starframe.sources.tables import Tables

from frames import data_root


def same_rows(a, b):
    a, b = a.cache(), b.cache()
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.01")


def test_refresh_from_empty_store_then_unchanged(spark, root):
    tables = Tables(spark, root)
    store = st.ProductStore(spark, st.scratch_root(spark, "t-refresh"))
    res = rf.refresh(spark, tables, store, [rf.PROFILE, rf.ORBIT])
    assert res[rf.PROFILE].n_stale_files > 0
    want = jobs.current_mass_lagrangian_profile(spark, root)
    assert same_rows(res[rf.PROFILE].rows.select(*want.columns), want)
    again = rf.refresh(spark, tables, store, [rf.PROFILE, rf.ORBIT])
    assert again[rf.PROFILE].n_stale_files == 0 and again[rf.ORBIT].n_stale_files == 0
    assert store.version(rf.PROFILE) == 1  # an unchanged rerun writes nothing


def test_refresh_replaces_rows_of_rewritten_files_even_when_now_empty(spark, root):
    tables = Tables(spark, root)
    view = SnapshotView(tables)
    store = st.ProductStore(spark, st.scratch_root(spark, "t-census"))
    rf.refresh(spark, tables, store, [rf.CENSUS])
    # Made-up stale state: a stored hit that the current files do not contain, from a file whose mtime changed.
    any_file = view.headers.select("sim", "ttot", "source_path").orderBy("sim", "ttot").first()
    bogus = spark.createDataFrame(
        [(any_file.sim, any_file.ttot, 0.0, 0, "gw_source", -1, -2, 14, 14, any_file.source_path)],
        "sim string, ttot double, time_myr double, row_index long, category string, lo_name long, hi_name long, kw1 int, kw2 int, source_path string",
    )
    store.replace(rf.CENSUS, store.read(rf.CENSUS).unionByName(bogus))
    m = store.manifest()
    older = m.withColumn(
        "mtime", F.when(F.col("path") == any_file.source_path, F.col("mtime") - F.expr("INTERVAL 1 DAY")).otherwise(F.col("mtime"))
    )
    store.replace(st.MANIFEST, older)
    res = rf.refresh(spark, tables, store, [rf.CENSUS])
    assert res[rf.CENSUS].n_stale_files == 1
    want = populations.compact_binary_hits(view.binaries)
    cols = ["sim", "ttot", "category", "lo_name", "hi_name"]
    assert same_rows(res[rf.CENSUS].rows.select(*cols), want.select(*cols))


def test_refresh_equals_rebuild_after_a_lost_time_and_a_removed_winner(spark):
    star_count = rf.user_reduction(
        "star_count", lambda t: t["singles"].groupBy("sim", "ttot").agg(F.count("name").alias("n")), columns={"singles": ("name",)}
    )
    products = [rf.PROFILE, rf.ORBIT, rf.CENSUS, rf.BTYPE, star_count]
    tables = Tables(spark, data_root("sf0.001"))
    headers = SnapshotView(tables).headers
    first, last = headers.orderBy("sim", "ttot").first(), headers.orderBy(F.desc("sim"), F.desc("ttot")).first()
    # Made up for this test: an older copy of the first file, which lacks a star of each snapshot.
    older = lambda c: F.regexp_replace(c, "/([^/]+)$", "/older/$1")
    copies = {
        n: tables.get(n).filter(F.col("source_path") == first.source_path).withColumn("source_path", older("source_path"))
        for n in ("scalars", "singles", "binaries", "triples")
    }
    copies["singles"] = copies["singles"].filter("row_index > 0")
    copies["files"] = tables.files.filter(F.col("path") == first.source_path).withColumn("path", older("path"))
    tables = tables.with_frames(**{n: tables.get(n).unionByName(c) for n, c in copies.items()})
    store = st.ProductStore(spark, st.scratch_root(spark, "t-lost"))
    rf.refresh(spark, tables, store, products)
    # The last file is rewritten without one of its times; the first one is removed, so its copy comes into use.
    lost = (F.col("source_path") == last.source_path) & (F.col("ttot") == last.ttot)
    later = F.when(F.col("path") == last.source_path, F.col("mtime") + F.expr("INTERVAL 1 SECOND")).otherwise(F.col("mtime"))
    tables = tables.with_frames(
        files=tables.files.filter(F.col("path") != first.source_path).withColumn("mtime", later),
        **{n: tables.get(n).filter(~lost) for n in copies if n != "files"},
    )
    got = rf.refresh(spark, tables, store, products)
    want = rf.refresh(spark, tables, st.ProductStore(spark, st.scratch_root(spark, "t-rebuild")), products)
    assert want["star_count"].rows.filter(F.col("source_path") == older(F.lit(first.source_path))).count() > 0
    for name, result in want.items():
        columns = [c for c, kind in result.rows.dtypes if kind != "double" or c == "ttot"]
        assert same_rows(got[name].rows.select(*columns), result.rows.select(*columns)), name


def test_products_that_read_the_same_table_share_one_scan(spark, monkeypatch):
    plans = []
    replace = st.ProductStore.replace

    def recorded(self, product, df):
        plans.append((product, df._jdf.queryExecution().optimizedPlan().toString()))
        return replace(self, product, df)

    monkeypatch.setattr(st.ProductStore, "replace", recorded)
    tables = Tables(spark, data_root("sf0.001"))
    rf.refresh(spark, tables, st.ProductStore(spark, st.scratch_root(spark, "t-shared")), [rf.CENSUS, rf.BTYPE])
    assert all("InMemoryRelation" in plan for name, plan in plans if name in (rf.CENSUS, rf.BTYPE))


def test_duplicate_product_names_are_rejected(spark, root):
    store = st.ProductStore(spark, st.scratch_root(spark, "t-dup"))
    with pytest.raises(ValueError):
        rf.refresh(spark, Tables(spark, root), store, [rf.PROFILE, rf.PROFILE])


def test_histories_follow_new_and_rewritten_files(spark, monkeypatch):
    tables = Tables(spark, data_root("sf0.001"))
    view = SnapshotView(tables, grid_step=None)
    last = view.headers.orderBy(F.desc("file_time")).first().source_path
    older = tables.with_frames(files=tables.files.filter(F.col("path") != last))
    store = st.ProductStore(spark, st.scratch_root(spark, "t-histories"))
    rf.refresh_histories(spark, older, store)
    read = []
    rows = histories.particle_histories
    monkeypatch.setattr(histories, "particle_histories", lambda stars, *a, **k: read.append(stars) or rows(stars, *a, **k))
    got = rf.refresh_histories(spark, tables, store)
    monkeypatch.undo()
    assert f"= {last})" in read[0]._jdf.queryExecution().optimizedPlan().toString()
    want = histories.particle_histories(view.stars, view.binaries, with_source=True)
    assert same_rows(got.select(want.columns), want)
    marks = want.groupBy("sim", "name").agg(F.max("ttot").alias("mark"))
    assert same_rows(store.read(f"{rf.HISTORIES}/marks"), marks)


def _split_table(spark, root, table, parts, key):
    """Write a table as several files in a new folder so a stream sees several batches."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    df = spark.read.parquet(os.path.join(root, f"{table}.parquet"))
    for i in range(parts):
        df.filter(F.pmod(F.hash(key), F.lit(parts)) == i).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    # one flat folder of files
    flat = tempfile.mkdtemp(prefix="stream-flat-")
    n = 0
    for sub in sorted(os.listdir(folder)):
        for f in os.listdir(os.path.join(folder, sub)):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, sub, f), os.path.join(flat, f"{n:03d}.parquet"))
                n += 1
    return flat


PLAN_QUERIES = [
    "current_mass_lagrangian_profile", "particle_histories", "hierarchical_triples", "star_density_histograms",
    "compact_binary_lifetimes", "escaper_census", "merger_events", "lagrangian_log_profile",
]


@pytest.mark.parametrize("query", PLAN_QUERIES)
def test_plans_have_no_python_udfs_or_cartesian_products(spark, root, query):
    plan = getattr(jobs, query)(spark, root)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_snapshot_slice_pushes_filters_to_the_scan(spark, root):
    plan = jobs.snapshot_slice(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(sim), EqualTo(sim,n1k_sb20_r00)" in plan or "EqualTo(sim,n1k_sb20_r00)" in plan


def test_refresh_that_dies_before_its_derived_tables_is_repeated(spark, monkeypatch):
    tables = Tables(spark, data_root("sf0.001"))
    store = st.ProductStore(spark, st.scratch_root(spark, "t-crash"))
    rf.refresh(spark, tables, store, [rf.CENSUS])
    gone = store.read(rf.CENSUS).first().source_path
    fewer = tables.with_frames(files=tables.files.filter(F.col("path") != gone))

    def dies(*args):
        raise RuntimeError("no space left")

    with monkeypatch.context() as broken:
        broken.setitem(rf.BUILT_IN[rf.CENSUS].derived, "lifetimes", dies)
        with pytest.raises(RuntimeError):
            rf.refresh(spark, fewer, store, [rf.CENSUS])
    again = st.ProductStore(spark, store.root)
    got = rf.refresh(spark, fewer, again, [rf.CENSUS])[rf.CENSUS].derived
    want = rf.refresh(spark, fewer, st.ProductStore(spark, st.scratch_root(spark, "t-whole")), [rf.CENSUS])[rf.CENSUS].derived
    for name in ("lifetimes", "census"):
        assert same_rows(got[name], want[name].select(got[name].columns)), name


def test_refresh_of_one_file_writes_only_its_snapshots(spark, root):
    tables = Tables(spark, root)
    store = st.ProductStore(spark, st.scratch_root(spark, "t-delta"))
    rf.refresh(spark, tables, store, [rf.PROFILE])
    path = store.read(rf.PROFILE).first().source_path
    later = F.when(F.col("path") == path, F.col("mtime") + F.expr("INTERVAL 1 SECOND")).otherwise(F.col("mtime"))
    rf.refresh(spark, tables.with_frames(files=tables.files.withColumn("mtime", later)), store, [rf.PROFILE])
    part = store._parts(rf.PROFILE)[-1]
    assert part.delta and [r[0] for r in store._rows(part).select("source_path").distinct().collect()] == [path]
    want = jobs.current_mass_lagrangian_profile(spark, root)
    assert same_rows(store.read(rf.PROFILE).select("sim", "ttot", "shell", "nshell"), want.select("sim", "ttot", "shell", "nshell"))


def test_forced_and_changed_option_refreshes_reprocess_every_file(spark, root):
    tables = Tables(spark, root)
    store = st.ProductStore(spark, st.scratch_root(spark, "t-force"))
    first = rf.refresh(spark, tables, store, [rf.ORBIT])
    n_files = first[rf.ORBIT].n_stale_files
    assert rf.refresh(spark, tables, store, [rf.ORBIT])[rf.ORBIT].n_stale_files == 0
    assert rf.refresh(spark, tables, store, [rf.ORBIT], force=True)[rf.ORBIT].n_stale_files == n_files
    changed = rf.refresh(spark, tables, store, [rf.ORBIT], options={rf.ORBIT: "grid=0.5"})
    assert changed[rf.ORBIT].n_stale_files == n_files
    want = jobs.galactic_orbit_track(spark, root)
    assert same_rows(changed[rf.ORBIT].rows.select(*want.columns), want)


def test_user_reduction_refreshes_like_a_built_in_product(spark, root):
    def heaviest_star(frames):
        return frames["singles"].groupBy("sim", "ttot").agg(F.max("mass").alias("max_mass"))

    product = rf.user_reduction("heaviest_star", heaviest_star, tables=("singles",), columns={"singles": ("mass",)})
    tables = Tables(spark, root)
    store = st.ProductStore(spark, st.scratch_root(spark, "t-user"))
    res = rf.refresh(spark, tables, store, [product])["heaviest_star"]
    want = SnapshotView(tables).stars.groupBy("sim", "ttot").agg(F.max("mass").alias("max_mass"))
    assert same_rows(res.rows.select("sim", "ttot", "max_mass"), want)
    again = rf.refresh(spark, tables, store, [product])["heaviest_star"]
    assert again.n_stale_files == 0 and store.version("heaviest_star") == 1


def test_profile_running_mass_is_spread_by_radius_bucket(spark, root):
    # Guards against Spark reusing a (run, time) partitioning for the running-mass window,
    # which would sort a whole snapshot in one task.
    plan = jobs.current_mass_lagrangian_profile(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_spread" in plan
