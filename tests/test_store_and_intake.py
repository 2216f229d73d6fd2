"""Deltas of the product store, decoding of containers, and the intake of changed files into the enriched store."""

import pytest
from pyspark.sql import functions as F

from starframe.operators.snapshots import SnapshotView
from starframe.plans import intake
from starframe.plans import store as st
from starframe.sources import containers as boxes
from starframe.sources.tables import SCHEMAS, Tables

from frames import data_root

PATH = "/a/run/incoming/snap.40_7.h5part"
LISTED = "timestamp'2026-02-01'"


def header(time, stars=3.0):
    values = [0.0] * 70
    values[0], values[2], values[4], values[10], values[67] = time, 2.0, stars, 0.5, stars
    return values


def step(number, time=None, stars=3, path=PATH, **arrays):
    """The arrays of a step, made up for the tests."""
    found = {"001 X1": [float(i) for i in range(stars)], "023 M": [1.0] * stars, "032 Name": [float(stars - i) for i in range(stars)]}
    found |= {"000 Scalars": header(time, float(stars))} if time is not None else {}
    return [("run", path, f"Step#{number}", name, values) for name, values in (found | arrays).items()]


def containers(spark, *steps):
    return spark.createDataFrame([row for s in steps for row in s], SCHEMAS["snap_containers"])


def test_containers_of_every_kind_of_step(spark, monkeypatch):
    monkeypatch.setattr(boxes, "CHUNK", 2)
    rows = containers(
        spark, step(0, 7.0, 5, **{"033 Type": [9.0] * 5, "031 KW": [1.0, float("nan"), 3.0, 4.0, 14.0]}),
        step(1, 8.0, **{"032 Name": [1.0]}), step(2, 8.0), step(10, 8.0, 4), step(3), step(4, float("nan")),
        step(5, 9.0, 0, **{"161 Bin Name1": [11.0], "163 Bin cm Name": [99.0], "176 Bin cm Name": [5.0], "154 Bin A[au]": [float("nan")]}),
        [("run", PATH, "Units", "scales", [1.0])], step(6, 10.0, 1, **{"248 Mer NAM1": [3.0], "207 Mer M1": [2.5]}),
    )
    states = {r.step: r.state for r in boxes.container_steps(rows).collect()}
    assert states == {0: "read", 1: "broken", 2: "read", 10: "repeated", 3: "no header", 4: "no header", 5: "read", 6: "read"}
    tables = boxes.decode_containers(rows)
    assert {name: t.schema.names for name, t in tables.items()} == {name: SCHEMAS[name].names for name in tables}
    assert all([f.dataType for f in t.schema] == [f.dataType for f in SCHEMAS[n]] for n, t in tables.items())
    stars = tables["snap_singles"].orderBy("step", "row_index").collect()
    assert [(r.step, r.row_index, r.x1, r.name) for r in stars if r.step == 0] == [(0, i, float(i), 5 - i) for i in range(5)]
    assert [r.kw for r in stars if r.step == 0] == [1, None, 3, 4, 14]
    assert [(r.step, r.ttot, r.kw, r.lum, r.file_time) for r in stars if r.step == 2] == [(2, 8.0, None, None, 7.0)] * 3
    (pair,), (triple,) = tables["snap_binaries"].collect(), tables["snap_triples"].collect()
    assert (pair.name1, pair.name2, pair.cm_name, pair.row_index) == (11, None, 99, 0) and pair.a_au != pair.a_au
    assert (triple.nam1, triple.m1, triple.nam2, triple.ttot) == (3, 2.5, None, 10.0)
    heads = {r.step: r for r in tables["snap_scalars"].collect()}
    assert sorted(heads) == [0, 2, 5, 6] and (heads[0].ttot, heads[0].rbar, heads[0].n_single) == (7.0, 2.0, 5.0)
    assert all(t.count() == 0 for t in boxes.decode_containers(rows.limit(0)).values())


def test_deltas_replace_keys_and_are_merged(spark, monkeypatch):
    monkeypatch.setattr(st, "MAX_DELTAS", 2)
    store = st.ProductStore(spark, st.scratch_root(spark, "t-deltas"))
    rows = lambda *r: spark.createDataFrame(list(r), "k int, v string")
    keys = lambda *k: spark.createDataFrame([(i,) for i in k], "k int")
    want = {}
    for number, (ks, new) in enumerate([((1, 2, 3), "abc"), ((2,), "x"), ((3, 4), " z"), ((1,), " "), ((5,), "q"), ((2, 5), "yp")], 1):
        values = {k: v for k, v in zip(ks, new) if v != " "}
        want = {k: v for k, v in want.items() if k not in ks} | values
        stored = store.upsert("p", rows(*values.items()), keys(*ks), order=["k"])
        assert {r.k: r.v for r in stored.collect()} == values
        for reader in (store, st.ProductStore(spark, store.root)):
            assert {r.k: r.v for r in reader.read("p").collect()} == want
            assert reader.version("p") == number and len(reader._parts("p")) <= 3


@pytest.fixture
def archive(spark):
    """Made up for the tests: two listed files that share time 1, the later one winning, and a container."""
    old, new = "/a/run/out/snap.40_0.h5part", "/a/run/more/snap.40_1.h5part"
    decoded = boxes.decode_containers(
        containers(spark, step(0, 0.0, 2, old), step(1, 1.0, 3, old), step(0, 1.0, 4, new), step(1, 2.0, 5, new))
    )
    files = spark.createDataFrame([("run", old, 1), ("run", new, 1)], "sim string, path string, day int")
    return Tables(spark, files=files, containers=containers(spark, step(0, 7.0, 6), step(1, 8.0, 7)), **decoded)


def with_times(tables, files):
    day = F.expr(f"{LISTED} - make_interval(0, 0, 0, day + 2)")
    return tables.with_frames(files=files.select("sim", "path", day.alias("mtime"), F.lit(1).cast("long").alias("size_bytes"), F.expr(LISTED).alias("listed_at")))


def stored(summary):
    return {r.ttot: (r.source_path.split("/")[3], r.step, r.n_stars, r.star_mass) for r in summary.collect()}


def test_intake_follows_delivered_rewritten_and_removed_files(spark, archive):
    store, files = st.ProductStore(spark, st.scratch_root(spark, "t-intake")), archive.files
    listed = with_times(archive, files)
    first = stored(intake.take_in(store, SnapshotView(listed)))
    assert first == {0.0: ("out", 0, 2, 2.0), 1.0: ("more", 0, 4, 4.0), 2.0: ("more", 1, 5, 5.0)}
    whole = intake.with_containers(listed)
    second = stored(intake.take_in(store, SnapshotView(whole)))
    assert second == first | {7.0: ("incoming", 0, 6, 6.0), 8.0: ("incoming", 1, 7, 7.0)}
    names = store._rows(store._parts("singles")[-1])
    assert {r.ttot for r in names.collect()} == {7.0, 8.0}
    assert [r.name for r in names.filter("ttot = 7").collect()] == [1, 2, 3, 4, 5, 6]

    # Nothing changed: no star is read, as a table that cannot be read shows.
    unread = whole.with_frames(singles=whole.singles.withColumn("mass", F.raise_error(F.lit("read")).cast("double")))
    assert stored(intake.take_in(store, SnapshotView(unread))) == second and store.version("singles") == 2

    # The later file is rewritten without time 2, then removed, so that the older copy of time 1 is used.
    lost = {n: whole.get(n).filter("not (source_path like '%/more/%' and ttot = 2)") for n in ("scalars", "singles")}
    rewritten = with_times(whole.with_frames(**lost), files.withColumn("day", F.when(F.col("path").contains("more"), 0).otherwise(F.col("day"))))
    third = stored(intake.take_in(store, SnapshotView(rewritten)))
    assert third == {t: v for t, v in first.items() if t != 2.0}
    removed = with_times(archive, files.filter("path not like '%/more/%'"))
    assert stored(intake.take_in(store, SnapshotView(removed))) == {0.0: ("out", 0, 2, 2.0), 1.0: ("out", 1, 3, 3.0)}
    assert store.read("singles").groupBy("ttot").count().count() == 2


def test_intake_reads_headers_once(spark, archive):
    read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(value):
        read.add(1)
        return value

    listed = with_times(archive, archive.files)
    listed = listed.with_frames(scalars=listed.scalars.withColumn("rc", counted("rc")))
    assert intake.take_in(st.ProductStore(spark, st.scratch_root(spark, "t-headers")), SnapshotView(listed)).count() == 3
    assert read.value == archive.scalars.count() == 4


def test_listed_files_are_not_decoded_again(spark):
    known = "/a/run/out/snap.40_1.h5part"
    files = spark.createDataFrame([("run", known, 1)], "sim string, path string, day int")
    rows = containers(spark, step(0, 7.0, 6), step(0, 1.0, 4, known))
    whole = intake.with_containers(with_times(Tables(spark, containers=rows), files))
    assert [(r.source_path, r.ttot) for r in whole.scalars.collect()] == [(PATH, 7.0)]
    assert sorted(r.path for r in whole.files.collect()) == sorted([PATH, known])


def test_snapshots_near_in_time_share_a_file(spark, archive):
    path = "/a/run/out/snap.40_0.h5part"
    decoded = boxes.decode_containers(containers(spark, *[step(t, float(t), 3, path) for t in range(20)]))
    listed = with_times(Tables(spark, **decoded), archive.files.filter(F.col("path") == path))
    store = st.ProductStore(spark, st.scratch_root(spark, "t-spans"))
    assert intake.take_in(store, SnapshotView(listed)).count() == 20
    rows = store.read("singles")
    assert len(rows.inputFiles()) == 2
    for span, times in ((0, range(16)), (1, range(16, 20))):
        assert [(r.ttot, r.name) for r in rows.filter(F.col("time_span") == span).collect()] == [(t, n) for t in times for n in (1, 2, 3)]


def test_enriched_store_reads_back_one_run_and_chosen_columns(spark):
    view = SnapshotView(Tables(spark, data_root("sf0.01")).with_frames(triples=spark.createDataFrame([], SCHEMAS["snap_triples"])))
    store = st.ProductStore(spark, st.scratch_root(spark, "t-enriched"))
    counts = intake.stored_rows(intake.take_in(store, view))
    assert counts.filter("table_name = 'singles'").agg(F.sum("n_rows")).first()[0] == view.stars.count()
    back = intake.read_table(store, "singles", sim="n1k_sb20_r00", columns=["name", "r_pc", "stellar_type"])
    want = view.enriched_stars_with_n0.filter("sim = 'n1k_sb20_r00'").select(back.columns)
    assert back.columns == ["sim", "ttot", "name", "r_pc", "stellar_type"]
    assert back.exceptAll(want).count() == want.exceptAll(back).count() == 0
    triples = intake.read_table(store, "triples")
    assert triples.count() == 0 and set(triples.columns) == set(view.triples.columns)
