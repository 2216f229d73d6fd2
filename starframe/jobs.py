"""Ready-to-run jobs: each takes a Spark session and an archive folder and returns a table.

The archive folder holds the raw tables as Parquet (``snap_files``,
``snap_scalars``, ``snap_singles``, ``snap_binaries``, ``snap_triples``,
``log_lines``, ``scan_manifest``, ``gw_catalog``). Every job reads the whole
archive lazily and returns a DataFrame; nothing is computed until the caller
runs an action. Jobs that keep state (stores, refreshes, streams) write it
under the session's shared checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starframe import params
from starframe.operators import density, distributions, events, evolution, geometry, histories, populations, profiles
from starframe.operators import snapshots as snap
from starframe.plans import intake
from starframe.plans import refresh as rf
from starframe.plans import store as st
from starframe.sources import catalog as cat
from starframe.sources import containers
from starframe.sources import logs
from starframe.sources.tables import Tables, read_table
from starframe.streaming import incremental as stream


def _view(spark: SparkSession, root: str, grid_step: float | None = 1.0) -> snap.SnapshotView:
    return snap.SnapshotView(Tables(spark, root), grid_step=grid_step)


# --- catalog and headers ------------------------------------------------------


def snapshot_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Kept snapshot files with the time parsed from each name."""
    return _view(spark, root).catalog


def missing_snapshot_report(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot times missing between consecutive kept files of each run."""
    return cat.missing_snapshot_report(_view(spark, root).catalog, step=1.0)


def time_grid_sampling(spark: SparkSession, root: str, step: float | None = 1.0, skip_until: float | None = None) -> DataFrame:
    """Snapshot times a product keeps under a sampling step and resume bound."""
    v = _view(spark, root)
    return snap.time_grid_sampling(v.tables.scalars, v.catalog, step, skip_until)


def header_unit_scales(spark: SparkSession, root: str) -> DataFrame:
    """Unit scales of every kept snapshot file from its first header row."""
    v = _view(spark, root)
    kept = v.catalog.select("sim", F.col("path").alias("source_path"))
    return snap.header_unit_scales(v.tables.scalars.join(kept, ["sim", "source_path"], "left_semi"))


def snapshot_header_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """One cleaned header per snapshot in use, with physical time and density centre in pc."""
    return _view(spark, root).headers.select(*snap.HEADER_ENRICHMENT_COLUMNS)


def star_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Every star row in use with centred position, radius, speed, relaxation time, label and tags."""
    return _view(spark, root).enriched_stars_with_n0.select(*snap.STAR_ENRICHMENT_COLUMNS)


def remnant_display_values(spark: SparkSession, root: str) -> DataFrame:
    """Display luminosity and temperature, with neutron stars and black holes made visible."""
    return _view(spark, root).enriched_stars.select(
        "sim", "ttot", "name", "kw", "lum", "teff", "lum_display", "teff_display"
    )


def binary_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Every binary row in use with pair identity, masses, labels, orbit, binding energy and GW time."""
    return _view(spark, root).enriched_binaries.select(*snap.BINARY_ENRICHMENT_COLUMNS)


def bulk_velocity_check(spark: SparkSession, root: str) -> DataFrame:
    """Mass-weighted mean stellar velocity per snapshot, flagged above 1 km/s."""
    return snap.bulk_velocity(_view(spark, root).stars, threshold=params.DEFAULTS.bulk_velocity_kms)


def snapshot_slice(spark: SparkSession, root: str, sim: str = "n1k_sb20_r00", ttot: float = 40.0) -> DataFrame:
    """Stars and binaries of one run at one exact time, with header count checks."""
    return snap.snapshot_slice(_view(spark, root), sim, ttot)


def snapshot_table_union(spark: SparkSession, root: str) -> DataFrame:
    """Each raw snapshot table rebuilt as the union of its per-run parts (one part narrowed)."""
    t = Tables(spark, root)
    frames = {}
    for name in ("snap_scalars", "snap_singles", "snap_binaries", "snap_triples"):
        df = t.get(name)
        main = df.filter(F.col("sim") == "main_n1m_sb20")
        rest = df.filter(F.col("sim") != "main_n1m_sb20").drop(df.columns[-1])
        frames[name] = [main, rest]
    return snap.union_counts(snap.table_union(frames))


def snapshot_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Headers, stars, binaries and triples of newly delivered containers, one row each with the name of its table."""
    decoded = containers.decode_containers(Tables(spark, root).containers)
    named = [rows.select(F.lit(name).alias("table_name"), "*") for name, rows in decoded.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)


def container_steps(spark: SparkSession, root: str) -> DataFrame:
    """Every step of the delivered containers, and why it is left out where it is."""
    return containers.container_steps(Tables(spark, root).containers).select("sim", "source_path", "step", "ttot", "state")


def enriched_snapshot_store(spark: SparkSession, root: str) -> DataFrame:
    """Write the enriched snapshot tables partitioned by run and time; count what was stored."""
    store = st.ProductStore(spark, st.scratch_root(spark, "enriched"))
    return intake.stored_rows(intake.take_in(store, _view(spark, root)))


# --- profiles -----------------------------------------------------------------


def current_mass_lagrangian_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: statistics inside 18 enclosed-mass spheres and the core."""
    v = _view(spark, root)
    return profiles.every_snapshot(profiles.lagrangian_profile(v.positioned_stars), v.headers)


def lagrangian_profile_wide(spark: SparkSession, root: str) -> DataFrame:
    """The same profile, one row per snapshot and one column per statistic and shell."""
    return profiles.profile_wide(current_mass_lagrangian_profile(spark, root))


def profile_log_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The current-mass profile in long form beside the run's own Lagrangian log at the same times."""
    log = logs.lagrangian_log_profile(_logs(spark, root), with_time_nb=True)
    return profiles.profile_log_comparison(current_mass_lagrangian_profile(spark, root), log)


def mass_segregation_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot and region, mean stellar mass relative to the cluster mean."""
    return profiles.mass_segregation(current_mass_lagrangian_profile(spark, root))


def core_region_statistics(spark: SparkSession, root: str, predicate=None) -> DataFrame:
    """The profile statistics for a caller's subset of each snapshot's stars (default r <= 1 pc)."""
    pred = predicate if predicate is not None else (F.col("r_pc") <= 1.0)
    v = _view(spark, root)
    found = profiles.region_statistics(v.enriched_stars, pred)
    return v.headers.select("sim", "ttot").join(found, ["sim", "ttot"], "left").fillna(0, ["nshell"])


def approx_lagrangian_radii(spark: SparkSession, root: str) -> DataFrame:
    """10%, 50% and 90% mass radii per snapshot from one aggregation and a small window."""
    v = _view(spark, root)
    return profiles.every_snapshot(profiles.mass_radii(v.positioned_stars), v.headers, ("10%", "50%", "90%"))


# --- populations ----------------------------------------------------------------


def binaries_with_stellar_type(spark: SparkSession, root: str, stellar_type: str | None = None, kw: int | None = None) -> DataFrame:
    """Binary rows in use with a member of the requested type (default: black holes)."""
    if stellar_type is None and kw is None:
        kw = params.KW_BH
    populations.resolve_stellar_type(stellar_type, kw)
    return populations.binaries_with_stellar_type(_view(spark, root).binaries, stellar_type, kw)


def primordial_binaries(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive-name pairs bound at time zero in each run's first file."""
    v = _view(spark, root)
    return populations.primordial_binaries(v.tables.binaries, v.catalog)


def primordial_binary_errors(spark: SparkSession, root: str) -> DataFrame:
    """Runs without time-zero binary rows in their first file."""
    v = _view(spark, root)
    return populations.primordial_errors(v.tables.binaries, v.catalog)


def b_type_binaries(spark: SparkSession, root: str) -> DataFrame:
    """Binary rows in use with a B-type member, flagged when primordial."""
    v = _view(spark, root)
    prim = populations.primordial_binaries(v.tables.binaries, v.catalog)
    return populations.b_type_binaries(v.binaries, prim)


def compact_binary_hits(spark: SparkSession, root: str) -> DataFrame:
    """Binary rows in use classed as GW source, pulsar or X-ray binary."""
    return populations.compact_binary_hits(_view(spark, root).binaries)


def compact_binary_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    """First and last sighting of each compact pair per category."""
    hits = populations.compact_binary_hits(_view(spark, root).binaries, keep_row_index=True)
    return populations.compact_binary_lifetimes(hits)


def compact_binary_census(spark: SparkSession, root: str) -> DataFrame:
    """Distinct compact pairs per run and category, with the output scanned."""
    v = _view(spark, root)
    return populations.compact_binary_census(v.headers, populations.compact_binary_hits(v.binaries))


def approx_compact_census(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct compact pairs per run and category."""
    return populations.approx_compact_census(populations.compact_binary_hits(_view(spark, root).binaries))


def notable_binary_tags(spark: SparkSession, root: str) -> DataFrame:
    """Eight astrophysical tags per binary row in use."""
    return populations.notable_binary_tags(_view(spark, root).binaries)


def compact_object_stars(spark: SparkSession, root: str) -> DataFrame:
    """White dwarfs, neutron stars and black holes among the star rows in use."""
    return populations.compact_object_stars(_view(spark, root).enriched_stars)


def hard_soft_fractions(spark: SparkSession, root: str) -> DataFrame:
    """Hard and soft binary counts and fractions per snapshot."""
    v = _view(spark, root)
    return populations.hard_soft_fractions(v.headers, v.enriched_binaries)


def type_census(spark: SparkSession, root: str) -> DataFrame:
    """Stars per type and compact binaries per pair label, per snapshot."""
    v = _view(spark, root)
    return populations.type_census(v.stars, v.binaries)


def gw_inspiral_candidates(spark: SparkSession, root: str) -> DataFrame:
    """BH-BH and BH-NS pairs that merge within the age of the universe."""
    return populations.gw_inspiral_candidates(_view(spark, root).enriched_binaries)


def primordial_survival(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot, how many primordial pairs are still bound."""
    v = _view(spark, root)
    prim = populations.primordial_binaries(v.tables.binaries, v.catalog)
    return populations.primordial_survival(v.headers, v.binaries, prim)


def binary_companion_components(spark: SparkSession, root: str) -> DataFrame:
    """Families of stars linked through shared binary membership, per run."""
    return populations.companion_components(_view(spark, root).binaries, checkpoint=st.checkpointer(spark))


# --- histories --------------------------------------------------------------------


def _histories(spark, root, **kw) -> DataFrame:
    v = _view(spark, root, grid_step=None)
    return histories.particle_histories(v.stars, v.binaries, **kw)


def particle_histories(spark: SparkSession, root: str) -> DataFrame:
    """One row per tracked star and snapshot time with its state and companion."""
    return _histories(spark, root).select(*histories.HISTORY_COLUMNS)


def history_store_lookup(spark: SparkSession, root: str, sim: str = "n1k_sb20_r00", name: int = 12) -> DataFrame:
    """Store every history in files by range of stars, then read one star back."""
    path, rows = st.scratch_root(spark, "histories"), particle_histories(spark, root)
    histories.history_store_write(rows, path)
    return histories.history_store_lookup(spark, path, sim, name, rows.schema).select(
        "sim", "name", "ttot", "state", "companion_name", "mass"
    )


def particle_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per tracked star: counts, time range, masses and types in order of appearance."""
    return histories.particle_summary(_histories(spark, root))


def history_state_view(spark: SparkSession, root: str) -> DataFrame:
    """Per history row: binary flag, effective position, pericentre, speed and capped GW time."""
    v = _view(spark, root, grid_step=None)
    h = histories.particle_histories(v.stars, v.binaries, with_geometry=True)
    return histories.history_state_view(h, v.headers)


def orbit_extent_per_star(spark: SparkSession, root: str) -> DataFrame:
    """Per tracked star: ever in a binary, and its widest orbit capped at 5000 au."""
    return histories.orbit_extent_per_star(_histories(spark, root))


def nearest_snapshot(spark: SparkSession, root: str, t: float = 2.3) -> DataFrame:
    """Per tracked star, the history row closest to time ``t``."""
    return histories.nearest_snapshot(_histories(spark, root), t)


def history_time_range(spark: SparkSession, root: str, window=(2.0, 4.0)) -> DataFrame:
    """History rows inside a time window."""
    return histories.history_time_range(_histories(spark, root), window).select("sim", "name", "ttot", "state")


def history_resampling(spark: SparkSession, root: str, step: float = 1.0) -> DataFrame:
    """Each history thinned to at most one row per grid interval."""
    return histories.history_resampling(_histories(spark, root), step).select("sim", "name", "ttot", "state")


def lost_star_cutoff(spark: SparkSession, root: str, max_missing: int = 5) -> DataFrame:
    """Where each history ends after five consecutive absent files."""
    v = _view(spark, root, grid_step=None)
    return histories.lost_star_cutoff(v.stars, v.binaries, v.catalog, max_missing)


def remnant_formation(spark: SparkSession, root: str) -> DataFrame:
    """When each remnant formed, from what star, and whether its binary and the cluster kept it."""
    return histories.remnant_formation(_histories(spark, root))


def companion_changes(spark: SparkSession, root: str) -> DataFrame:
    """Moments when a star gains, loses or exchanges its companion."""
    return histories.companion_changes(_histories(spark, root))


def escaper_census(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: stars lost since the previous time, their mass, and newcomers."""
    v = _view(spark, root)
    return histories.escaper_census(v.headers, v.stars, v.binaries)


def imbh_histories(spark: SparkSession, root: str) -> DataFrame:
    """Full histories of every star that is ever an intermediate-mass black hole."""
    v = _view(spark, root)
    names = v.enriched_stars.filter("is_imbh").select("sim", "name").distinct()
    return _histories(spark, root, names=names).select("sim", "name", "ttot", "state", "mass", "companion_name")


# --- evolution --------------------------------------------------------------------


def cluster_evolution_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: bound mass, half-mass and core radius, binary fraction and black holes."""
    v = _view(spark, root)
    return evolution.cluster_evolution_summary(v.headers, v.stars, v.binaries)


def density_centres(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: density centre and core radius found from its objects, to check or replace the header's."""
    v = _view(spark, root)
    return density.density_centres(v.headers, evolution.cluster_objects(v.stars, v.binaries), st.checkpointer(spark))


def binary_fates(spark: SparkSession, root: str) -> DataFrame:
    """For every binary of every run: how long it lasted, how its orbit changed and how it ended."""
    v = _view(spark, root)
    prim = populations.primordial_binaries(v.tables.binaries, v.catalog)
    return evolution.binary_fates(v.headers, v.stars, v.binaries, merger_events(spark, root), prim)


def gw_merger_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Gravitational-wave mergers within the age of the universe: in the cluster, in binaries it holds and in those that left."""
    v = _view(spark, root)
    prim = populations.primordial_binaries(v.tables.binaries, v.catalog)
    events = merger_events(spark, root)
    fates = evolution.binary_fates(v.headers, v.stars, v.binaries, events, prim)
    return evolution.gw_merger_forecast(events, fates, v.enriched_binaries, prim)


def merger_progenitors(spark: SparkSession, root: str) -> DataFrame:
    """Each compact-object merger with the last sightings, partners and origin of its members."""
    v = _view(spark, root, grid_step=None)
    prim = populations.primordial_binaries(v.tables.binaries, v.catalog)
    return evolution.merger_progenitors(merger_events(spark, root), v.stars, v.binaries, prim)


def merger_trees(spark: SparkSession, root: str) -> DataFrame:
    """Each merger with the generations and stars behind it, to find objects that grow by merging again and again."""
    return evolution.merger_trees(merger_events(spark, root), st.checkpointer(spark))


# --- geometry -----------------------------------------------------------------------


def hierarchical_triples(spark: SparkSession, root: str) -> DataFrame:
    """Stars bound to a binary within a thousand semi-major axes of it."""
    v = _view(spark, root)
    return geometry.hierarchical_triples(v.stars, v.binaries).drop("row_index")


def higher_order_multiples(spark: SparkSession, root: str) -> DataFrame:
    """Binaries with more than one third-body candidate."""
    v = _view(spark, root)
    return geometry.higher_order_multiples(v.stars, v.binaries)


def binary_member_orbits(spark: SparkSession, root: str) -> DataFrame:
    """Member positions about the barycentre and member orbit sizes."""
    return geometry.binary_member_orbits(_view(spark, root).binaries)


def keplerian_elements(spark: SparkSession, root: str) -> DataFrame:
    """Orbital elements of every binary row from its relative state."""
    return geometry.keplerian_elements(_view(spark, root).binaries)


def orbit_tracks(spark: SparkSession, root: str, n: int = 600) -> DataFrame:
    """Sampled relative and member orbits of each bound binary, on the xy plane."""
    return geometry.orbit_tracks(_view(spark, root).binaries, n)


def orbital_frame_positions(spark: SparkSession, root: str) -> DataFrame:
    """Star positions on the cluster's galactic radial, tangential and normal axes."""
    return geometry.orbital_frame_positions(_view(spark, root).positioned_stars)


def galactic_orbit_track(spark: SparkSession, root: str) -> DataFrame:
    """The cluster's galactic position and velocity per snapshot time."""
    v = _view(spark, root)
    return geometry.galactic_orbit_track(geometry.galactic_orbit_candidates(v.tables.scalars, v.catalog))


# --- distributions ---------------------------------------------------------------------


def star_density_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot, 100 x 100 bin counts and marginals of the three star diagrams."""
    return distributions.star_density_histograms(_view(spark, root).display_stars)


def binary_density_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot, 100 x 100 bin counts and marginals of the eight binary diagrams."""
    return distributions.binary_density_histograms(_view(spark, root).enriched_binaries)


def compact_binary_scatter(spark: SparkSession, root: str) -> DataFrame:
    """Point tables behind the compact-binary scatter diagrams."""
    return distributions.compact_binary_scatter(_view(spark, root).enriched_binaries)


def range_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot, each plotted quantity's range against its plot limits."""
    v = _view(spark, root)
    return distributions.range_audit(v.display_stars, v.enriched_binaries)


def luminosity_normalisation(spark: SparkSession, root: str) -> DataFrame:
    """Per star row, log luminosity scaled to 0..1 within its snapshot."""
    return distributions.luminosity_normalisation(_view(spark, root).display_stars)


def main_sequence_only(rows: DataFrame) -> DataFrame:
    """An example caller transform: keep main-sequence stars (types 0 and 1)."""
    return rows.filter(F.col("kw").isin(0, 1))


def user_pretransform(spark: SparkSession, root: str, transform=main_sequence_only) -> DataFrame:
    """Star density histograms after a caller's table function (default: main sequence only)."""
    return distributions.star_density_histograms(_view(spark, root).display_stars, pretransform=transform)


# --- logs and events ----------------------------------------------------------------


def _logs(spark, root) -> DataFrame:
    return read_table(spark, root, "log_lines")


def merger_events(spark: SparkSession, root: str) -> DataFrame:
    """Collision and coalescence events, cleaned of restart rollbacks."""
    return logs.merger_events(_logs(spark, root))


def compact_mergers(spark: SparkSession, root: str) -> DataFrame:
    """Merger events between two black holes and between two compact objects."""
    return logs.compact_mergers(logs.merger_events(_logs(spark, root)))


def gw_catalog_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Observed mass ratios with propagated asymmetric errors."""
    return events.gw_catalog_ratios(read_table(spark, root, "gw_catalog"))


def simulated_vs_observed_mergers(spark: SparkSession, root: str) -> DataFrame:
    """Simulated compact mergers and observed events in one table."""
    merged = logs.compact_mergers(logs.merger_events(_logs(spark, root)))
    return events.simulated_vs_observed_mergers(merged, F.broadcast(read_table(spark, root, "gw_catalog")))


def binary_listings(spark: SparkSession, root: str) -> DataFrame:
    """The runs' binary and wide-binary listings as tables."""
    return logs.binary_listings(_logs(spark, root))


def lagrangian_log_profile(spark: SparkSession, root: str) -> DataFrame:
    """The runs' own Lagrangian logs, cleaned, in physical units, long form."""
    return logs.lagrangian_log_profile(_logs(spark, root))


def lagr_rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lagrangian log lines dropped for a non-numeric field."""
    return logs.lagr_rejected_lines(_logs(spark, root))


def cluster_mass_series(spark: SparkSession, root: str) -> DataFrame:
    """Total bound cluster mass over time from the Lagrangian logs."""
    return logs.cluster_mass_series(logs.lagrangian_log_profile(_logs(spark, root)))


def profile_series_selection(spark: SparkSession, root: str, metric: str = "rlagr", shells=params.DEFAULTS.profile_shells) -> DataFrame:
    """One metric's time series at the configured shells."""
    return logs.profile_series_selection(logs.lagrangian_log_profile(_logs(spark, root)), metric, shells)


def unit_scales(spark: SparkSession, root: str) -> DataFrame:
    """Length, velocity, mass and time scales of each run."""
    return logs.unit_scales(_logs(spark, root))


def run_parameters(spark: SparkSession, root: str, keys=("N",)) -> DataFrame:
    """Chosen input-deck parameters of each run."""
    return logs.run_parameters(_logs(spark, root), list(keys))


# --- refresh and streams -------------------------------------------------------------


def changed_file_detection(spark: SparkSession, root: str, products=None, force: bool = False, options=None) -> DataFrame:
    """Kept files each stored product must reprocess, and why."""
    t = Tables(spark, root)
    v = snap.SnapshotView(t)
    if products is None:
        products = [r[0] for r in t.manifest.select("product").distinct().orderBy("product").collect()]
    return rf.changed_files(v.catalog, t.manifest, products, force, options).select("product", "sim", "path", "reason")


def snapshot_summary(frames: dict[str, DataFrame]) -> DataFrame:
    """An example user reduction: per snapshot star count, stellar mass and binary fraction."""
    s = frames["singles"].groupBy("sim", "ttot").agg(
        F.count(F.lit(1)).alias("n_stars"), F.sum("mass").alias("stellar_mass")
    )
    b = frames["binaries"].groupBy("sim", "ttot").agg(F.count(F.lit(1)).alias("n_binaries"))
    out = s.join(b, ["sim", "ttot"], "full").fillna(0, ["n_stars", "n_binaries"])
    total = F.col("n_stars") + 2 * F.col("n_binaries")
    return out.withColumn("binary_fraction", F.when(total > 0, 2 * F.col("n_binaries") / total))


def user_snapshot_reduction(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a user-registered per-snapshot reduction like a built-in product."""
    t = Tables(spark, root)
    store = st.ProductStore(spark, st.scratch_root(spark, "reduction"))
    store.replace(st.MANIFEST, t.manifest)
    product = rf.user_reduction(
        "snapshot_summary", snapshot_summary, tables=("singles", "binaries"), columns={"singles": ("mass",), "binaries": ("m1", "m2")}
    )
    res = rf.refresh(spark, t, store, [product])
    return res["snapshot_summary"].rows.drop("source_path")


def streaming_compact_binary_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    """Compact-binary lifetimes kept current while binary rows stream in."""
    work = st.scratch_root(spark, "stream-lifetimes")
    src = stream.read_stream(spark, root, "snap_binaries.parquet", "snap_binaries")
    out = stream.stream_compact_binary_lifetimes(
        spark, src, Tables(spark, root), st.ProductStore(spark, work + "/store"), work + "/checkpoint"
    )
    return out.select("sim", "category", "lo_name", "hi_name", "first_ttot", "last_ttot", "n_seen")


def streaming_merger_events(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned merger-event catalog kept current while log lines stream in."""
    work = st.scratch_root(spark, "stream-mergers")
    src = stream.read_stream(spark, root, "log_lines.parquet", "log_lines")
    out = stream.stream_merger_events(spark, src, st.ProductStore(spark, work + "/store"), work + "/checkpoint")
    return out.select("sim", "merger_type", "time_nb", "name1", "name2", "primary_mass")


def streaming_snapshot_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Lagrangian profiles of snapshots computed as star rows stream in."""
    work = st.scratch_root(spark, "stream-profiles")
    src = stream.read_stream(spark, root, "snap_singles.parquet", "snap_singles")
    out = stream.stream_snapshot_profiles(
        spark, src, Tables(spark, root), st.ProductStore(spark, work + "/store"), work + "/checkpoint"
    )
    return out.select("sim", "ttot", "shell", "rlagr", "nshell")
