"""Density centres and core radii of clusters, from the distance of each object to its sixth nearest neighbour.

Objects at one place are merged first, so a pile of them is one row. Places
are sorted along the cells of a grid and cut into blocks of near ones, which
limits how far the neighbours of each can be. A block is then joined by the
places of other blocks within that limit, and holds all that its own places
need. So the rows moved and the pairs looked at grow with the objects, and no
snapshot is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starframe.functions.columns import dot3, finite

SNAP = ["sim", "ttot"]
X = ["x1", "x2", "x3"]
PLACE = [*SNAP, *X]

# The neighbour whose distance measures the density around an object.
NEIGHBOUR = 6

# Places in a block, and those whose distances are taken at once, at most.
BLOCK, PATCH = 2048, 128

PLACES = "sim string, ttot double, x1 double, x2 double, x3 double, n long, m double, m_squares double"


def _along_grid(at: list[Column]) -> Column:
    """A number for each cell of a grid of 2 ** 21 per axis, given positions from 0 to below 1; near cells have near numbers.

    Each step of three bits numbers the 512 parts of a larger cell.
    """
    cells = [F.floor(u * 2**21).cast("long") for u in at]
    parts = [F.shiftleft(F.shiftright(c, bit).bitwiseAND(F.lit(7)), 3 * bit + 3 * k) for bit in range(0, 21, 3) for k, c in enumerate(cells)]
    number = parts[0]
    for part in parts[1:]:
        number = number.bitwiseOR(part)
    return number


def _places(objects: DataFrame) -> DataFrame:
    """Each place of a snapshot with its objects' number, mass and squared masses, sorted along the grid."""
    placed = objects.filter(finite("x1") & finite("x2") & finite("x3"))
    places = placed.groupBy(*PLACE).agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("mass"), F.lit(0.0)).alias("m"),
        F.coalesce(F.sum(F.col("mass") * F.col("mass")), F.lit(0.0)).alias("m_squares"),
    )
    frame = placed.groupBy(*SNAP).agg(
        F.count(F.lit(1)).alias("_all"), *[F.min(x).alias(f"_low{x}") for x in X],
        F.greatest(*[F.max(x) - F.min(x) for x in X]).alias("_widest"),
    ).filter((F.col("_all") > NEIGHBOUR) & (F.col("_widest") > 0))
    at = [(F.col(x) - F.col(f"_low{x}")) / (F.col("_widest") * (1 + 1e-9)) for x in X]
    numbered = places.join(frame, SNAP).select(*PLACE, "n", "m", "m_squares", _along_grid(at).alias("_cell"))
    return numbered.repartitionByRange(*SNAP, "_cell").sortWithinPartitions(*SNAP, "_cell").drop("_cell")


def _parts(x: np.ndarray, rows: np.ndarray, most: int) -> Iterator[np.ndarray]:
    """``rows`` in parts of at most ``most``, halving the widest side of their box; places differ, so this ends."""
    left = [rows]
    while left:
        rows = left.pop()
        low, high = x[rows].min(axis=0), x[rows].max(axis=0)
        side = np.argmax(high - low)
        if len(rows) <= most or low[side] == high[side]:
            yield rows
            continue
        middle = low[side] / 2 + high[side] / 2
        upper = x[rows, side] > (middle if low[side] <= middle < high[side] else low[side])
        left += [rows[upper], rows[~upper]]


def _distances(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    d = [x[a, k][:, None] - x[b, k][None, :] for k in range(3)]
    return np.sqrt(d[0] * d[0] + d[1] * d[1] + d[2] * d[2])


def _nearest(x: np.ndarray, n: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
    """For places ``a``: those of ``b`` that are nearest, how far they are, and the distance to the sixth other object.

    Every place holds at least one object, so the nearest seven places, the own one included, are enough.
    """
    apart, k = _distances(x, a, b), min(NEIGHBOUR + 1, len(b))
    near = np.argpartition(apart, k - 1, axis=1)[:, :k]
    apart = np.take_along_axis(apart, near, 1)
    order = np.argsort(apart, axis=1)
    near, apart = b[np.take_along_axis(near, order, 1)], np.take_along_axis(apart, order, 1)
    enough = np.cumsum(n[near], axis=1) > NEIGHBOUR
    return near, apart, np.where(enough, apart, np.inf).min(axis=1)


def _reach(x: np.ndarray, n: np.ndarray, m: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For places ``own``: the distance to the sixth nearest other object, and the mass at other places nearer than that."""
    reach, mass, every = np.full(len(x), np.inf), np.zeros(len(x)), np.arange(len(x))
    for rows in _parts(x, own, PATCH):
        # Any places limit the distance; a few from everywhere help where a patch has hardly any.
        some = np.union1d(rows, every[:: max(1, len(x) // PATCH)])
        limit = _nearest(x, n, rows, some)[2].max()
        low, high = x[rows].min(axis=0), x[rows].max(axis=0)
        beside = np.maximum(np.maximum(low - x, x - high), 0)
        around = every[np.sqrt((beside * beside).sum(axis=1)) <= limit * (1 + 1e-9)]
        near, apart, reach[rows] = _nearest(x, n, rows, around)
        mass[rows] = np.where((apart > 0) & (apart < reach[rows][:, None]), m[near], 0.0).sum(axis=1)
    return reach[own], mass[own]


def _columns(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions, numbers of objects and masses of places."""
    return np.column_stack([np.asarray(rows.column(c)) for c in X]), *(np.asarray(rows.column(c)) for c in ("n", "m"))


def _into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted places with the number of their block in the partition, and the greatest distance of a sixth neighbour."""
    number = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        x, n, m = _columns(batch)
        sim, ttot = (np.asarray(batch.column(c).dictionary_encode().indices) for c in SNAP)
        starts = np.flatnonzero(np.r_[True, (np.diff(sim) != 0) | (np.diff(ttot) != 0)])
        block, limit = np.zeros(len(x), np.int64), np.zeros(len(x))
        for start, end in zip(starts, [*starts[1:], len(x)]):
            rows = np.arange(start, end)
            limit[rows] = _reach(x[rows], n[rows], m[rows], rows - start)[0]
            for part in _parts(x, rows, BLOCK):
                block[part], number = number, number + 1
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(block), pa.array(limit)], [*batch.schema.names, "block", "limit"])


def _reach_in_block(block: pa.Table) -> pa.Table:
    x, n, m = _columns(block)
    own = np.flatnonzero(np.asarray(block.column("own")))
    reach, mass = _reach(x, n, m, own)
    kept = block.take(pa.array(own)).select([*PLACE, "n", "m", "m_squares"])
    return kept.append_column("reach", pa.array(reach)).append_column("near_mass", pa.array(mass))


def neighbour_distances(places: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Places, sorted along the grid, with ``reach`` and ``near_mass``; a place with seven objects has reach 0."""
    cut = places.mapInArrow(_into_blocks, f"{PLACES}, block long, limit double")
    # The blocks of each partition are numbered from 0.
    cut = checkpoint(cut.withColumn("block", F.shiftleft(F.spark_partition_id().cast("long"), 40) + F.col("block")))
    boxes = cut.groupBy("block").agg(
        *[F.first(c).alias(c) for c in SNAP], F.max("limit").alias("_limit"),
        *[F.min(x).alias(f"_low{x}") for x in X], *[F.max(x).alias(f"_high{x}") for x in X],
    )
    others = boxes.select(*SNAP, F.col("block").alias("_from"), *[F.col(f"_{e}{x}").alias(f"_{e}_{x}") for e in ("low", "high") for x in X])
    gaps = [F.greatest(F.col(f"_low{x}") - F.col(f"_high_{x}"), F.col(f"_low_{x}") - F.col(f"_high{x}"), F.lit(0.0)) for x in X]
    within = F.col("_limit") * (1 + 1e-9)
    beside = boxes.join(others, SNAP).filter((F.col("block") != F.col("_from")) & (F.sqrt(dot3(gaps, gaps)) <= within))
    beside = beside.select("_from", F.col("block").alias("_to"), "_limit", *[f"_{e}{x}" for e in ("low", "high") for x in X])
    away = [F.greatest(F.col(f"_low{x}") - F.col(x), F.col(x) - F.col(f"_high{x}"), F.lit(0.0)) for x in X]
    columns = [*PLACE, "n", "m", "m_squares"]
    near = cut.join(beside, F.col("block") == F.col("_from")).filter(F.sqrt(dot3(away, away)) <= within)
    rows = cut.select("block", F.lit(True).alias("own"), *columns).unionByName(
        near.select(F.col("_to").alias("block"), F.lit(False).alias("own"), *columns)
    )
    return rows.groupBy("block").applyInArrow(_reach_in_block, f"{PLACES}, reach double, near_mass double")


def density_centres(headers: DataFrame, objects: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Per snapshot: the density-weighted centre of its objects, the core radius, and how far off the header's centre is.

    The density at an object is the mass of the others nearer than its sixth
    neighbour over that distance cubed. Objects whose sixth neighbour is at
    their own place count as neighbours only. Fewer than seven objects, or no
    mass near any, give null. Objects without a finite position are counted
    and otherwise left out. ``checkpoint`` cuts the lineage of shared steps.
    """
    n, m, near = F.col("n"), F.col("m"), F.col("near_mass")
    # Sums over the objects of a place, each of which leaves out its own mass.
    once = n * near + (n - 1) * m
    squared = n * near * near + 2 * near * (n - 1) * m + (n - 2) * m * m + F.col("m_squares")
    cube = F.pow("reach", F.lit(3.0))
    # Positions are taken from the header's centre, which keeps the sums of squares small.
    origin = [F.coalesce(f"rdens_pc{k}", F.lit(0.0)) for k in (1, 2, 3)]
    dense = neighbour_distances(_places(objects), checkpoint).filter("reach > 0").join(
        headers.select(*SNAP, *[o.alias(f"_o{k}") for k, o in enumerate(origin, 1)]), SNAP
    )
    at = [F.col(x) - F.col(f"_o{k}") for k, x in enumerate(X, 1)]
    dense = dense.select(*SNAP, (once / cube).alias("_w"), (squared / (cube * cube)).alias("_ww"), *[a.alias(f"_p{k}") for k, a in enumerate(at, 1)])
    p = [F.col(f"_p{k}") for k in (1, 2, 3)]
    sums = dense.groupBy(*SNAP).agg(
        F.sum("_w").alias("_w"), F.sum("_ww").alias("_ww"), F.sum(F.col("_ww") * dot3(p, p)).alias("_spread"),
        *[F.sum(F.col("_w") * p[k]).alias(f"_w{k + 1}") for k in range(3)], *[F.sum(F.col("_ww") * p[k]).alias(f"_ww{k + 1}") for k in range(3)],
    )
    centre = [F.try_divide(f"_w{k}", "_w") for k in (1, 2, 3)]
    mean = [F.try_divide(f"_ww{k}", "_ww") for k in (1, 2, 3)]
    spread = F.try_divide("_spread", "_ww") - 2 * dot3(centre, mean) + dot3(centre, centre)
    known = F.col("rdens_pc1").isNotNull() & F.col("rdens_pc2").isNotNull() & F.col("rdens_pc3").isNotNull()
    counts = objects.groupBy(*SNAP).agg(F.count(F.lit(1)).alias("n_objects"))
    return headers.join(counts, SNAP, "left").join(sums, SNAP, "left").fillna(0, ["n_objects"]).select(
        *SNAP, "n_objects", *[(c + o).alias(f"centre_{axis}") for axis, c, o in zip("xyz", centre, origin)],
        F.sqrt(F.greatest(spread, spread * 0)).alias("core_radius_pc"),
        F.when(known, F.sqrt(dot3(centre, centre))).alias("offset_pc"), F.col("rc_pc").alias("header_rc_pc"),
    )
