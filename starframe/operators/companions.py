"""Stars around binaries: how many lie within a radius, and which are slow enough to be bound.

The stars and the binaries of a snapshot are dealt into portions, and every
portion of stars meets every portion of binaries in a group of its own, so
no snapshot is gathered in one task. A group sorts its stars into small
blocks. Blocks wholly inside a sphere add their number of stars, those wholly
outside none, and only stars in blocks that the surface cuts are looked at.

A star at distance ``d`` is bound only if it moves slower than
``sqrt(2 G m / d)`` relative to the binary. Bound stars are therefore sought
in blocks of near positions close to the binary, and farther out in blocks of
near velocities, of which few are slow enough.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starframe import params

SNAP = ["sim", "ttot"]
X, V = ["x1", "x2", "x3"], ["v1", "v2", "v3"]
CM_X, CM_V = ["cm_x1", "cm_x2", "cm_x3"], ["cm_v1", "cm_v2", "cm_v3"]

# Stars or binaries in a portion, about; stars in a block and binaries compared with it at once, at most.
PORTION, BLOCK, PATCH = 32768, 256, 256

# Limits are widened by this part where rounding could lose a pair.
SLACK = 1e-9


def _together(stars: DataFrame, binaries: DataFrame):
    """Every portion of a snapshot's stars with every portion of its binaries, as groups of both."""
    number = [rows.groupBy(*SNAP).agg(F.ceil(F.count(F.lit(1)) / PORTION).alias(n)) for rows, n in ((stars, "_s"), (binaries, "_b"))]
    portions = number[0].join(number[1], SNAP)

    def dealt(rows: DataFrame, own: str, other: str):
        values = [c for c in rows.columns if c not in SNAP]
        place, every = F.pmod(F.xxhash64(*values), F.col(own)), F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        parts = rows.join(portions, SNAP).select(*SNAP, *values, place.alias(f"{own}_part"), every.alias(f"{other}_part"))
        return parts.groupBy(*SNAP, "_s_part", "_b_part")

    return dealt(stars, "_s", "_b").cogroup(dealt(binaries, "_b", "_s"))


def _matrix(rows: pa.Table, columns: Sequence[str]) -> np.ndarray:
    return np.array([rows.column(c).to_numpy() for c in columns], dtype=float)


def _blocks(at: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """``rows`` in blocks of near points, halving the widest side."""
    left = [rows] if len(rows) else []
    while left:
        rows = left.pop()
        if len(rows) <= BLOCK:
            yield rows
            continue
        side, half = np.argmax(np.ptp(at[:, rows], axis=1)), len(rows) // 2
        rows = rows[np.argpartition(at[side, rows], half)]
        left += [rows[:half], rows[half:]]


def _length(d: np.ndarray) -> np.ndarray:
    return np.sqrt(d[0] * d[0] + d[1] * d[1] + d[2] * d[2])


def _apart(at: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Distances, one row for each centre."""
    return _length([at[k][None, :] - centre[k][:, None] for k in range(3)])


def _nearest(at: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """How far each centre is from the box around the points."""
    low, high = at.min(axis=1)[:, None], at.max(axis=1)[:, None]
    return _length(np.maximum(np.maximum(low - centre, centre - high), 0.0))


def _patches(wanted: np.ndarray) -> Iterator[np.ndarray]:
    rows = np.flatnonzero(wanted)
    return (rows[i : i + PATCH] for i in range(0, len(rows), PATCH))


def _count(at: np.ndarray, centre: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each centre, the number of points within its radius."""
    found = np.zeros(len(radius), np.int64)
    for rows in _blocks(at, np.flatnonzero(np.isfinite(at).all(axis=0))):
        block = at[:, rows]
        low, high = block.min(axis=1)[:, None], block.max(axis=1)[:, None]
        whole = _length(np.maximum(np.abs(low - centre), np.abs(high - centre))) <= radius * (1 - SLACK)
        found[whole] += len(rows)
        for some in _patches(~whole & (_nearest(block, centre) <= radius * (1 + SLACK))):
            found[some] += (_apart(block, centre[:, some]) <= radius[some, None]).sum(axis=1)
    return found


def stars_within(stars: DataFrame, binaries: DataFrame, row: Sequence[str]) -> DataFrame:
    """Per binary ``row``, the number ``_n`` of stars within ``radius_pc`` (no row where there are none)."""

    def count(some: pa.Table, around: pa.Table) -> pa.Table:
        found = _count(_matrix(some, X), _matrix(around, CM_X), _matrix(around, ["radius_pc"])[0])
        return around.select(row).append_column("_n", pa.array(found)).filter(pa.array(found > 0))

    spheres = binaries.select(*row, *CM_X, "radius_pc")
    schema = spheres.select(*row, F.lit(0).cast("long").alias("_n")).schema
    return _together(stars.select(*SNAP, "name", *X), spheres).applyInArrow(count, schema).groupBy(*row).agg(F.sum("_n").alias("_n"))


def _spread(at: np.ndarray) -> float:
    """The typical distance of points from their middle."""
    at = at[:, np.isfinite(at).all(axis=0)]
    return float(np.median(_length(at - np.median(at, axis=1)[:, None]))) if at.size else 0.0


def _slow(
    x: np.ndarray, v: np.ndarray, mass: np.ndarray, cm_x: np.ndarray, cm_v: np.ndarray, cm_mass: np.ndarray, radius: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binaries and stars, by number, of all pairs within the radius that may be bound or lie at one place."""
    pull = lambda m: 2.0 * params.G_PC_KMS2_MSUN * (1 + SLACK) * m
    # Up to this distance the positions are the sharper test, beyond it the velocities.
    size, speed = _spread(x), _spread(v)
    near = np.cbrt(pull(cm_mass + np.median(mass)) * (size / speed) ** 2) if size > 0 and speed > 0 else radius
    near = np.where(near > 0, np.minimum(near, radius), radius)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]

    def look(at: np.ndarray, centre: np.ndarray, rows: np.ndarray, limit: np.ndarray, inner: bool) -> None:
        block = at[:, rows]
        for some in _patches(_nearest(block, centre) <= limit):
            b, s = np.nonzero(_apart(block, centre[:, some]) <= limit[some, None])
            b, s = some[b], rows[s]
            d, dv = _length(x[:, s] - cm_x[:, b]), _length(v[:, s] - cm_v[:, b])
            there = d <= near[b] if inner else (d > near[b]) & (d <= radius[b])
            bound = there & ((d == 0) | (dv * dv * d <= pull(cm_mass[b] + mass[s])))
            found.append((b[bound], s[bound]))

    placed = np.isfinite(x).all(axis=0)
    for rows in _blocks(x, np.flatnonzero(placed)):
        look(x, cm_x, rows, near * (1 + SLACK), True)
    for rows in _blocks(v, np.flatnonzero(placed & np.isfinite(v).all(axis=0))):
        fastest = np.sqrt(np.maximum(pull(cm_mass + mass[rows].max()), 0.0) / near) * (1 + SLACK)
        look(v, cm_v, rows, np.where(near < radius, fastest, -1.0), False)
    return tuple(np.concatenate(rows) for rows in zip(*found))


def slow_pairs(stars: DataFrame, binaries: DataFrame) -> DataFrame:
    """All columns of the pairs of a binary and a star within ``radius_pc`` that may be bound; none that is bound is missing."""
    of_binary, values = binaries.columns, [c for c in stars.columns if c not in SNAP]
    schema = T.StructType([*binaries.schema, *[stars.schema[c] for c in values]])

    def pair(some: pa.Table, around: pa.Table) -> pa.Table:
        mass, cm_mass = (np.nan_to_num(_matrix(t, [c])[0]) for t, c in ((some, "third_mass"), (around, "bin_mass")))
        b, s = _slow(
            _matrix(some, X), _matrix(some, V), mass, _matrix(around, CM_X), _matrix(around, CM_V), cm_mass, _matrix(around, ["radius_pc"])[0]
        )
        pairs, third = around.select(of_binary).take(pa.array(b)), some.select(values).take(pa.array(s))
        return pa.table([*pairs.columns, *third.columns], names=[*of_binary, *values])

    return _together(stars, binaries).applyInArrow(pair, schema)
