"""Order MinHash fingerprints, whose likeness follows edit distance.

A text is seen as its overlapping runs of ``RUN`` bytes, each numbered by how
often it has occurred before, so that repeats count. For each of ``SKETCHES``
hash orders the ``PICKED`` smallest runs are taken, put back in text order and
hashed as one tuple. Two texts share a tuple only when they share those runs
in the same order, which block moves destroy and a plain MinHash would miss.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starframe.llm.common import texts_of

RUN = 16
SKETCHES = 64
PICKED = 2
#: Runs hashed at once, which bounds the memory that a very long text takes.
BLOCK = 1 << 15

_ODD = np.random.default_rng(20).integers(1 << 63, size=(SKETCHES, 1), dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX[0]
    return x ^ (x >> np.uint64(29))


def numbered_runs(text: bytes) -> np.ndarray:
    """A hash for every run of the text, equal runs told apart by their occurrence number."""
    padded = np.frombuffer(text.ljust(RUN, b"\0"), np.uint8)
    count = len(padded) - RUN + 1
    first, second = (
        np.ndarray((count,), "<u8", padded, offset=at, strides=(1,)).copy() for at in (0, RUN - 8)
    )
    runs = _mixed(first * _MIX[1] + _mixed(second))
    ordered = np.sort(runs)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if again.size:
        # Few runs repeat: only those that may be among them are numbered.
        marks = np.zeros(1 << 16, bool)
        marks[again & np.uint64(0xFFFF)] = True
        at = np.flatnonzero(marks[runs & np.uint64(0xFFFF)])
        at = at[np.argsort(runs[at], kind="stable")]
        same = np.append(False, runs[at][1:] == runs[at][:-1])
        turn = np.arange(len(at))
        nth = turn - np.maximum.accumulate(np.where(same, 0, turn))
        runs[at] = _mixed(runs[at] + nth.astype(np.uint64) * _MIX[2])
    return runs


def order_minhash(text: bytes) -> np.ndarray:
    """``SKETCHES`` tuple hashes of 32 bits."""
    runs = numbered_runs(text)
    short = (runs >> np.uint64(32)).astype(np.uint32)
    best = np.zeros((SKETCHES, 0), np.uint32)
    place = np.zeros((SKETCHES, 0), np.int64)
    for at in range(0, len(short), BLOCK):
        hashes = short[None, at : at + BLOCK] * _ODD
        found, where = [best], [place]
        rows = np.arange(SKETCHES)
        for _ in range(min(PICKED, hashes.shape[1])):
            least = hashes.argmin(axis=1)
            found.append(hashes[rows, least][:, None])
            where.append(least[:, None] + at)
            hashes[rows, least] = np.uint32(0xFFFFFFFF)
        best, place = np.hstack(found), np.hstack(where)
        keep = np.argsort(best, axis=1, kind="stable")[:, :PICKED]
        best, place = np.take_along_axis(best, keep, 1), np.take_along_axis(place, keep, 1)
    tuples = np.zeros(SKETCHES, np.uint64)
    for column in np.sort(place, axis=1).T:
        tuples = _mixed(tuples * _MIX[1] + runs[column])
    return (tuples >> np.uint64(32)).astype("<u4")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of equal tuples: 1 for equal texts, near 0 for unrelated ones."""
    return float((a == b).mean())


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the beginning of ``following``."""
    cut = len(text) // 4
    return text[: len(text) - cut] + following[:cut]


def _with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows sorted by id in groups of neighbouring ids; each group ends with the row that follows it.

    ``_ahead`` marks that last row, which belongs to the next group, or to the
    first for the highest ids. Only the ids where groups begin are collected,
    as many as there are shuffle partitions.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    groups = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(
        F.percentile_approx("id", [n / groups for n in range(groups)], 20 * groups).alias("cuts"), F.min("id").alias("least")
    ).first()
    starts = sorted({cuts["least"], *(cuts["cuts"] or [])} - {None})
    bounds = F.array(*[F.lit(s) for s in starts]) if starts else F.array().cast("array<long>")
    group = F.size(F.filter(bounds, lambda s: s <= F.col("id")))
    begins = F.array_contains(bounds, F.col("id"))
    before: Column = F.when(group > 1, group - 1).otherwise(F.lit(len(starts)))
    own = F.struct(F.when(F.col("id").isNull(), 0).otherwise(group).alias("_group"), F.lit(False).alias("_ahead"))
    ahead = F.struct(before.alias("_group"), F.lit(True).alias("_ahead"))
    copies = F.when(begins, F.array(own, ahead)).otherwise(F.array(own))
    return rows.select("id", "text", F.inline(copies))


def edit_likeness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likeness.

    The edited text ends with the beginning of the next document by id (after
    the last: the first). ``near_edited`` compares a document with its edited
    text, ``near_next`` with the next document. A null text counts as empty;
    rows of equal id follow each other by text; rows without an id follow
    each other and the last of them is its own next.
    """
    rows = _with_next(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the row whose next one has not come yet
        id_type = pa.int64()

        def judged(row: tuple, text: str, sketch: np.ndarray) -> tuple:
            changed = edited(row[2], text).encode()
            other = order_minhash(changed)
            return (
                row[0], len(row[2]), hashlib.sha256(changed).hexdigest(), row[3].tobytes().hex(), other.tobytes().hex(),
                likeness(row[3], other), likeness(row[3], sketch),
            )

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            kinds = [id_type, pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)

        for batch in batches:
            id_type, found = batch.schema.field("id").type, []
            columns = [batch.column(c).to_pylist() for c in ("_group", "_ahead", "id")]
            for group, ahead, key, raw in zip(*columns, texts_of(batch.column("text"))):
                if held and held[1] != group:  # no row ahead: the group of rows without an id
                    found.append(judged(held, held[2], held[3]))
                    held = None
                if ahead and not held:
                    continue
                text, sketch = raw.decode("utf-8", "replace"), order_minhash(raw)
                if held:
                    found.append(judged(held, text, sketch))
                held = None if ahead else (key, group, text, sketch)
            if found:
                yield batch_of(found)
        if held:
            yield batch_of([judged(held, held[2], held[3])])

    return (
        rows.repartition("_group")
        .sortWithinPartitions("_group", "_ahead", "id", "text")
        .mapInArrow(
            run,
            f"id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double",
        )
        .withColumnRenamed("id", id_col)
    )
