"""Passages that may repeat elsewhere, brought together so that exact matchers see small groups.

Every window of ``window`` units (bytes or words) names as its anchor the
run of ``run`` units with the smallest hash inside it. Neighbouring windows
that share an anchor, and lie on the same side of it, form one passage; they
all hold its core, half a window or more around the anchor. Equal windows have
equal anchors at the same place, so all copies of a window lie in passages of
equal core, and few other passages do. Passages that are equal as a whole are
settled by counting; only a core with different passages needs their content,
each of them once. Where a core has very many different passages, they are cut
into parts whose windows have a longer core in common, down to single windows,
so that no matcher sees a large group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starframe.llm.common import stored, texts_of

#: Windows looked at together, which bounds the memory that a very long text takes.
SEGMENT = 1 << 20
#: Different passages of one core that a matcher compares; more are cut into parts first.
GROUP_PASSAGES = 500
#: Parts into which the windows of a passage are cut at once.
PARTS = 8
PART_LIST = "array<struct<from:bigint,to:bigint>>"
LAST_ID = (1 << 63) - 1
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MULTIPLIER
    return x ^ (x >> np.uint64(29))


class Passages(NamedTuple):
    """First and last window of each passage, and where its core starts and stops; ``side`` of its anchor."""

    first: np.ndarray
    last: np.ndarray
    core: np.ndarray
    core_stop: np.ndarray
    side: np.ndarray


def anchored(runs: np.ndarray, width: int, window: int) -> Passages:
    """The passages of a text with these hashes of runs, ``width`` of which lie in a ``window``.

    The leftmost of equal runs is the anchor.
    """
    firsts, lasts, places = [], [], []
    windows = len(runs) - width + 1
    for at in range(0, windows, SEGMENT):
        part = runs[at : at + SEGMENT + width - 1]
        least = (part & ~np.uint64((1 << 21) - 1)) | np.arange(len(part), dtype=np.uint64)
        span = 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < width:
            least = np.minimum(least[: span - width], least[width - span :])
        cuts = np.flatnonzero(least[1:] != least[:-1]) + 1
        firsts.append(np.append(0, cuts) + at)
        lasts.append(np.append(cuts, len(least)) - 1 + at)
        places.append((least[firsts[-1] - at] & np.uint64((1 << 21) - 1)).astype(np.int64) + at)
    first, last, place = (np.concatenate(x) for x in (firsts, lasts, places))
    half = (window + 1) // 2
    both = np.flatnonzero((place - first >= half) & (place - last < half))
    cut = place[both] - half
    first, place = np.append(first, cut + 1), np.append(place, place[both])
    last = np.append(last, last[both])
    last[both] = cut
    side = (place - first) // half
    core = place - side * half
    return Passages(first, last, core, core - half + 1 + window, side)


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(_id, _text, text)``: a null id counts as the largest, a null text as empty."""
    text = F.coalesce(text_col, F.lit(""))
    return docs.select(
        F.coalesce(id_col, F.lit(LAST_ID)).cast("long").alias("_id"), F.xxhash64(text).alias("_text"), text.alias("text")
    )


def with_spans(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """``(id, text, spans)`` for every row, the id null again where it was."""
    joined = rows.join(spans, ["_id", "_text"], "left")
    return joined.select(F.nullif("_id", F.lit(LAST_ID)).alias("id"), "text", "spans")


def passages(rows: DataFrame, passages_of: Callable) -> DataFrame:
    """Every passage of every text: a hash of its core, a digest of its content, its first window and its bytes.

    ``passages_of(text)`` returns arrays ``core, first, count, start, stop,
    place`` (start and stop in bytes, place the unit where the core starts),
    or None for a text shorter than a window.
    """
    names = ["anchor", "digest", "_id", "_text", "first", "count", "start", "bytes"]

    def make(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[np.ndarray]] = []
            ids, hashes = (batch.column(c).to_numpy() for c in ("_id", "_text"))
            for n, text in enumerate(texts_of(batch.column("text"))):
                if (own := passages_of(text)) is None:
                    continue
                anchor, first, count, start, stop, _ = own
                digest = xxhash.xxh3_64_intdigest
                digests = np.fromiter(
                    (digest(text[a:b]) for a, b in zip(start.tolist(), stop.tolist())), np.uint64, len(start)
                )
                each = np.ones(len(start), np.int64)
                found.append([anchor.view(np.int64), digests.view(np.int64), each * ids[n], each * hashes[n], first, count, start, stop - start])
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)], names)

    return rows.select("_id", "_text", "text").mapInArrow(make, ", ".join(f"{n} long" for n in names))


def _parts(passages_of: Callable, units: Callable, joined: Callable, window: int, step: int) -> Callable:
    """Cuts passages so that all windows of a part start within ``step`` units, counted from the core."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        names = ["anchor", "digest", "_id", "owner", "owner_digest", "at", "count"]
        for batch in batches:
            out: list[tuple] = []
            columns = [batch.column(c).to_pylist() for c in ("anchor", "digest", "first_id", "count", "passage")]
            for owner, owner_digest, first_id, count, passage in zip(*columns):
                # The windows alone decide where their core is, so it is found again in the passage.
                place, content = int(passages_of(passage)[5][0]), units(passage)
                for part in range((place - count + 1) // step, place // step + 1):
                    first, last = max(0, place - (part + 1) * step + 1), min(count - 1, place - part * step)
                    core = place - part * step
                    key = digest(joined(content[core : core - step + 1 + window]), (owner + part) % (1 << 64))
                    piece = joined(content[first : last + window])
                    out.append((key, digest(piece), first_id, owner, owner_digest, first, last - first + 1, piece))
            if out:
                *numbers, pieces = zip(*out)
                signed = [np.array(c, np.uint64).view(np.int64) for c in numbers[:2]]
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, signed), *[pa.array(c, pa.int64()) for c in numbers[2:]], pa.array(pieces, pa.binary())],
                    [*names, "passage"],
                )

    return cut


def _matched(content: DataFrame, large: bool, settled: Column, match: Callable, parts: Callable, step: int) -> DataFrame:
    """``(anchor, digest, from, to)``: the ranges of windows that other passages of the anchor hold.

    ``content`` has each different passage of an anchor once, and their number
    ``n``; ``large`` says whether any anchor has more than a matcher takes.
    """
    ranges = "anchor long, digest long, from long, to long"
    small = content.filter(F.col("n") <= GROUP_PASSAGES) if large else content
    found = small.drop("n").repartition("anchor").sortWithinPartitions("anchor", "first_id", "digest").mapInArrow(match, ranges)
    if not large:
        return found
    step = -(-step // PARTS)
    pieces = stored(
        content.filter(F.col("n") > GROUP_PASSAGES).mapInArrow(
            parts(step),
            "anchor long, digest long, _id long, owner long, owner_digest long, at long, count long, passage binary",
        )
    )
    kinds = stored(
        pieces.groupBy("anchor", "digest").agg(
            F.count(F.lit(1)).alias("copies"), F.min("_id").alias("first_id"), *[F.first(c).alias(c) for c in ("count", "passage")]
        )
    )
    judged = kinds.select("anchor", "digest", "copies", "first_id").withColumn("parts", F.lit(None).cast(PART_LIST))
    if step > 1:  # else every part is a single window, and counting has settled it
        several = stored(kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
        deeper = _matched(
            kinds.join(several, "anchor").drop("copies"), not several.filter(F.col("n") > GROUP_PASSAGES).isEmpty(),
            settled, match, parts, step,
        )
        judged = judged.drop("parts").join(_listed(deeper), ["anchor", "digest"], "left")
    judged = stored(judged.filter("copies > 1 or parts is not null"))
    inside = (
        pieces.drop("passage")
        .join(judged, ["anchor", "digest"])
        .select("owner", "owner_digest", "at", F.explode(F.when(settled, _whole()).otherwise(F.col("parts"))).alias("p"))
        .select(F.col("owner").alias("anchor"), F.col("owner_digest").alias("digest"), F.col("at") + F.col("p.from"), F.col("at") + F.col("p.to"))
    )
    return found.union(inside)


def _whole() -> Column:
    return F.array(F.struct(F.lit(0).cast("long").alias("from"), (F.col("count") - 1).alias("to")))


def _listed(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy("anchor", "digest").agg(F.collect_list(F.struct("from", "to")).alias("parts"))


def repeated_windows(
    rows: DataFrame, passages_of: Callable, settled: Column, match: Callable, window: int, units: Callable, joined: Callable
) -> DataFrame:
    """``(_id, _text, spans)``: for every text, the ranges ``first, last`` of its repeated windows.

    ``settled`` says whether a passage repeats as a whole, from its ``copies``,
    its own ``_id`` and the ``first_id`` that has it. ``match`` is a
    ``mapInArrow`` function over the different passages of each anchor, sorted
    by anchor and ``first_id``; it returns the ranges of windows that other
    passages of the anchor hold. ``units`` lists the units of a passage and
    ``joined`` makes a passage of them.
    """
    everything = stored(passages(rows, passages_of))
    # Stored on its own, so that the join can split an anchor that very many passages have.
    shared = stored(everything.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor"))
    found = stored(everything.join(shared, "anchor", "left_semi"))
    place = ["_text", "start", "bytes", "count"]  # of any copy: their content is equal
    kinds = stored(
        found.groupBy("anchor", "digest").agg(
            F.count(F.lit(1)).alias("copies"), F.min("_id").alias("first_id"), F.first("_id").alias("_id"),
            *[F.first(c).alias(c) for c in place],
        )
    )
    several = stored(kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
    large = not several.filter(F.col("n") > GROUP_PASSAGES).isEmpty()
    content = rows.join(kinds.join(several, "anchor"), ["_id", "_text"]).select(
        "anchor", "digest", "first_id", "count", "n",
        F.substring(F.col("text").cast("binary"), F.col("start").cast("int") + 1, F.col("bytes").cast("int")).alias("passage"),
    )
    parts = partial(_parts, passages_of, units, joined, window)
    matched = _listed(_matched(stored(content) if large else content, large, settled, match, parts, (window + 1) // 2))
    judged = kinds.select("anchor", "digest", "copies", "first_id").join(matched, ["anchor", "digest"], "left")
    judged = stored(judged.filter("copies > 1 or parts is not null"))
    return (
        found.join(judged, ["anchor", "digest"])
        .select("_id", "_text", "first", F.when(settled, _whole()).otherwise(F.col("parts")).alias("parts"))
        .select("_id", "_text", "first", F.explode("parts").alias("p"))
        .groupBy("_id", "_text")
        .agg(F.collect_set(F.struct((F.col("first") + F.col("p.from")).alias("first"), (F.col("first") + F.col("p.to")).alias("last"))).alias("spans"))
    )


def covered(spans: list[dict] | None, size: int, window: int) -> np.ndarray:
    """Which of ``size`` units lie in a window whose start is in ``spans``."""
    change = np.zeros(size + 1, np.int64)
    for span in spans or ():
        change[span["first"]] += 1
        change[span["last"] + window] -= 1
    return np.cumsum(change[:-1]) > 0
