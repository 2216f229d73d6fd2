"""SimHash near-duplicates by covering locality-sensitive hashing.

Every text gets a 64-bit fingerprint. Two fingerprints within ``radius`` bits
are found by equality alone: the 64 bit positions carry binary codes of
``radius + 1`` digits, and each non-zero code word selects the mask of the
positions whose code has odd overlap with it. At most ``radius`` differing
positions leave some code word without odd overlap to any of them, so that
mask hides every difference and the pair falls in one bucket of its table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starframe.functions.components import connected_components
from starframe.llm.common import by_batch, checkpointed, texts_of

BITS = 64
#: Members of one bucket compared in one task; a larger bucket is split by further masks.
BUCKET_LIMIT = 2048


def simhash(text: bytes, shingle_words: int = 4) -> int:
    """The fingerprint of one text: bit i is set when over half of the shingle hashes have it set."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    last = ends[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a : b - 1], 42) for a, b in zip([0, *ends], last)), np.uint64, len(last))
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """``(id, bits)`` for every document; ``bits`` is the fingerprint as a signed long."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        bits = np.array([simhash(t, shingle_words) for t in texts_of(batch.column("text"))], np.uint64)
        return pa.RecordBatch.from_arrays([batch.column("id"), pa.array(bits.view(np.int64))], ["id", "bits"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(by_batch(make), f"id {kind}, bits long")


def covering_masks(radius: int, fixed: int = 0) -> list[int]:
    """Masks over the bits outside ``fixed`` such that any ``radius`` of those bits are all outside some mask."""
    free = [i for i in range(BITS) if not fixed >> i & 1]
    units = [1 << d for d in range(radius + 1)]
    codes = units + [c for c in range(1, 1 << (radius + 1)) if c not in units]
    masks = []
    for word in range(1, 1 << (radius + 1)):
        odd = (i for n, i in enumerate(free) if (codes[n % len(codes)] & word).bit_count() % 2)
        masks.append(fixed | sum(1 << i for i in odd))
    return masks


def spanning_links(members: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect exactly the members joined by steps of at most ``radius`` bits, without all pairs."""
    left = members
    while left.size > 1:
        reached, left = [left[0]], left[1:]
        while reached and left.size:
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= radius
            if near.any():
                yield at, left[near]
                reached.extend(left[near])
                left = left[~near]


def _into_buckets(radius: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bits").to_numpy().view(np.uint64)
            fixed = batch.column("fixed").to_numpy().view(np.uint64)
            for known in np.unique(fixed):
                own = bits[fixed == known]
                for mask in covering_masks(radius, int(known)):
                    m = np.full(len(own), mask, np.uint64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x.view(np.int64)) for x in (m, own & m, own)], ["mask", "bucket", "bits"]
                    )

    return run


def _link_buckets(radius: int):
    """Links of each bucket from rows sorted by bucket; members of a bucket over the limit are handed on."""

    def batch_of(a: list, b: list, fixed: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(x).astype(np.uint64).view(np.int64)) for x in (a, b, fixed)], ["a", "b", "fixed"]
        )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zero = np.zeros(0, np.uint64)
        held, key, over = zero, None, False  # the open bucket: members so far, its key, whether it went over
        a, b, fixed = [], [], []

        def close() -> None:
            if not over:
                for at, near in spanning_links(held, radius):
                    a.append(np.full(len(near), at, np.uint64))
                    b.append(near)
                    fixed.append(np.zeros(len(near), np.uint64))

        for batch in batches:
            mask, bucket, bits = (batch.column(c).to_numpy().view(np.uint64) for c in ("mask", "bucket", "bits"))
            if not len(mask):
                continue
            cuts = np.flatnonzero((mask[1:] != mask[:-1]) | (bucket[1:] != bucket[:-1])) + 1
            starts, stops = np.append(0, cuts), np.append(cuts, len(mask))
            # A bucket of one member inside the batch has no partner.
            keep = (stops - starts > 1) | (starts == 0) | (stops == len(mask))
            for s, e in zip(starts[keep].tolist(), stops[keep].tolist()):
                own = (int(mask[s]), int(bucket[s]))
                if own != key:
                    close()
                    held, key, over = zero, own, False
                held = np.append(held, bits[s:e])
                if over or len(held) > BUCKET_LIMIT:
                    a.append(held)
                    b.append(held)
                    fixed.append(np.full(len(held), own[0], np.uint64))
                    held, over = zero, True
            if a:
                yield batch_of(a, b, fixed)
                a, b, fixed = [], [], []
        close()
        if a:
            yield batch_of(a, b, fixed)

    return run


def near_links(bits: DataFrame, radius: int = 4) -> DataFrame:
    """``(a, b)`` links that connect every two of the distinct ``bits`` within ``radius`` of each other.

    A pair may be connected through others instead of directly. Buckets with
    more than ``BUCKET_LIMIT`` members go through the masks again over the
    bits that still vary in them, until every bucket is small.
    """
    rows, links = bits.select("bits", F.lit(0).cast("long").alias("fixed")), None
    while True:
        found = checkpointed(
            rows.mapInArrow(_into_buckets(radius), "mask long, bucket long, bits long")
            .repartition("mask", "bucket")
            .sortWithinPartitions("mask", "bucket")
            .mapInArrow(_link_buckets(radius), "a long, b long, fixed long")
        )
        part = found.filter("fixed = 0").select("a", "b")
        links = part if links is None else links.unionByName(part)
        rows = found.filter("fixed <> 0").select(F.col("a").alias("bits"), "fixed")
        if rows.isEmpty():
            return links


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest id reachable through links, the
    row's own included. A null, empty or blank text has fingerprint zero and
    is linked like any other; repeated rows stay repeated; a null id stays
    null and never names a component unless all its members are null.
    """
    marked = checkpointed(fingerprints(docs, id_col, text_col, shingle_words))
    groups = checkpointed(marked.groupBy("bits").agg(F.min("id").alias("least")))
    joined = connected_components(near_links(groups, radius), checkpointed)
    labelled = groups.join(joined.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "component", F.coalesce("component", "bits")
    )
    named = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    by_bits = labelled.join(named, "component").select("bits", "component_id")
    return marked.join(by_bits, "bits").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_per_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id.

    Of rows without an id or of equal id, the text decides; of equal rows one
    stays. A row without an id stays only if its group has no other.
    """
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    groups = near_duplicates(docs.select(key.alias("_key"), F.col(text_col).alias("text")), "_key", "text", shingle_words, radius)
    chosen = groups.filter("_key = component_id").select(F.xxhash64("_key").alias("_row"), F.col("_key.text").alias("_text")).distinct()
    kept = docs.withColumns({"_row": F.xxhash64(key), "_text": F.xxhash64(text_col)}).join(chosen, ["_row", "_text"], "left_semi")
    return kept.dropDuplicates(["_row", "_text"]).select(*docs.columns)
