"""Removal of byte strings that occur more than once, by difference-cover suffix sorting.

Suffixes are sorted as in the difference-cover algorithm: triples at two of
every three positions are sorted and named, the string of names is sorted by
recursion, the remaining suffixes follow from one symbol and the order of
their successors, and both are merged. Neighbours in that order that agree in
a whole window are repeats. The work is distributed by anchor: each task
sorts the passages of its own anchors, where all copies of a window meet.
Passages of a very common anchor are cut into parts first, so that no task
sorts a large group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starframe.llm.common import texts_of
from starframe.llm.repeats import MULTIPLIER, anchored, covered, keyed, mixed, repeated_windows, with_spans

#: Bytes in a run whose hash can make it an anchor.
RUN = 32
#: Bytes sorted together; at most 2**20, so that three names fit in one 64-bit key.
SHARD_BYTES = 1 << 19


def _named(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``keys`` and, for each, its rank from 1 with equal ranks for equal keys."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    names = np.empty(len(keys), np.int64)
    names[order] = np.cumsum(np.append(True, ordered[1:] != ordered[:-1]))
    return order, names


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``symbols`` (from 1, below 2**21) in lexicographic order."""
    n = len(symbols)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64)
    s = np.concatenate([symbols, np.zeros(3, np.int64)])
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    order, names = _named(s[sample] << 42 | s[sample + 1] << 21 | s[sample + 2])
    if names.max() < len(sample):
        order = suffix_order(names)
    rank = np.zeros(n + 3, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    order = sample[order]
    rest = np.arange(0, n, 3)
    single = s[rest] << 21 | rank[rest + 1]
    by_rest = np.argsort(single, kind="stable")
    rest, single = rest[by_rest], single[by_rest]
    double = s[rest] << 42 | s[rest + 1] << 21 | rank[rest + 2]
    # Both halves of the sample are in order already, so what lies before each remaining suffix can be looked up.
    first, second = order[order % 3 == 1], order[order % 3 == 2]
    before = np.searchsorted(s[first] << 21 | rank[first + 1], single)
    before += np.searchsorted(s[second] << 42 | s[second + 1] << 21 | rank[second + 2], double)
    merged = np.full(n + (n % 3 == 1), -1, np.int64)
    merged[before + np.arange(len(rest))] = rest
    merged[merged < 0] = order
    return merged[merged < n]


def repeated_starts(passages: list[bytes], counts: list[int], window: int) -> list[np.ndarray]:
    """For each passage, which of its first ``counts`` windows equal another window of any passage."""
    sizes = np.array([len(p) for p in passages])
    text = np.frombuffer(b"\0".join(passages) + bytes(8), np.uint8)
    begins = np.cumsum(np.append(0, sizes[:-1] + 1))
    symbols = text[:-8].astype(np.int64) + len(passages) + 1
    symbols[begins[1:] - 1] = np.arange(1, len(passages))  # every end is a symbol of its own
    wanted = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(wanted, begins, 1)
    np.add.at(wanted, begins + np.array(counts), -1)
    starts = np.cumsum(wanted[:-1]) > 0
    order = suffix_order(symbols)
    order = order[starts[order]]
    words = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    alike = np.arange(len(order) - 1)
    for at in [*range(window - 8, 0, -8), 0] if window >= 8 else range(window):
        view = words if window >= 8 else text
        alike = alike[view[order[alike] + at] == view[order[alike + 1] + at]]
    repeated = np.zeros(len(symbols), bool)
    repeated[order[alike]] = repeated[order[alike + 1]] = True
    return [repeated[b : b + c] for b, c in zip(begins.tolist(), counts)]


def _passages_of(window: int):
    run = min(RUN, window)

    def find(text: bytes):
        if len(text) < window:
            return None
        raw = np.frombuffer(text, np.uint8)
        count = len(text) - run + 1
        if run >= 8:
            runs = np.zeros(count, np.uint64)
            for at in [*range(0, run - 8, 8), run - 8]:
                runs = mixed(runs * MULTIPLIER + np.ndarray((count,), "<u8", raw, offset=at, strides=(1,)))
        else:
            runs = np.zeros(count, np.uint64)
            for at in range(run):
                runs = mixed(runs * MULTIPLIER + raw[at : at + count])
        found = anchored(runs, window - run + 1, window)
        cores = zip(found.core.tolist(), found.core_stop.tolist(), found.side.tolist())
        keys = np.fromiter((xxhash.xxh3_64_intdigest(text[a:b], side) for a, b, side in cores), np.uint64, len(found.first))
        return keys, found.first, found.last - found.first + 1, found.first, found.last + window, found.core

    return find


def _match(window: int):
    def ranges(rows: list[tuple], found: list[np.ndarray]) -> Iterator[tuple[int, int, int, int]]:
        for (anchor, digest, *_), hit in zip(rows, found):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
            for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
                yield anchor, digest, a, b - 1

    def sort(rows: list[tuple]) -> Iterator[tuple[int, int, int, int]]:
        return ranges(rows, repeated_starts([r[2] for r in rows], [r[3] for r in rows], window))

    def blocks(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
        block, size = [], 0
        for row in rows:
            block.append(row)
            size += len(row[2])
            if size > SHARD_BYTES // 2:
                yield block
                block, size = [], 0
        if block:
            yield block

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(batch.column(c).to_pylist() for c in ("anchor", "digest", "passage", "count")))

        def results() -> Iterator[tuple[int, int, int, int]]:
            waiting: list[tuple] = []
            size = 0
            for _, group in groupby(rows(), lambda r: r[0]):
                parts = list(blocks(group))
                if len(parts) > 1:  # a large group: every two of its parts meet
                    for a, b in combinations(parts, 2):
                        yield from sort(a + b)
                    continue
                if len(parts[0]) == 1:  # nothing to compare it with
                    continue
                waiting += parts[0]
                size += sum(len(r[2]) for r in parts[0])
                if size > SHARD_BYTES // 2:
                    yield from sort(waiting)
                    waiting, size = [], 0
            if waiting:
                yield from sort(waiting)

        out: list[tuple] = []
        for row in results():
            out.append(row)
            if len(out) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["anchor", "digest", "from", "to"])
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["anchor", "digest", "from", "to"])

    return run


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 400) -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept)``: each text without bytes of strings that start elsewhere too.

    A byte goes when a string of ``window`` bytes that covers it also starts
    at another place, in the same text or another. ``kept`` holds the other
    bytes; a cut may fall inside a character. Ids are integers; a null text
    counts as empty; a repeated row is another place.
    """
    rows = keyed(docs, id_col, text_col)
    spans = repeated_windows(rows, _passages_of(window), F.col("copies") > 1, _match(window), window, bytes, bytes)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for text, found in zip(texts_of(batch.column("text")), batch.column("spans")):
                if not found.is_valid:
                    out.append((len(text), 0, 0, text))
                    continue
                gone = covered(found.as_py(), len(text), window)
                runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                out.append((len(text), int(gone.sum()), runs, np.frombuffer(text, np.uint8)[~gone].tobytes()))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *[pa.array(c, k) for c, k in zip(zip(*out), kinds)]],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return with_spans(rows, spans).mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary").select(
        F.col("id").cast(kind).alias(id_col), "n_bytes", "n_removed", "n_spans", "kept"
    )
