"""Removal of passages that an earlier document already holds, by suffix automata.

The passages of one anchor, in order of document, form reference shards. Each
shard is a suffix automaton of what came before; a passage is streamed through
it, and the length of the longest match at every word tells which windows are
repeats. Shards are sent to the tasks of the documents that share an anchor
with them, not to all: the reference grows with the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starframe.llm.common import texts_of
from starframe.llm.repeats import anchored, covered, keyed, mixed, repeated_windows, with_spans

#: Words in a run whose hash can make it an anchor.
RUN = 8
#: Words in one automaton, which bounds its memory.
SHARD_WORDS = 100_000


class SuffixAutomaton:
    """All substrings of the sequences added so far."""

    def __init__(self) -> None:
        self.moves: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.words = 0

    def _state(self, length: int, link: int, moves: dict[bytes, int]) -> int:
        self.moves.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _target(self, state: int, word: bytes) -> int:
        """The state for exactly the strings of ``state`` followed by ``word``, split off if needed."""
        old = self.moves[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        new = self._state(self.length[state] + 1, self.link[old], self.moves[old].copy())
        self.link[old] = new
        while state >= 0 and self.moves[state].get(word) == old:
            self.moves[state][word] = new
            state = self.link[state]
        return new

    def add(self, sequence: list[bytes]) -> None:
        last = 0
        self.words += len(sequence)
        for word in sequence:
            if word in self.moves[last]:
                last = self._target(last, word)
                continue
            new, state = self._state(self.length[last] + 1, 0, {}), last
            while state >= 0 and word not in self.moves[state]:
                self.moves[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._target(state, word)
            last = new

    def matches(self, sequence: list[bytes]) -> Iterator[int]:
        """For every word, the length of the longest known substring that ends with it."""
        state = length = 0
        for word in sequence:
            while state and word not in self.moves[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.moves[state]:
                state, length = self.moves[state][word], length + 1
            yield length


def _passages_of(window: int):
    run = min(RUN, window)

    def find(text: bytes):
        words = text.split()
        if len(words) < window:
            return None
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        runs = hashes[: len(words) - run + 1]
        for at in range(1, run):
            runs = mixed(runs + hashes[at : len(words) - run + 1 + at])
        found = anchored(runs, window - run + 1, window)
        first, last, plain = found.first, found.last, hashes.tobytes()
        cores = zip((8 * found.core).tolist(), (8 * found.core_stop).tolist(), found.side.tolist())
        keys = np.fromiter((xxhash.xxh3_64_intdigest(plain[a:b], side) for a, b, side in cores), np.uint64, len(first))
        raw = np.frombuffer(text, np.uint8)
        ink = np.concatenate([[False], (raw != 32) & ((raw < 9) | (raw > 13)), [False]])
        edges = np.flatnonzero(ink[1:] != ink[:-1])
        return keys, first, last - first + 1, edges[::2][first], edges[1::2][last + window - 1], found.core

    return find


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in ("anchor", "first_id", "digest", "passage")))


def _match(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[int, int, int, int]] = []

        def taken() -> pa.RecordBatch:
            columns = [pa.array(c, pa.int64()) for c in zip(*out)]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, ["anchor", "digest", "from", "to"])

        for _, group in groupby(_rows(batches), lambda r: r[0]):
            group = list(islice(group, 2)), group
            if len(group[0]) == 1:
                continue
            shards = [SuffixAutomaton()]
            for _, same_document in groupby(chain(*group), lambda r: r[1]):
                new = []
                for anchor, _, digest, passage in same_document:
                    words = passage.split()
                    new.append(words)
                    hit = np.zeros(len(words) + 1, np.int8)
                    for shard in shards:
                        if shard.words:
                            hit[:-1] |= np.fromiter(shard.matches(words), np.int64, len(words)) >= window
                    edges = np.flatnonzero(np.diff(hit, prepend=0))
                    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
                        out.append((anchor, digest, a - window + 1, b - window))
                for words in new:
                    if shards[-1].words > SHARD_WORDS:
                        shards.append(SuffixAutomaton())
                    shards[-1].add(words)
            if len(out) > 10_000:
                yield taken()
        if out:
            yield taken()

    return run


def remove_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """``(id, n_words, n_removed, kept)``: each text without words that an earlier document holds in context.

    A word goes when it lies in ``window`` consecutive words that also occur
    in a document with a smaller id. ``kept`` joins the other words by one
    space. Ids are integers; a null id counts as the largest; rows of equal
    id never remove each other's words. A null text has no words.
    """
    rows = keyed(docs, id_col, text_col)
    spans = repeated_windows(rows, _passages_of(window), F.col("_id") > F.col("first_id"), _match(window), window, bytes.split, b" ".join)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, found in zip(texts_of(batch.column("text")), batch.column("spans")):
                words = text.split()
                gone = covered(found.as_py(), len(words), window) if found.is_valid else np.zeros(len(words), bool)
                sizes.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join(w for w, g in zip(words, gone.tolist()) if not g) if removed[-1] else b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["id", "n_words", "n_removed", "kept"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return with_spans(rows, spans).mapInArrow(cut, "id long, n_words long, n_removed long, kept string").select(
        F.col("id").cast(kind).alias(id_col), "n_words", "n_removed", "kept"
    )
