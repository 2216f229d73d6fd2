"""Fixed-width token-id matrices, packed best fit first.

Documents longer than a row are split into full rows and a remainder. The
remainders are placed longest first, each in the open row with the least room
that still holds it; a segment tree over the possible amounts of room finds
that row in a logarithmic number of steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starframe.llm.common import texts_of
from starframe.llm.tokens import tokenizer_spec, word_tokens

#: Tokens packed together in one task, which bounds its memory.
BLOCK_TOKENS = 1 << 21


class RoomTree:
    """Open rows by their free room, with a search for the least room of at least n."""

    def __init__(self, width: int):
        self.leaves = 1 << width.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(width + 1)]

    def _add(self, room: int, change: int) -> None:
        at = room + self.leaves
        while at:
            self.count[at] += change
            at >>= 1

    def put(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._add(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Removes and returns ``(room, row)`` with the least room of at least ``least``."""
        at = least + self.leaves
        if not self.count[at]:
            while at > 1 and (at & 1 or not self.count[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at = 2 * at if self.count[2 * at] else 2 * at + 1
        room = at - self.leaves
        self._add(room, -1)
        return room, self.rows[room].pop()


def best_fit(lengths: list[int], width: int) -> list[list[tuple[int, int, int]]]:
    """Rows of ``(document, start, length)`` that hold every token of documents of these lengths once."""
    rows, rest, tree = [], [], RoomTree(width)
    for doc, length in enumerate(lengths):
        whole = length // width * width
        rows += [[(doc, at, width)] for at in range(0, whole, width)]
        if length > whole:
            rest.append((length - whole, doc, whole))
    for length, doc, start in sorted(rest, key=lambda p: (-p[0], p[1])):
        room, row = tree.take(length) or (width, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append((doc, start, length))
        if room > length:
            tree.put(room - length, row)
    return rows


def id_matrices(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer: str | None = None,
    end_id: int = 2,
    pad_id: int = 0,
    width: int = 4096,
) -> DataFrame:
    """Rows of a token-id matrix of ``width`` columns, ready to be written as binary.

    ``ids`` and ``positions`` are ``width`` little-endian 32-bit integers;
    positions start again at 0 with every segment and with the padding.
    ``cu_seqlens`` lists the cumulative segment lengths from 0, ``doc_ids``
    and ``starts`` the document of each segment and where in its tokens it
    begins. A null or empty text is a document of ``end_id`` alone; repeated
    rows are packed as often as they occur.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    spec = tokenizer_spec(tokenizer)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, made = word_tokens(spec), TaskContext.get().partitionId() << 32
        keys, texts, size, id_type = [], [], 0, None
        counting = np.arange(width, dtype="<u4")

        def block() -> Iterator[pa.RecordBatch]:
            nonlocal keys, texts, size, made
            packed = best_fit([len(t) for t in texts], width)
            for at in range(0, len(packed), 256):
                part = packed[at : at + 256]
                ids = np.full((len(part), width), pad_id, "<u4")
                positions = np.zeros((len(part), width), "<u4")
                ends = []
                for n, segments in enumerate(part):
                    end = [0]
                    for doc, start, length in segments:
                        ids[n, end[-1] : end[-1] + length] = texts[doc][start : start + length]
                        positions[n, end[-1] : end[-1] + length] = counting[:length]
                        end.append(end[-1] + length)
                    positions[n, end[-1] :] = counting[: width - end[-1]]
                    ends.append(end)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(range(made, made + len(part)), pa.int64()),
                        pa.array([r.tobytes() for r in ids], pa.binary()),
                        pa.array([r.tobytes() for r in positions], pa.binary()),
                        pa.array(ends, pa.list_(pa.int32())),
                        pa.array([[keys[d] for d, _, _ in s] for s in part], pa.list_(id_type)),
                        pa.array([[start for _, start, _ in s] for s in part], pa.list_(pa.int64())),
                    ],
                    ["row_id", "ids", "positions", "cu_seqlens", "doc_ids", "starts"],
                )
                made += len(part)
            keys, texts, size = [], [], 0

        for batch in batches:
            id_type = batch.schema.field("id").type
            for key, text in zip(batch.column("id").to_pylist(), texts_of(batch.column("text"))):
                keys.append(key)
                texts.append(np.append(encoder.ids(text), np.uint32(end_id)))
                size += len(texts[-1])
                if size >= BLOCK_TOKENS:
                    yield from block()
        if keys:
            yield from block()

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        run,
        f"row_id long, ids binary, positions binary, cu_seqlens array<int>, doc_ids array<{kind}>, starts array<long>",
    )
