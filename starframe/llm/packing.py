"""Packing of documents into training windows of several context sizes.

Every document is routed to the shortest tier that holds it. Each tier's
windows are opened by its own documents, longest tier first, and what room
they leave is filled with whole documents of shorter tiers and, for the last
tokens, with the beginning of one more. Windows therefore come out full; only
the last one of a task may be padded. Windows are then dealt out to steps so
that every step has nearly the same number of tokens and mix of lengths.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starframe.llm.common import texts_of
from starframe.llm.tokens import REMEMBERED_WORDS, tokenizer_spec, word_tokens

TIERS = (512, 1024, 2048, 4096)
#: Tokens packed together in one task, which bounds its memory.
BLOCK_TOKENS = 1 << 21
#: Windows handed over at once.
BATCH_WINDOWS = 256

#: A piece: its length, the number of its document in the block, and where it starts there.
Piece = tuple[int, int, int]


class TierStock:
    """Unpacked pieces by tier, each tier sorted by length."""

    def __init__(self, tiers: tuple[int, ...]):
        self.tiers = tiers
        self.pieces: dict[int, list[Piece]] = {t: [] for t in tiers}

    def put(self, piece: Piece) -> None:
        if piece[0]:
            insort(self.pieces[next(t for t in self.tiers if t >= piece[0])], piece)

    def longest(self, tier: int) -> Piece | None:
        return self.pieces[tier].pop() if self.pieces[tier] else None

    def fill(self, room: int) -> Piece | None:
        """The longest piece that fits ``room``, else the beginning of the shortest longer one."""
        for tier in reversed(self.tiers):
            own = self.pieces[tier]
            at = bisect_right(own, (room, 1 << 62, 0))
            if at:
                return own.pop(at - 1)
        for tier in self.tiers:
            if self.pieces[tier]:
                length, doc, start = self.pieces[tier].pop(0)
                self.put((length - room, doc, start + room))
                return room, doc, start
        return None


def pack_tiers(pieces: Iterable[Piece], tiers: tuple[int, ...] = TIERS) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Full windows ``(tokens, pieces)`` and the pieces of the one that stayed open."""
    longest, windows, stock = tiers[-1], [], TierStock(tiers)
    for length, doc, start in sorted(pieces):
        for at in range(0, length - longest + 1, longest):
            windows.append((longest, [(longest, doc, start + at)]))
        whole = length // longest * longest
        stock.put((length - whole, doc, start + whole))
    for tier in reversed(tiers):
        while first := stock.longest(tier):
            window, room = [first], tier - first[0]
            while room and (piece := stock.fill(room)):
                window.append(piece)
                room -= piece[0]
            if room:
                return windows, window
            windows.append((tier, window))
    return windows, []


def deal_steps(sizes: list[int], step_tokens: int) -> list[int]:
    """The step of each window: as many steps as ``step_tokens`` asks for, alike in tokens and in lengths."""
    steps = max(1, round(sum(sizes) / step_tokens))
    step_of = [0] * len(sizes)
    for turn, at in enumerate(sorted(range(len(sizes)), key=lambda i: -sizes[i])):
        lap, seat = divmod(turn, steps)
        step_of[at] = seat if lap % 2 == 0 else steps - 1 - seat
    return step_of


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer: str | None = None,
    end_id: int = 2,
    tiers: tuple[int, ...] = TIERS,
    step_tokens: int = 1 << 16,
    remembered_words: int = REMEMBERED_WORDS,
) -> DataFrame:
    """One row per piece of a document in a window; every token lies in exactly one piece.

    ``start`` and ``length`` place the piece in its document of ``doc_tokens``
    tokens (``end_id`` last), ``sequence_id`` and ``offset`` in its window.
    ``window_tokens`` is the window's size, which its pieces fill except in
    the last window of a task; ``ids`` holds the tokens as little-endian
    32-bit integers. A null or empty text is a document of ``end_id`` alone;
    repeated rows are packed as often as they occur. Fewer
    ``remembered_words`` save memory (about 150 bytes each in every Python
    worker) and cost time; the rows stay the same.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    spec = tokenizer_spec(tokenizer)
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "window_tokens", "step_id"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = word_tokens(spec, remembered_words), TaskContext.get().partitionId() << 32
        made = {"sequence": 0, "step": 0}
        held: list[tuple[pa.Scalar, np.ndarray]] = []  # the documents of the block
        waiting: list[Piece] = []
        size = 0

        def block(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, waiting, size
            windows, rest = pack_tiers(waiting, tiers)
            if last and rest:
                total = sum(p[0] for p in rest)
                windows.append((total if total & (total - 1) == 0 else tiers[-1], rest))
                rest = []
            kinds = [id_type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 5]
            step_of = deal_steps([w for w, _ in windows], step_tokens)
            for at in range(0, len(windows), BATCH_WINDOWS):
                out: list[list] = [[] for _ in names]
                for (room, pieces), step in zip(windows[at : at + BATCH_WINDOWS], step_of[at : at + BATCH_WINDOWS]):
                    offset = 0
                    for length, doc, start in pieces:
                        key, ids = held[doc]
                        row = (key, start, length, ids[start : start + length].tobytes(), len(ids),
                               task + made["sequence"], offset, room, task + made["step"] + step)
                        for column, value in zip(out, row):
                            column.append(value)
                        offset += length
                    made["sequence"] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds)], names)
            made["step"] += max(step_of, default=-1) + 1
            kept = sorted({p[1] for p in rest})
            place = {doc: n for n, doc in enumerate(kept)}
            held, waiting, size = [held[d] for d in kept], [(n, place[d], s) for n, d, s in rest], 0

        id_type = None
        for batch in batches:
            id_type = batch.schema.field("id").type
            for key, text in zip(batch.column("id").to_pylist(), texts_of(batch.column("text"))):
                ids = np.append(encoder.ids(text), np.uint32(end_id))
                waiting.append((len(ids), len(held), 0))
                held.append((key, ids))
                size += len(ids)
                if size >= BLOCK_TOKENS:
                    yield from block(last=False)
        if held:
            yield from block(last=True)

    kind = rows.schema["id"].dataType.simpleString()
    packed = rows.mapInArrow(
        run,
        f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
        "window_tokens long, step_id long",
    )
    return packed.withColumnRenamed("id", id_col)
