"""Scoring of texts by a log-bilinear neural language model.

Words are read in lower case, and every text ends with an end token. Each
word belongs to a class: the most frequent words are classes of their own,
the others share one with words of the same ending. How many words have their
own class grows with the corpus. The network predicts the class of a token
from the class before it: the score of a pair is the product of two learned
vectors plus a bias.

It is trained by noise-contrastive estimation on the pair counts of all
training texts, with the expected noise instead of samples. While one side's
vectors are held, those of the other side don't depend on each other, so Spark
tasks fit them in blocks, and the sides take turns. Within a class a word has
its smoothed share of the class's tokens, which leaves room for one unknown
word; the probabilities of all words add up to one.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starframe.llm.common import checkpointed, stored, texts_of

END = b"\n"
SHARED_CLASSES = 128
#: Words whose counts every task holds; the others are looked up by a join.
FREQUENT_WORDS = 1 << 18
#: Different words, or tokens in pairs, counted in one task before they are passed on.
COUNTED_WORDS = 1_000_000
COUNTED_PAIRS = 4_000_000
#: Numbers in a learned vector; the last one meets the bias of a predicted class.
VECTOR = 33
#: Noise tokens for each real one.
NOISE = 20.0
#: Pairs of classes that are worked on at once.
BLOCK_CELLS = 1 << 20
#: Tokens of a text that are scored at once.
SCORED_TOKENS = 1 << 16


def own_classes(tokens: int) -> int:
    """Words with a class of their own: 16 times as many tokens give twice as many."""
    return min(int(64 * tokens**0.25), FREQUENT_WORDS)


def ending(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % SHARED_CLASSES


def tokens_of(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


class Vocabulary(NamedTuple):
    """Frequent words, most frequent first, with their training counts; the first ``own`` are classes."""

    words: list[bytes]
    counts: np.ndarray
    own: int

    @property
    def n_classes(self) -> int:
        return self.own + SHARED_CLASSES

    def classes(self) -> np.ndarray:
        return np.array([n if n < self.own else self.own + ending(w) for n, w in enumerate(self.words)], np.int64)

    def end_class(self) -> int:
        return self.words.index(END) if END in self.words[: self.own] else self.own + ending(END)


class Network(NamedTuple):
    """Vectors of the classes as contexts and as targets, the log shares of targets and the log sums of contexts."""

    context: np.ndarray
    target: np.ndarray
    share: np.ndarray
    total: np.ndarray

    def log10(self, before: np.ndarray, after: np.ndarray) -> float:
        """Log10 probability of the classes ``after``, each following the one in ``before``."""
        found = 0.0
        for at in range(0, len(after), SCORED_TOKENS):
            b, a = before[at : at + SCORED_TOKENS], after[at : at + SCORED_TOKENS]
            products = np.einsum("ij,ij->i", self.context[b], self.target[a])
            found += float(products.sum(dtype=np.float64) + (self.share[a] - self.total[b]).sum())
        return found / float(np.log(10))


def fit_vectors(
    counts: np.ndarray, mine: np.ndarray, theirs: np.ndarray, noise: np.ndarray, fixed_last: bool, steps: int = 8, ridge: float = 2.0
) -> np.ndarray:
    """``mine`` after Newton-like steps on the noise-contrastive likelihood, ``theirs`` held.

    ``counts`` and ``noise`` give how often each pair is real and how often it
    is expected as noise. No step moves a score by more than 1.5, as the
    curvature holds only nearby.
    """
    both, squares = counts + noise, theirs * theirs
    for _ in range(steps):
        real = 1.0 / (1.0 + np.exp(np.float32(np.log(NOISE)) - np.clip(mine @ theirs.T, -30, 30)))
        slope = (counts - both * real) @ theirs - ridge * mine
        curve = both * real * (1.0 - real)
        step = slope / (curve @ squares + ridge)
        if fixed_last:
            step[:, -1] = 0
        moved = step @ theirs.T
        along = (moved * moved * curve).sum(axis=1) + ridge * (step * step).sum(axis=1)
        length = (slope * step).sum(axis=1) / np.maximum(along, 1e-9)
        mine = mine + np.minimum(length, 1.5 / np.maximum(np.abs(moved).max(axis=1), 1e-9))[:, None] * step
    return mine


def _fit_side(pairs: DataFrame, side: str, other: str, mine: np.ndarray, theirs: np.ndarray, my_noise: np.ndarray, their_noise: np.ndarray) -> np.ndarray:
    """The vectors ``mine`` of one side of the ``pairs`` fitted in blocks of classes."""
    classes = len(mine)
    blocks = -(-classes * classes // BLOCK_CELLS)

    def fit(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        own = np.arange(key[0].as_py(), classes, blocks)
        counts = np.zeros((len(own), classes), np.float32)
        counts[rows[side].to_numpy() // blocks, rows[other].to_numpy()] = rows["n"].to_numpy()
        found = fit_vectors(counts, mine[own], theirs, np.outer(my_noise[own], their_noise), side == "context")
        return pa.table({"id": pa.array(own, pa.int64()), "vector": pa.array([v.tobytes() for v in found], pa.binary())})

    fitted = mine.copy()
    for row in pairs.groupBy((F.col(side) % blocks).alias("block")).applyInArrow(fit, "id long, vector binary").collect():
        fitted[row["id"]] = np.frombuffer(row["vector"], np.float32)
    return fitted


def train(pairs: DataFrame, classes: int, rounds: int = 2, seed: int = 5) -> Network:
    """The network for ``pairs`` (``context``, ``target``, ``n``) of class numbers, each pair once.

    Only what is one row per class passes through the driver.
    """
    spark = pairs.sparkSession
    seen = {}
    for side in ("context", "target"):
        seen[side] = np.zeros(classes)
        for row in pairs.groupBy(side).agg(F.sum("n").alias("n")).collect():
            seen[side][row[side]] = row["n"]
    share = (seen["target"] + 1.0) / (seen["target"].sum() + classes)
    drawn, offered = (NOISE * seen["context"]).astype(np.float32), share.astype(np.float32)
    rng = np.random.default_rng(seed)
    context, target = (rng.normal(0, 0.1, (classes, VECTOR)).astype(np.float32) for _ in range(2))
    context[:, -1], target[:, -1] = 1, 0
    for _ in range(rounds):
        context = _fit_side(pairs, "context", "target", context, target, drawn, offered)
        target = _fit_side(pairs, "target", "context", target, context, offered, drawn)
    logs, rows = np.log(share), max(1, BLOCK_CELLS // classes)

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                own = batch.column("id").to_numpy()[at : at + rows]
                scores = context[own] @ target.T + logs
                top = scores.max(axis=1)
                total = top + np.log(np.exp(scores - top[:, None]).sum(axis=1))
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(total, pa.float64())], ["id", "total"])

    total = np.zeros(classes)
    for row in spark.range(classes).mapInArrow(sums, "id long, total double").collect():
        total[row["id"]] = row["total"]
    return Network(context, target, logs, total)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def taken() -> Iterator[pa.RecordBatch]:
        words, numbers = list(counts), list(counts.values())
        for at in range(0, len(words), 100_000):
            part = slice(at, at + 100_000)
            yield pa.RecordBatch.from_arrays([pa.array(words[part], pa.binary()), pa.array(numbers[part], pa.int64())], ["word", "n"])
        counts.clear()

    for batch in batches:
        for text in texts_of(batch.column("text")):
            counts.update(tokens_of(text))
            if len(counts) > COUNTED_WORDS:
                yield from taken()
    yield from taken()


def _count_pairs(vocabulary: Vocabulary):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class_of = dict(zip(vocabulary.words, vocabulary.classes().tolist()))
        own, classes, end = vocabulary.own, vocabulary.n_classes, vocabulary.end_class()

        def counted(found: list[np.ndarray]) -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(found), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

        found, held = [], 0
        for batch in batches:
            for text in texts_of(batch.column("text")):
                after = np.array([class_of[w] if w in class_of else own + ending(w) for w in tokens_of(text)], np.int64)
                found.append(np.append(end, after[:-1]) * classes + after)
                held += len(after)
                if held > COUNTED_PAIRS:
                    yield counted(found)
                    found, held = [], 0
        if found:
            yield counted(found)

    return run


def _score(vocabulary: Vocabulary, network: Network, room: np.ndarray):
    """Sums over the words of each text; words that are not frequent are listed for the join."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {w: n for n, w in enumerate(vocabulary.words)}
        classes, logs = vocabulary.classes(), np.log10(vocabulary.counts + 1.0)
        own = np.arange(len(classes)) < vocabulary.own
        end = vocabulary.end_class()
        for batch in batches:
            rows, rare, times, ends = [], [], [], [0]
            for text in texts_of(batch.column("text")):
                tokens = tokens_of(text)
                found = np.array([number.get(w, -1) for w in tokens])
                other = np.flatnonzero(found < 0)
                kind = np.empty(len(found), np.int64)
                kind[found >= 0] = classes[found[found >= 0]]
                kind[other] = [vocabulary.own + ending(tokens[i]) for i in other.tolist()]
                known = found[found >= 0]
                counted = float(logs[known].sum())
                model = network.log10(np.append(end, kind[:-1]), kind) - room[kind].sum() + counted - logs[known[own[known]]].sum()
                rows.append((len(tokens), len(known), counted, float(model)))
                unseen = Counter(tokens[i] for i in other.tolist())
                rare += unseen
                times += unseen.values()
                ends.append(len(rare))
            sums = [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64(), pa.int64(), pa.float64(), pa.float64()])]
            words = pa.StructArray.from_arrays([pa.array(rare, pa.binary()), pa.array(times, pa.int64())], ["word", "times"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("held_out"), *sums, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words)],
                ["id", "held_out", "n_tokens", "n_frequent", "counted", "model", "rare"],
            )

    return run


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every text under the model and under smoothed word counts.

    The model and the counts learn from all rows that are not ``held_out``
    (null counts as not). ``score`` is the model's, ``base_score`` that of
    add-one counts; ``n_known`` tokens of ``n_tokens`` occur in the
    ``train_tokens``. A null text counts as empty: one end token. Repeated rows
    count, and are scored, as often as they occur. Only the frequent words, of
    limited number, and one vector per class go through the driver.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = rows.filter(~F.col("held_out")).select("text")
    counts = checkpointed(training.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))

    by_count = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n"))
    least, held = 1 << 62, 0
    for row in by_count.toLocalIterator():
        held += row["words"]
        if held > FREQUENT_WORDS:
            break
        least = row["n"]
    found = counts.filter(F.col("n") >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])
    totals = counts.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).first()
    tokens, words = totals["n"] or 0, totals["words"]
    frequent = [bytes(w) for w in found["word"]]
    vocabulary = Vocabulary(frequent, found["n"].to_numpy(np.float64), min(own_classes(tokens), len(frequent)))

    classes = vocabulary.n_classes
    pairs = stored(
        training.mapInArrow(_count_pairs(vocabulary), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
        .select(F.expr(f"pair div {classes}").alias("context"), (F.col("pair") % classes).alias("target"), "n")
    )
    # Room of a shared class: its tokens, one more for each of its words, and one for an unknown word.
    endings = counts.groupBy((F.crc32(F.substring("word", -2, 2)) % SHARED_CLASSES).alias("c")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()
    room = np.ones(classes)
    for row in endings:
        room[vocabulary.own + row["c"]] += row["n"] + row["words"]
    for word, count in zip(vocabulary.words[: vocabulary.own], vocabulary.counts):
        room[vocabulary.own + ending(word)] -= count + 1
    logs = np.log10(room)

    scored = checkpointed(
        rows.mapInArrow(
            _score(vocabulary, train(pairs, classes), logs),
            f"id {rows.schema['id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_frequent long, counted double, "
            "model double, rare array<struct<word:binary,times:long>>",
        )
    ).withColumn("_row", F.monotonically_increasing_id())
    rare = (
        scored.select("_row", F.inline("rare"))
        .join(counts.filter(F.col("n") < least), "word")
        .groupBy("_row")
        .agg(F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("rare_log"), F.sum("times").alias("rare_known"))
    )
    extra = F.coalesce("rare_log", F.lit(0.0))
    return scored.join(rare, "_row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("n_frequent") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("counted") + extra - F.col("n_tokens") * float(np.log10(tokens + words + 1))).alias("base_score"),
        (F.col("model") + extra).alias("score"),
    )
