"""Ranked search of all documents for a set of items, without an index of the documents.

The terms of the items form an Aho-Corasick automaton that is broadcast and
run over every text. Each term is guarded by a blank on both sides and every
separator of a text becomes a blank, so only whole terms match. One scan
counts in how many documents each term occurs; a second one counts terms
again, hands each match on to the items that hold the term, and keeps the
best documents of every task. Items are taken in blocks of bounded size, so
neither the driver nor a task holds more than one block.

A null or empty text has no terms and is never found. Rows that repeat a
document id are ranked as documents of their own, a null id after all others
of equal score. Repeated rows of the items count once; an item without terms
gives no rows. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starframe.llm.common import texts_of

#: Digits, letters and all bytes of characters beyond ASCII form terms; A-Z is folded to a-z.
GUARDED = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Distinct terms times items of one block, 4 bytes each.
BLOCK_CELLS = 1 << 23
#: Documents that are scored together.
SLICE = 256


@dataclass
class Block:
    """Some of the items: their ids, the automaton of their terms, and how often each item holds each term."""

    ids: list
    automaton: ahocorasick.Automaton
    uses: np.ndarray

    def found(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The terms of the block in a text and how often each occurs."""
        text = f" {b' '.join(words).decode('latin-1')} "
        return np.unique(np.fromiter(map(itemgetter(1), self.automaton.iter(text)), np.int64), return_counts=True)


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(GUARDED).split()


def _block(items: list[tuple], numbers: dict[bytes, int]) -> Block:
    automaton = ahocorasick.Automaton()
    for term, number in numbers.items():
        automaton.add_word(f" {term.decode('latin-1')} ", number)
    automaton.make_automaton()
    uses = np.zeros((len(numbers), len(items)), np.int32)
    for column, (_, terms) in enumerate(items):
        np.add.at(uses[:, column], [numbers[t] for t in terms], 1)
    return Block([i for i, _ in items], automaton, uses)


def blocks(items: Iterable[tuple], cells: int) -> Iterator[Block]:
    """Items ``(id, text)`` with terms, in blocks of at most ``cells`` cells; a larger item is a block of its own."""
    held, numbers = [], {}
    for item, text in items:
        terms = terms_of((text or "").encode())
        if held and len(numbers.keys() | set(terms)) * (len(held) + 1) > cells:
            yield _block(held, numbers)
            held, numbers = [], {}
        if terms:
            held.append((item, terms))
            for term in terms:
                numbers.setdefault(term, len(numbers))
    if held:
        yield _block(held, numbers)


def _count_documents(block: Broadcast) -> Callable:
    """Per task: in how many documents each term occurs; term -1 counts documents with terms, and all their terms."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(len(block.value.uses), np.int64)
        n_docs = n_terms = 0
        for batch in batches:
            for text in texts_of(batch.column("text")):
                if words := terms_of(text):
                    n_docs, n_terms = n_docs + 1, n_terms + len(words)
                    holding[block.value.found(words)[0]] += 1
        seen = np.flatnonzero(holding)
        columns = [np.append(seen, -1), np.append(holding[seen], n_docs), np.append(seen * 0, n_terms)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["term", "n_docs", "n_terms"])

    return run


def _best_documents(block: Broadcast, weights: np.ndarray, n_docs: int, n_terms: int, top: int) -> Callable:
    """Per task: the documents that may be among the ``top`` of an item."""

    def scores(text: bytes) -> np.ndarray:
        words = terms_of(text)
        terms, times = block.value.found(words)
        length = 25 + 75 * len(words) * n_docs // max(n_terms, 1)
        return (weights[terms] * (10**9 * times // (1000 * times + 8 * length))) @ block.value.uses[terms]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.ones(len(block.value.ids), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                texts = list(texts_of(part.column("text")))
                order = pc.array_sort_indices(part.column("id"), null_placement="at_end")
                table = np.stack([scores(texts[i]) for i in order.to_pylist()])
                rows = np.argsort(-table, axis=0, kind="stable")[:top]
                best = np.take_along_axis(table, rows, axis=0)
                place, item = np.nonzero(best >= least)
                if len(best) == top:
                    least = np.maximum(least, best[-1])
                found = part.column("id").take(order.take(pa.array(rows[place, item])))
                yield pa.RecordBatch.from_arrays([pa.array(item), found, pa.array(best[place, item])], ["item", "id", "score"])

    return run


def _rank_block(texts: DataFrame, block: Block, top: int, item_type: T.DataType) -> DataFrame:
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(block)
    counted = texts.select("text").mapInArrow(_count_documents(shared), "term long, n_docs long, n_terms long")
    totals = {r.term: r for r in counted.groupBy("term").agg(F.sum("n_docs").alias("n_docs"), F.sum("n_terms").alias("n_terms")).collect()}
    n_docs, n_terms = (totals[-1].n_docs, totals[-1].n_terms) if totals else (0, 0)
    weights = np.zeros(len(block.uses), np.int64)
    for term, row in totals.items():
        if term >= 0:
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row.n_docs + 1)))
    schema = T.StructType([T.StructField("item", T.LongType()), texts.schema["id"], T.StructField("score", T.LongType())])
    best = texts.mapInArrow(_best_documents(shared, weights, n_docs, n_terms, top), schema)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    names = spark.createDataFrame(
        list(enumerate(block.ids)), T.StructType([T.StructField("item", T.LongType()), T.StructField("item_id", item_type)])
    )
    ranked = best.withColumn("rank", rank).filter(F.col("rank") <= top)
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "id", "score")


def rank_documents(
    docs: DataFrame, items: DataFrame, top: int = 10, key: str = "doc_id", item_key: str = "item_id", cells: int = BLOCK_CELLS
) -> DataFrame:
    """``(item_id, rank, <key>, score)``: the ``top`` highest-scoring documents of each item, equal scores by ascending key.

    A term found ``tf`` times scores ``w * tf / (tf + length)``, in integers:
    ``w`` falls with the number of documents that hold the term, and
    ``length`` grows with the document's terms relative to the mean.
    """
    texts = docs.select(F.col(key).alias("id"), F.col("text").cast("string").alias("text"))
    wanted = items.select(F.col(item_key).alias("item_id"), "text").distinct()
    item_type = wanted.schema["item_id"].dataType
    ranked = [_rank_block(texts, b, top, item_type) for b in blocks(wanted.toLocalIterator(), cells)]
    if not ranked:
        nothing = T.StructType([T.StructField("item_id", item_type), T.StructField("rank", T.IntegerType()), texts.schema["id"], T.StructField("score", T.LongType())])
        ranked = [docs.sparkSession.createDataFrame([], nothing)]
    return reduce(DataFrame.unionByName, ranked).withColumnRenamed("id", key)
