"""Helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from starframe.plans.store import checkpointer, scratch_root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` stored in the session's shared checkpoint folder and cut from its lineage."""
    return checkpointer(df.sparkSession)(df)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet in the shared checkpoint folder: smaller than a checkpoint when rows are many."""
    folder = scratch_root(df.sparkSession, "table")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def texts_of(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of an Arrow string column; null counts as empty."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def by_batch(make: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable:
    """A ``mapInArrow`` function that applies ``make`` to one batch at a time."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield make(batch)

    return run
