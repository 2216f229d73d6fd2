"""Groups of equal texts, found by progressive refinement.

Texts are grouped by length, those that share a length by a hash of their
beginning, and only texts that still share both are hashed as a whole. The
beginnings in question are marked in a table of bits of fixed size that is
broadcast to the scan, so no text is ever shuffled. Two beginnings that fall
on one bit merely cause a text more to be hashed.

A null text equals the empty one. Of equal texts the row with the greatest
key stays; a null key is smaller than all others, and of rows that repeat the
greatest key exactly one stays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starframe.llm.common import stored

#: Characters that the second step looks at.
BEGINNING = 256
#: Bits of the table that marks shared beginnings (8 MB), in rows of ROW_BITS as Spark's bitmaps have them.
MARKS = 1 << 26
ROW_BITS = 32768
#: Groups that hold more than one row in so many are joined by broadcast; there are at most as many of them.
LARGE_GROUPS = 1000


def _marks(beginnings: DataFrame, mark: Column) -> DataFrame:
    """At most MARKS / ROW_BITS rows ``(_row, _bits)``."""
    at = beginnings.select(mark.alias("_mark"))
    row = F.expr(f"_mark div {ROW_BITS}").alias("_row")
    return at.groupBy(row).agg(F.bitmap_construct_agg(F.col("_mark") % ROW_BITS).alias("_bits"))


def _marked(mark: Column) -> Column:
    """Whether the bit ``mark`` is set in the row's ``_bits``."""
    at = (mark % ROW_BITS).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, at % 8) == 1, F.lit(False))


def equal_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """``(<key>, keep_id, group_size, kept, <keep>...)`` for every row: the row of its group that stays, and the group's size."""
    whole = F.coalesce(F.col(text), F.lit(""))
    length, beginning = F.octet_length(whole), F.xxhash64(F.substring(whole, 1, BEGINNING))
    mark = F.pmod(F.xxhash64("_length", "_beginning"), F.lit(MARKS))

    measured = stored(docs.select(length.alias("_length"), beginning.alias("_beginning")))
    # Copies are counted first, so a very common text is one row in the steps that follow.
    counted = measured.groupBy("_length", "_beginning").agg(F.count(F.lit(1)).alias("_rows"))
    lengths = counted.groupBy("_length").agg(F.sum("_rows").alias("_texts")).filter("_texts > 1").select("_length")
    beginnings = counted.join(lengths, "_length", "left_semi").filter("_rows > 1")

    looked_up = docs.select(
        F.col(key).alias("_key"), whole.alias("_text"), length.alias("_length"), beginning.alias("_beginning"),
        F.struct(F.lit(0).alias("_none"), *keep).alias("_kept"),
    ).withColumn("_mark", mark).withColumn("_row", F.expr(f"_mark div {ROW_BITS}"))
    compared = looked_up.join(F.broadcast(_marks(beginnings, mark)), "_row", "left")
    rows = stored(
        compared.select(
            F.when(_marked(F.col("_mark")), F.sha2("_text", 256)).alias("_hash"), "_key", "_kept",
            F.monotonically_increasing_id().alias("_number"),
        )
    )

    n_rows = rows.count()
    groups = (
        rows.filter("_hash is not null").groupBy("_hash")
        .agg(F.count(F.lit(1)).alias("_size"), F.max(F.struct("_key", "_number")).alias("_stays"))
        .filter("_size > 1")
    )
    large = F.col("_size") * LARGE_GROUPS > n_rows
    first = groups.filter(large).select("_hash", F.struct("_size", "_stays").alias("_large"))
    others = groups.filter(~large).select(F.col("_hash").alias("_rest"), F.struct("_size", "_stays").alias("_small"))
    # Rows that need no partner get a value of their own, which spreads them over the tasks of the join.
    rest = F.when(F.col("_large").isNull() & F.col("_hash").isNotNull(), F.col("_hash")).otherwise(F.col("_number").cast("string"))
    grouped = rows.join(F.broadcast(first), "_hash", "left").withColumn("_rest", rest).join(others, "_rest", "left")
    group = F.coalesce("_large", "_small")
    return grouped.select(
        F.col("_key").alias(key),
        F.when(group.isNull(), F.col("_key")).otherwise(group["_stays"]["_key"]).alias("keep_id"),
        F.coalesce(group["_size"], F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(group["_stays"]["_number"] == F.col("_number"), F.lit(True)).alias("kept"),
        *[F.col("_kept")[c].alias(c) for c in keep],
    )
