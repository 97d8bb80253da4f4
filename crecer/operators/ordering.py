"""Ordered deduplication and bounded broadcasts.

Spark rows have no order, so "first" and "last" are always stated against
explicit ordering columns; for landed rows that is arrival order
(``_file_seq``, ``_row_seq``).  ``dropDuplicates`` keeps an arbitrary row and is
never used for these.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crecer import config

_RANK = "__rank"
_MAX_BLOCKS = 16_384  # pairs of 4 KB bitmaps, each for 32,768 sheet rows, that are broadcast at most


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order``; null keys form one group.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so even a key holding a third of the rows sends at most one row
    per input partition across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (config.FILE_SEQ, config.ROW_SEQ),
) -> DataFrame:
    """One row per key: the last one in arrival order."""
    return first_per_key(df, keys, [F.col(c).desc() for c in order])


def dedup_keep_last(df: DataFrame, keys: Sequence[str] = (config.CHILD_ID, config.BIRTH_DATE)) -> DataFrame:
    """Last row per raw key within each file, in sheet order.

    Keys compare as exact raw text (null equals null) and groups never cross
    files.  Exact copies of a landed row tie, but are identical, so the result
    is the same whichever copy is kept.

    Only keys and sheet row numbers are shuffled.  The numbers of the last rows
    come back as bitmaps, one bit per sheet row, by which the rows are filtered
    where they are read.  Keys with so many rows that the last may be landed twice
    are marked in a second bitmap; only their last rows are shuffled, to keep one.
    """
    number, first, rows = F.col(config.ROW_SEQ), F.col("__first"), F.col("__rows")
    last = df.groupBy(config.FILE_SEQ, *keys).agg(
        F.max(number).alias(config.ROW_SEQ), F.min(number).alias("__first"), F.count("*").alias("__rows")
    )
    single = (rows == 1) | ((rows == 2) & (first < number))
    block, bit = F.bitmap_bucket_number(number), F.bitmap_bit_position(number)
    marks = last.groupBy(config.FILE_SEQ, block.alias("__block")).agg(
        F.bitmap_construct_agg(F.when(single, bit)).alias("__single"),
        F.bitmap_construct_agg(F.when(~single, bit)).alias("__several"),
    )
    blocks = df.select(config.FILE_SEQ, block).distinct().limit(_MAX_BLOCKS + 1).count()
    marked = df.withColumn("__block", block).join(
        F.broadcast(marks) if blocks <= _MAX_BLOCKS else marks, [config.FILE_SEQ, "__block"]
    )

    def rows_in(bitmap: str) -> DataFrame:
        byte = F.conv(F.hex(F.substring(bitmap, (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        is_last = F.getbit(byte, (bit % 8).cast("int")) == 1
        # The second condition always holds; it keeps later filters from being computed for the rows dropped here.
        return marked.where(is_last & (F.spark_partition_id() >= 0)).select(*df.columns)

    return rows_in("__single").unionByName(latest_per_key(rows_in("__several"), [config.FILE_SEQ, *keys], [config.ROW_SEQ]))


def dedup_keep_first(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """First row per key within each file, in sheet order."""
    return first_per_key(df, [config.FILE_SEQ, *keys], [F.col(config.ROW_SEQ).asc()])


def broadcast_if_small(df: DataFrame, max_rows: int = config.BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after checking the table has at most ``max_rows`` rows.

    The check stops reading after ``max_rows + 1`` rows, so it is cheap for a
    big table too; a table over the bound is joined by shuffle instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
