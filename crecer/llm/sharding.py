"""Shards of near equal size: a minimax partition of ordered groups.

Documents of equal text form a group that no cut may part.  Groups are ordered
by a hash of their text and gathered into ``2 ** GROUP_BITS`` ordered atomic
groups, whose sizes are all that leaves Spark.  The smallest capacity at which
the ordered groups still fit into the wanted number of shards is found by
binary search, each guess checked by filling shards greedily; then the cuts are
made, each as near to an equal share as that capacity allows.

A null text has no bytes, as an empty one; both belong to one group.  Repeated
rows get slots of their own.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crecer.plans.common import write_table
from crecer.session import new_run_dir

SHARDS = 40
GROUP_BITS = 16
ROW_BYTES = 16  # a row's size besides its text
PART_ROWS = 100_000  # rows of a group that one task numbers


def cuts(sizes: np.ndarray, shards: int) -> np.ndarray:
    """First group of each shard, so that the largest shard is as small as can be.

    Trailing shards are empty only if there are fewer groups than shards.
    """
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0

    def reach(start: int, capacity: int) -> int:
        """The group after the last that fits with those from ``start`` on."""
        before = ends[start - 1] if start else 0
        return int(np.searchsorted(ends, before + capacity, side="right"))

    def fits(start: int, left: int, capacity: int) -> bool:
        while left and start < len(ends):
            start, left = reach(start, capacity), left - 1
        return start >= len(ends)

    low, high = int(max(sizes, default=0)), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(0, shards, middle) else (middle + 1, high)

    firsts, start = [], 0
    for left in range(shards, 0, -1):
        firsts.append(start)
        if start >= len(ends):
            continue
        done = int(ends[start - 1]) if start else 0
        share = done + (total - done) / left
        last = min(reach(start, low), max(start + 1, len(ends) - left + 1))
        at = int(np.clip(np.searchsorted(ends, share), start, last - 1))
        if at > start and share - ends[at - 1] < ends[at] - share:
            at -= 1
        at += 1
        while at < last and not fits(at, left - 1, low):
            at += 1
        start = at
    return np.array(firsts)


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every document."""
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = write_table(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(ROW_BYTES).cast("long")).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(text), 64 - GROUP_BITS).alias("group"),
        ),
        new_run_dir(spark, "shards"),
    )
    # One row per atomic group: at most 2 ** GROUP_BITS, however many documents.
    found = rows.groupBy("group").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).toArrow().sort_by("group")
    group, size, count = (found.column(c).to_numpy() for c in ("group", "size", "rows"))
    shard = np.searchsorted(cuts(size, shards), np.arange(len(group)), side="right") - 1
    plan = spark.createDataFrame(
        list(zip(group.tolist(), shard.tolist(), (count // PART_ROWS + 1).tolist(), strict=True)),
        "group bigint, shard int, parts bigint",
    )
    placed = rows.join(F.broadcast(plan), "group").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))

    before = Window.partitionBy("shard").orderBy("group", "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("shard", "group", "part").count()
    parts = parts.select("group", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("group", "part").orderBy("doc_id", "text_crc32")
    return (
        placed.withColumn("place", F.row_number().over(within) - 1)
        .join(parts, ["group", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"))
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes:
    ``doc_id, size, text_crc32, law, shard, slot, grown_shard``."""
    placed = assign_shards(spark.read.parquet(f"{folder}/documents.parquet"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
