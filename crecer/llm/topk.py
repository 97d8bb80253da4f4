"""Exact top-k search by inner product, with histograms instead of sorting.

Every candidate is scored against every query, but no task returns its scores.
It returns histograms: counts of scores per query and bin.  Their sums show in
which bin a query's k-th best score lies; that bin is split into finer bins and
counted again, until it holds a single value.  A last pass keeps the scores at
or above it and breaks ties by the smaller id.

A task leaves out bins below its own k-th best score, which can't hold the
global one, so what is shuffled is bounded by k rows per query and task.
Queries are taken in blocks of ``BLOCK_BYTES`` of vectors, the only vectors
that leave the scan.

Components are scaled by 1024 and rounded down.  Vectors that are null or empty,
or hold a null, NaN or infinity, take no part, nor do rows without an id.  Only
vectors of equal length are compared.  Rows that repeat an id are candidates
each; a query asked by several rows is answered once, for the first of them.

Scores of usual vectors fit 62 bits.  Vectors with components so large that they
might not are scored apart, with integers of any size, so ranks are always exact.
Of a score that a bigint can't hold, the nearest bigint is returned.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crecer.plans.common import write_table
from crecer.session import new_run_dir, ship_package

SCALE = 1024
BINS = 2048
BLOCK_BYTES = 4_000_000
TILE = 1_000_000  # scores held at once
FITS = b"\x80"  # sorts between the keys of scores below and above the bigint range
KEY_BYTES = 264  # hold the inner product of any two vectors of doubles
WINNERS = "query_id bigint, vec_id bigint, score bigint, beyond binary"


def scaled(vectors: pa.ListArray, size: int) -> np.ndarray:
    """Integer vectors of one length, a row each."""
    return np.floor(SCALE * np.asarray(vectors.flatten().cast(pa.float64())).reshape(-1, size))


def scaled_exactly(vectors: pa.ListArray, size: int) -> np.ndarray:
    """The same as Python integers, for components of any size."""
    values = vectors.flatten().cast(pa.float64()).to_pylist()
    whole = [math.floor(x) * SCALE if abs(x) > 2.0**53 else math.floor(x * SCALE) for x in values]
    return np.array(whole, object).reshape(-1, size)


def _is_large() -> Column:
    """Whether a vector's scores could need more than 62 bits."""
    largest = F.array_max(F.transform("embedding", lambda x: F.abs(x))).cast("double")
    return largest * SCALE + 1 > (2.0**31 - 2) / F.sqrt(F.size("embedding"))


class Tiles:
    """Scores of a batch's candidates against a block of queries, tile by tile."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray):
        self.ids, self.size = ids, queries.shape[1]
        self.exact = np.abs(queries).max(initial=0) ** 2 * self.size < 2**53
        self.columns = np.ascontiguousarray(queries.T)

    def __call__(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Candidate ids, scores by candidate and query, and which of them count."""
        ids, vectors = np.asarray(batch.column(0)), scaled(batch.column(1), self.size)
        step = max(1, TILE // len(self.ids))
        for i in range(0, len(ids), step):
            part, own = vectors[i : i + step], ids[i : i + step]
            if self.exact and np.abs(part).max(initial=0) ** 2 * self.size < 2**53:
                scores = (part @ self.columns).astype(np.int64)
            else:
                scores = part.astype(np.int64) @ self.columns.astype(np.int64)
            yield own, scores, own[:, None] != self.ids[None, :]


def _histograms(block: Broadcast, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, low, span, width, above = block.value
        counts = np.zeros((len(ids), BINS), np.int64)
        for batch in batches:
            for _, scores, valid in Tiles(ids, queries)(batch):
                bins = (scores - low) // width
                row, column = np.nonzero(valid & (scores >= low) & (scores - low < span))
                counts += np.bincount(column * BINS + bins[row, column], minlength=counts.size).reshape(counts.shape)
        from_top = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1]
        query, at = np.nonzero((counts > 0) & (from_top - counts + above[:, None] < k))
        columns = [pa.array(x.astype(np.int64)) for x in (query, at, counts[query, at])]
        yield pa.RecordBatch.from_arrays(columns, ["query", "bin", "count"])

    return run


def _winners(block: Broadcast, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, low = block.value
        best = np.empty((3, 0), np.int64)  # query, score, candidate
        for batch in batches:
            for own, scores, valid in Tiles(ids, queries)(batch):
                row, column = np.nonzero(valid & (scores >= low))
                best = np.concatenate([best, [column, scores[row, column], own[row]]], axis=1)
                best = best[:, np.lexsort((best[2], -best[1], best[0]))]
                rank = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
                best = best[:, rank < k]
        columns = [pa.array(x) for x in (ids[best[0]], best[2], best[1])]
        yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    return run


def _exact_winners(block: Broadcast, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = block.value
        best: list[list[tuple[int, int]]] = [[] for _ in ids]  # (-score, candidate)
        step = max(1, TILE // 10 // len(ids))
        for batch in batches:
            for i in range(0, batch.num_rows, step):
                part = batch.slice(i, step)
                own = part.column(0).to_pylist()
                scores = queries @ scaled_exactly(part.column(1), queries.shape[1]).T
                for q, asked in enumerate(ids):
                    new = [(-s, v) for s, v in zip(scores[q], own, strict=True) if v != asked]
                    best[q] = heapq.nsmallest(k, best[q] + new)
        rows = [(asked, v, -s) for asked, found in zip(ids, best, strict=True) for s, v in found]
        least, most = -(2**63), 2**63 - 1
        keys = [FITS if least <= s <= most else (s + 2 ** (8 * KEY_BYTES - 1)).to_bytes(KEY_BYTES, "big") for *_, s in rows]
        columns = [[q for q, *_ in rows], [v for _, v, _ in rows], [min(max(s, least), most) for *_, s in rows]]
        yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), pa.array(keys, pa.binary())], ["query_id", "vec_id", "score", "beyond"])

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's k best among all other rows.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` selects its queries.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "top-k")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable)
    good = good.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("asks"), _is_large().alias("large"))
    asking = F.count_if(F.col("asks") & ~F.col("large")), F.count_if(F.col("asks") & F.col("large"))
    lengths = good.groupBy(F.size("embedding").alias("size")).agg(*asking, F.count_if("large")).collect()
    answers = spark.createDataFrame([], WINNERS)
    for size, count, large_count, n_large in lengths:
        same = good.where(F.size("embedding") == size)
        usual, large = same.where(~F.col("large")), same.where("large")
        asked = usual.where("asks")
        for i, block in enumerate(_blocks(asked, count, size)):
            found = _answer(usual.select("vec_id", "embedding"), block, size, k)
            if found is not None:
                answers = answers.unionAll(write_table(found, f"{folder}/{size}-{i}"))
            if found is not None and n_large:
                answers = answers.unionAll(write_table(_answer_exactly(large, block, size, k), f"{folder}/{size}-{i}-large"))
        if large_count:
            others = large.where("asks").join(asked.select("vec_id"), "vec_id", "left_anti")
            for i, block in enumerate(_blocks(others, large_count, size)):
                answers = answers.unionAll(write_table(_answer_exactly(same, block, size, k), f"{folder}/{size}-large-{i}"))
    order = Window.partitionBy("query_id").orderBy(F.desc("beyond"), F.desc("score"), "vec_id")
    return answers.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def _blocks(asked: DataFrame, count: int, size: int) -> list[DataFrame]:
    """The queries in blocks of about ``BLOCK_BYTES``."""
    blocks = -(-count * size * 8 // BLOCK_BYTES)
    return [asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i).select("vec_id", "embedding") for i in range(blocks)]


def _answer_exactly(vectors: DataFrame, asked: DataFrame, size: int, k: int) -> DataFrame:
    """Local winners for one block of queries, scored with integers of any size."""
    table = asked.toArrow()
    if not table.num_rows:
        return vectors.sparkSession.createDataFrame([], WINNERS)
    ids, first = np.unique(table.column(0).to_numpy(), return_index=True)
    queries = scaled_exactly(table.column(1).combine_chunks(), size)[first]
    block = vectors.sparkSession.sparkContext.broadcast((ids.tolist(), queries))
    return vectors.select("vec_id", "embedding").mapInArrow(_exact_winners(block, k), WINNERS)


def _answer(vectors: DataFrame, asked: DataFrame, size: int, k: int) -> DataFrame | None:
    """Local winners for one block of queries; they hold all global ones."""
    context = vectors.sparkSession.sparkContext
    table = asked.toArrow()
    if not table.num_rows:
        return None
    ids, first = np.unique(table.column(0).to_numpy(), return_index=True)
    queries = scaled(table.column(1).combine_chunks(), size)[first]
    largest = vectors.select(F.max(F.array_max(F.transform("embedding", lambda x: F.abs(x)))).cast("double")).first()[0]
    reach = int((largest * SCALE + 1) * np.abs(queries).sum(axis=1).max()) + 1
    low = np.full(len(ids), -reach, np.int64)
    above, span = np.zeros(len(ids), np.int64), 2 * reach + 1
    order = Window.partitionBy("query").orderBy(F.desc("bin"))
    while span > 1:
        width = -(-span // BINS)
        block = context.broadcast((ids, queries, low, span, width, above))
        counts = vectors.mapInArrow(_histograms(block, k), "query bigint, bin bigint, count bigint")
        sums = counts.groupBy("query", "bin").agg(F.sum("count").alias("count"))
        higher = sums.withColumn("higher", F.sum("count").over(order) - F.col("count"))
        top = higher.where(F.col("higher") < k).toArrow()  # at most k bins of each query
        query, bins, more = (top.column(c).to_numpy() for c in ("query", "bin", "higher"))
        near = np.flatnonzero(more + above[query] < k)
        near = near[np.lexsort((bins[near], query[near]))]
        near = near[np.unique(query[near], return_index=True)[1]]  # the bin of the k-th value
        query, bins, more = query[near], bins[near], more[near]
        low[query] += bins * width
        above[query] += more
        span = width
    found = vectors.mapInArrow(_winners(context.broadcast((ids, queries, low)), k), "query_id bigint, vec_id bigint, score bigint")
    return found.withColumn("beyond", F.lit(FITS))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best matches of every hundredth vector: ``query_id, rank, vec_id, score``."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_k(vectors, F.col("vec_id") % 100 == 0, k=10)
