"""Similarity join of documents on the Jaccard index of their word shingles.

Two documents are linked if their sets of five-word shingles overlap by at least
``THRESHOLD``.  The join runs on one document per distinct set (copies add to
the counts only):

1. MinHash values in bands put similar documents into common buckets.
2. Buckets with the same members are joined once.  In a large bucket, texts that
   overlap by ``CLOSE`` or more with a common leader form a circle: Jaccard
   distances obey the triangle inequality, so all of them are linked, and are
   counted without comparing them to each other.
3. What remains of a large bucket is cut into parts, and every pair of parts is a
   task's work of bounded size; parts of one circle are not paired.  Within a task, further MinHash values are compared a few at a time.  A pair
   is dropped as soon as the posterior probability that it reaches the threshold
   falls below ``TOLERANCE`` (uniform prior); the rest is verified exactly.
4. Tasks return each document's links as a count and its group as one edge, not
   the pairs, so a group of many near copies does not grow quadratically.
5. Edges are joined to connected groups by repeated minimum exchange.

At the threshold itself a pair shares no bucket with probability 1e-5, and less
above it.  Texts of fewer than five words, but not none, have one shingle of all
their words; texts without words are linked to equal texts only.  Rows without a
document id take no part and are returned without links or group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crecer.llm.words import mix, shingles
from crecer.plans.common import write_table
from crecer.session import new_run_dir, ship_package

THRESHOLD = 0.8
CLOSE = (1 + THRESHOLD) / 2  # to a leader; two such texts are at least THRESHOLD similar to each other
WORDS = 5
BANDS, ROWS = 16, 3
STEP, STEPS = 16, 4  # MinHash values compared at once, and how often
TOLERANCE = 1e-5
PART_DOCS, PART_BYTES = 256, 4_000_000
HOT_SHARE = 1000  # a node with more than this fraction of all edges is joined by broadcast: at most so many exist

_SEEDS = np.random.default_rng(5).integers(0, 1 << 31, BANDS * ROWS + STEP * STEPS, np.uint32) * np.uint32(2) + np.uint32(1)
BAND_SEEDS, CHECK_SEEDS = _SEEDS[: BANDS * ROWS], _SEEDS[BANDS * ROWS :]


def minhashes(hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each seed's hash function."""
    low, high = hashes.astype(np.uint32), (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.full(len(seeds), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(hashes), 1024):
        values = low[i : i + 1024] * seeds[:, None] + high[i : i + 1024]
        np.minimum(out, (values ^ (values >> np.uint32(15))).min(axis=1), out=out)
    return out


def buckets(hashes: np.ndarray) -> np.ndarray:
    """One bucket per band; the band's number is in its last bits."""
    values = minhashes(hashes, BAND_SEEDS).reshape(BANDS, ROWS).astype(np.uint64)
    key = np.zeros(BANDS, np.uint64)
    for column in values.T:
        key = mix(key * np.uint64(31) + column + np.uint64(1))
    return (key // np.uint64(BANDS) * np.uint64(BANDS) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[int]:
    """Matches needed after each step for the posterior of ``J >= threshold`` to stay above the tolerance."""
    grid = (np.arange(20_000) + 0.5) / 20_000
    least = []
    for n in range(STEP, STEP * STEPS + 1, STEP):
        for m in range(n + 1):
            weight = np.exp(m * np.log(grid) + (n - m) * np.log1p(-grid) - max(m * np.log(x) + (n - m) * np.log1p(-x) for x in [np.clip(m / n, 1e-9, 1 - 1e-9)]))
            if weight[grid >= threshold].sum() >= tolerance * weight.sum():
                break
        least.append(m)
    return least


LEAST = least_matches()


def linked_pairs(texts: list[bytes], bands: np.ndarray, band: int, parts: np.ndarray, between: bool, circles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs of one task: within a part, or between its two parts.

    A pair that already shares a bucket of an earlier band is left to that one,
    and a pair of the same circle is known to be linked.
    """
    sets = [shingles(t, WORDS) for t in texts]
    sizes = np.array([len(s) for s in sets])
    pairs = parts[:, None] < parts[None, :] if between else np.triu(np.ones((len(sets),) * 2, bool), 1)
    pairs &= circles[:, None] != circles
    pairs &= np.minimum(sizes[:, None], sizes) >= THRESHOLD * np.maximum(sizes[:, None], sizes) - 1e-6
    for earlier in range(band):
        pairs &= bands[:, earlier, None] != bands[None, :, earlier]
    a, b = np.nonzero(pairs)
    if not len(a):
        return a, b
    used = np.zeros(len(sets), bool)
    used[a] = used[b] = True
    values = np.array([minhashes(s, CHECK_SEEDS) if u else np.zeros(len(CHECK_SEEDS), np.uint32) for s, u in zip(sets, used, strict=True)])
    matches = np.zeros(len(a), int)
    for i, least in enumerate(LEAST):
        own = values[:, i * STEP : (i + 1) * STEP]
        matches += (own[a] == own[b]).sum(axis=1)
        near = matches >= least
        a, b, matches = a[near], b[near], matches[near]
    exact = [set(s.tolist()) if u else set() for s, u in zip(sets, used, strict=True)]
    common = np.array([len(exact[i] & exact[j]) for i, j in zip(a.tolist(), b.tolist(), strict=True)], int)
    near = common >= THRESHOLD * (sizes[a] + sizes[b] - common) - 1e-6
    return a[near], b[near]


def _link(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Links and group of each document of one task."""
    rows, band = rows.drop_duplicates("doc_id"), int(key[0]) % BANDS
    a, b = linked_pairs(rows["text"].tolist(), np.stack(rows["buckets"].to_numpy()), band, rows["part"].to_numpy(), key[1] != key[2], rows["circle"].to_numpy())
    ids, copies = rows["doc_id"].to_numpy(), rows["copies"].to_numpy()
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    group = ids.copy()
    while len(a):
        least = np.minimum(group[a], group[b])
        if (group[a] == least).all() and (group[b] == least).all():
            break
        np.minimum.at(group, a, least)
        np.minimum.at(group, b, least)
    found = links > 0
    return pd.DataFrame({"doc_id": ids[found], "links": links[found].astype(int), "group": group[found]})


def _near_leader(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """The documents of one task that are close to its leader."""
    leader = shingles(rows.loc[rows["leads"], "text"].iloc[0], WORDS)
    rows = rows[~rows["leads"]].drop_duplicates("doc_id")
    own = [shingles(t, WORDS) for t in rows["text"]]
    common = np.array([len(np.intersect1d(s, leader, assume_unique=True)) for s in own], int)
    near = common >= CLOSE * (np.array([len(s) for s in own], int) + len(leader) - common) - 1e-6
    return pd.DataFrame({"doc_id": rows["doc_id"][near], "circle": key[0], "copies": rows["copies"][near]})


def _parts(docs: str, size: str) -> Column:
    """Number of parts that hold so many documents and bytes."""
    return F.greatest(F.ceil(F.col(docs) / PART_DOCS), F.ceil(F.col(size) / PART_BYTES))


def find_circles(texts: DataFrame, members: DataFrame, folder: str) -> DataFrame:
    """``doc_id, circle, copies`` of documents in large buckets that are close to a leader.

    The leader of a bucket is the member that most large buckets share, which is
    likely the most typical one.  A document tries the leader that most of its
    buckets have; a leader is always in its own circle.
    """
    shared = members.groupBy("doc_id", "n_bytes", "copies").agg(F.collect_list("bucket").alias("own"))
    shared = write_table(shared.select("*", F.size("own").alias("n"), F.explode("own").alias("bucket")).drop("own"), f"{folder}/crowded")
    leaders = shared.groupBy("bucket").agg(F.min(F.struct(-F.col("n"), "doc_id"))["doc_id"].alias("leader"))
    votes = shared.join(leaders, "bucket").groupBy("doc_id", "n_bytes", "copies", "leader").count()
    chosen = votes.groupBy("doc_id", "n_bytes", "copies").agg(F.min(F.struct(-F.col("count"), "leader"))["leader"].alias("leader"))
    chosen = write_table(chosen, f"{folder}/chosen")
    sizes = chosen.groupBy("leader").agg(F.count("*").alias("docs"), F.sum("n_bytes").alias("bytes"))
    sizes = write_table(sizes.select("leader", _parts("docs", "bytes").alias("parts")), f"{folder}/leaders")

    leads = sizes.select(F.col("leader").alias("doc_id"), F.col("parts").alias("leads"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    placed = chosen.join(sizes, "leader").select("doc_id", "copies", "leader", part.alias("part")).join(leads, "doc_id", "left")
    member = F.struct(F.coalesce(F.when(F.col("leads") > 0, F.col("doc_id")), "leader").alias("leader"), F.when(F.col("leads") > 0, 0).otherwise(F.col("part")).alias("part"), F.lit(False).alias("leads"))
    every = F.sequence(F.lit(0).cast("long"), F.col("leads") - 1)
    leader = F.transform(every, lambda p: F.struct(F.col("doc_id").alias("leader"), p.alias("part"), F.lit(True).alias("leads")))
    tasks = F.when(F.col("leads") > 0, F.concat(F.array(member), leader)).otherwise(F.array(member))
    rows = texts.join(placed, "doc_id").select("doc_id", "text", "copies", F.explode(tasks).alias("task")).select("doc_id", "text", "copies", "task.*")
    return write_table(rows.groupBy("leader", "part").applyInPandas(_near_leader, "doc_id bigint, circle bigint, copies bigint"), f"{folder}/circles")


def _sign(docs: DataFrame) -> DataFrame:
    """``doc_id, content, n_bytes, buckets``: content is equal for equal shingle sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content, found = [], []
            for text in batch.column("text").to_pylist():
                own = shingles(text, WORDS)
                found.append(buckets(own) if len(own) else np.empty(0, np.int64))
                content.append(own.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), batch.column("n_bytes"), pa.array(map(_digest, content), pa.string()), pa.array(found, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n_bytes", "set_hash", "buckets"],
            )

    text = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.md5(text).alias("text_hash"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    signed = texts.mapInArrow(run, "doc_id bigint, text_hash string, n_bytes bigint, set_hash string, buckets array<bigint>")
    return signed.select("doc_id", F.coalesce("set_hash", "text_hash").alias("content"), "n_bytes", "buckets")


def _digest(data: bytes) -> str | None:
    return hashlib.blake2b(data, digest_size=16).hexdigest() if data else None


def connected(edges: DataFrame, folder: str) -> DataFrame:
    """``doc_id, group``: the smallest id of each connected group of ``doc_id, group`` edges.

    In turn, every node passes its least neighbour to its larger and to its
    smaller neighbours, until all edges are stars.  The few nodes that have a
    notable share of all edges are joined by broadcast, so their edges stay spread.
    """
    edges = write_table(edges.where("doc_id != group").distinct(), f"{folder}/edges-0")
    step = 0
    while True:
        step += 1
        both = edges.unionAll(edges.select(F.col("group").alias("doc_id"), F.col("doc_id").alias("group")))
        least = both.groupBy("doc_id").agg(F.least(F.min("group"), F.col("doc_id")).alias("least"), F.count("*").alias("n"))
        least = write_table(least, f"{folder}/nodes-{step}")
        many = F.col("n") > 2 * edges.count() / HOT_SHARE + PART_DOCS
        hot, upward = F.broadcast(least.where(many)), both.where("group > doc_id")
        larger = upward.join(hot, "doc_id").unionAll(upward.join(hot, "doc_id", "left_anti").join(least.where(~many), "doc_id"))
        larger = larger.select(F.col("group").alias("doc_id"), F.col("least").alias("group")).distinct()
        least = larger.groupBy("doc_id").agg(F.min("group").alias("least"))
        smaller = larger.join(least, "doc_id")
        smaller = smaller.select(F.explode(F.array(F.struct("doc_id", F.col("least").alias("group")), F.struct(F.col("group").alias("doc_id"), F.col("least").alias("group")))).alias("e"))
        edges = write_table(smaller.select("e.*").where("doc_id != group").distinct(), f"{folder}/edges-{step}")
        inner = edges.select(F.col("group").alias("doc_id")).distinct().join(edges, "doc_id", "left_semi")
        if inner.isEmpty() and edges.groupBy("doc_id").count().where("count > 1").isEmpty():
            return edges


def deal_work(texts: DataFrame, members: DataFrame, shared: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Circles, and for each document the tasks that compare it: ``doc_id, circle, work``.

    ``members`` has a row per document and bucket, ``shared`` the buckets to compare.
    """
    crowded = members.join(shared.where(_parts("docs", "bytes") > 1).select("bucket"), "bucket")
    circles = find_circles(texts, crowded, folder)
    inside = crowded.join(circles.select("doc_id", "circle"), "doc_id").groupBy("bucket", "circle").agg(F.count("*").alias("in_docs"), F.sum("n_bytes").alias("in_bytes"))
    inside = inside.groupBy("bucket").agg(F.max(F.struct("in_docs", "in_bytes", "circle")).alias("main")).select("bucket", "main.*")

    # A bucket's main circle has parts of its own, which only meet those of the other members.
    plan = shared.join(inside.withColumnRenamed("circle", "main"), "bucket", "left").na.fill(0, ["in_docs", "in_bytes"])
    plan = plan.withColumn("docs", F.col("docs") - F.col("in_docs")).withColumn("bytes", F.col("bytes") - F.col("in_bytes")).where("docs > 0")
    plan = write_table(plan.select("bucket", "main", _parts("docs", "bytes").alias("parts"), _parts("in_docs", "in_bytes").alias("main_parts")), f"{folder}/parts")
    placed = members.join(plan, "bucket").join(circles.select("doc_id", "circle"), "doc_id", "left")
    in_main, spread = F.coalesce(F.col("circle") == F.col("main"), F.lit(False)), F.xxhash64("doc_id")
    part = F.when(in_main, F.col("parts") + F.pmod(spread, F.greatest("main_parts", F.lit(1)))).otherwise(F.pmod(spread, "parts"))
    others = F.col("parts") + F.when(in_main, 0).otherwise(F.col("main_parts"))
    work = placed.select("doc_id", F.coalesce("circle", "doc_id").alias("circle"), "bucket", part.alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), others - 1)).alias("other"))
    return circles, write_table(work.groupBy("doc_id", "circle").agg(F.collect_list(F.struct("bucket", "part", "other")).alias("work")), f"{folder}/work")


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id, n_links`` of every document.

    ``class_id`` is the smallest document id of its connected group, its own if
    it stands alone; ``n_links`` counts the documents that are similar to it,
    copies included.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "similar-documents")
    signed = write_table(_sign(docs), f"{folder}/signed")
    sets = signed.where("doc_id is not null").groupBy("content")
    first = F.min_by(F.struct("n_bytes", "buckets"), "doc_id")
    sets = sets.agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"), first.alias("own"))
    sets = write_table(sets.select("content", F.col("first").alias("doc_id"), "copies", "own.*"), f"{folder}/sets")

    # Buckets with at least two members; of those with the same members, the earliest band's.
    members = sets.select("doc_id", "n_bytes", "copies", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(
        F.count("*").alias("docs"), F.sum("n_bytes").alias("bytes"), F.bit_xor(F.xxhash64("doc_id")).alias("one"), F.bit_xor(F.hash("doc_id")).alias("two")
    )
    shared = shared.where("docs > 1").groupBy("docs", "bytes", "one", "two").agg(F.min_by("bucket", F.pmod("bucket", F.lit(BANDS))).alias("bucket"))
    shared = write_table(shared.select("bucket", "docs", "bytes"), f"{folder}/buckets")

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    circles, work = deal_work(texts, members, shared, folder)
    work = work.join(sets.select("doc_id", "copies", "buckets"), "doc_id")
    rows = texts.join(work.hint("merge"), "doc_id")  # texts are joined by shuffle at every size
    rows = rows.select("doc_id", "text", "copies", "buckets", "circle", F.explode("work").alias("w")).select("*", "w.*").drop("w")
    tasks = rows.groupBy("bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    found = write_table(tasks.applyInPandas(_link, "doc_id bigint, links bigint, group bigint"), f"{folder}/links")
    totals = circles.groupBy("circle").agg(F.sum("copies").alias("all"), F.min("doc_id").alias("group"))
    found = found.unionAll(circles.join(totals, "circle").select("doc_id", F.col("all") - F.col("copies"), "group"))

    groups = connected(found.select("doc_id", "group"), folder)
    links = found.groupBy("doc_id").agg(F.sum("links").alias("links")).join(groups, "doc_id", "left")
    classes = sets.join(links, "doc_id", "left").select(
        "content", F.coalesce("group", "doc_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    known = F.col("doc_id").isNotNull()
    return signed.join(classes, "content", "left").select(
        "doc_id", F.when(known, F.col("class_id")).alias("class_id"), F.when(known, F.col("n_links")).otherwise(0).alias("n_links")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar documents: ``doc_id, class_id, n_links``."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
