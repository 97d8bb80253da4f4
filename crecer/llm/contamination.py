"""Benchmark passages inside documents, found by one Aho-Corasick automaton.

Test questions and answers are normalised to words (see :mod:`crecer.llm.words`)
and cut into windows of ``WINDOW`` consecutive words; an item of fewer words is
one window.  The automaton holds every window as a sequence of word numbers, so
a document is scanned once, word by word, whatever the number of windows.  Hits
are mapped back to byte offsets of the original text.

The automaton is sent to every executor, so a benchmark is taken in blocks of
about ``BLOCK_BYTES`` of item text, each with an automaton of its own; hits of
several blocks are joined per row.

Null or wordless texts have no words and no hits; a null item id counts as an
empty one.  Repeated items hit alike.  Every row is judged by its own text,
also where a document id is null or repeated.
"""

from __future__ import annotations

from functools import lru_cache, reduce

import ahocorasick
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crecer.llm.columns import ROW_KEY, add_column, with_row_keys
from crecer.llm.words import WORD, words
from crecer.session import new_run_dir

WINDOW = 13
BLOCK_BYTES = 2_000_000
SHARE = 20  # a document is contaminated if at least one word in this many is hit

SPANS = "array<struct<first: bigint, last: bigint, start: bigint, end: bigint>>"
FOUND = f"struct<n_words: bigint, spans: {SPANS}, items: array<string>>"


class Windows:
    """The automaton over all windows of some items."""

    def __init__(self, items: list[tuple[str, bytes]]):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            own = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words(text))
            for i in range(max(1, len(own) - WINDOW + 1) if own else 0):
                owners.setdefault(own[i : i + WINDOW], set()).add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, names in owners.items():
            self.automaton.add_word(window, (len(window), names))
        self.automaton.make_automaton()
        self.empty = not owners

    def scan(self, text: bytes) -> dict[str, object]:
        """The text's number of words, its hit spans and the items they come from.

        Spans don't overlap; ``first`` and ``last`` count words, ``start`` and
        ``end`` bytes, both ends exclusive.
        """
        found = words(text)
        if self.empty or not found:
            return {"n_words": len(found), "spans": [], "items": []}
        get, runs, items = self.numbers.get, [], set()
        for last, (size, names) in self.automaton.iter(tuple([get(w, 0) for w in found])):
            items |= names
            first = last - size + 1
            while runs and runs[-1][1] >= first:
                first = min(first, runs.pop()[0])
            runs.append((first, last + 1))
        if not runs:
            return {"n_words": len(found), "spans": [], "items": []}
        places = [m.span() for m in WORD.finditer(text.lower())]
        spans = [{"first": a, "last": b, "start": places[a][0], "end": places[b - 1][1]} for a, b in runs]
        return {"n_words": len(found), "spans": spans, "items": sorted(items)}


@lru_cache(1)
def _windows(items: Broadcast) -> Windows:
    return Windows(items.value)


def _scan(docs: DataFrame, items: Broadcast, keep: list[str] | None) -> DataFrame:
    return add_column(docs, "text", "passages", FOUND, lambda texts: [_windows(items).scan((t or "").encode()) for t in texts], keep)


def _merge(spans: Column) -> Column:
    """Join overlapping spans of a sorted array."""

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["first"].alias("first"), F.greatest(last["last"], span["last"]).alias("last"), last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        apart = (F.size(done) == 0) | (F.try_element_at(done, F.lit(-1))["last"] < span["first"])
        return F.when(apart, F.concat(done, F.array(span))).otherwise(F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer)))

    return F.aggregate(spans, F.array().cast(SPANS), add)


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs``, or its columns in ``keep``, with ``passages``: the number of words,
    the spans that each whole text shares with the benchmark, and the items."""
    spark = docs.sparkSession
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // block_bytes + 1
    tables = []
    for i in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == i)
        tables.append(spark.sparkContext.broadcast([(r["item"], bytes(r["text"])) for r in own.collect()]))
    if blocks == 1:
        return _scan(docs, tables[0], keep)
    kept = [c for c in (docs.columns if keep is None else keep) if c != "passages"]
    rows = with_row_keys(docs.select(*dict.fromkeys([*kept, "text"])), f"{new_run_dir(spark, 'passages')}/documents")
    parts = [_scan(rows, t, [ROW_KEY]) for t in tables]
    found = reduce(DataFrame.unionAll, parts).groupBy(ROW_KEY).agg(
        F.struct(
            F.max("passages.n_words").alias("n_words"),
            _merge(F.array_sort(F.flatten(F.collect_list("passages.spans")))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("passages.items")))).alias("items"),
        ).alias("passages")
    )
    return rows.select(ROW_KEY, *kept).join(found, ROW_KEY).drop(ROW_KEY)


def hit_words() -> Column:
    return F.aggregate("passages.spans", F.lit(0).cast("long"), lambda total, s: total + s["last"] - s["first"])


def contaminated() -> Column:
    """Whether a twentieth of the words, and at least one, is hit."""
    return (hit_words() > 0) & (SHARE * hit_words() >= F.col("passages.n_words"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of every document:
    ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), keep=["doc_id"]).select(
        "doc_id",
        "passages.n_words",
        hit_words().alias("n_hit"),
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )
