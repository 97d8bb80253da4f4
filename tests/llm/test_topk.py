"""Top-k search against scoring and sorting everything."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from crecer.llm import topk

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, k=10):
    usable = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    for q in (i for i in usable if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v, strict=True)), i) for i, v in usable.items() if i != q)
        yield from ((q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1))


@pytest.mark.parametrize("count, largest", [(1200, 1.0), (7, 1.0), (300, 3000.0)])
def test_same_as_sorting(spark, table_folder, count, largest):
    draw = random.Random(count)
    number = lambda: spark_float(draw.uniform(-largest, largest))
    rows = [(i, [number() for _ in range(5)]) for i in range(count)]
    rows[3:6] = [(3, None), (4, [1.0, None, 0.0, 0.0, 0.0]), (5, [math.nan, 0.0, 0.0, 0.0, math.inf])]
    rows += [(i, rows[1][1]) for i in range(count, count + 200)]  # a large group of ties
    folder = table_folder(embeddings=([(i, v, 0) for i, v in rows], SCHEMA))
    assert sorted(map(tuple, topk.nearest_vectors(spark, folder).collect())) == sorted(expected(rows))


def spark_float(x: float) -> float:
    """The value a 32-bit column holds."""
    import struct

    return struct.unpack("f", struct.pack("f", x))[0]


def test_odd_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert topk.top_k(none, F.lit(True), 3).collect() == []
    huge = spark.createDataFrame([(0, [3e38, 1.0], 0), (1, [3e38, 1.0], 0), (1, [3e38, 1.0], 0), (None, [1.0, 1.0], 0), (2, [], 0), (3, [1.0], 0)], SCHEMA)
    found = topk.top_k(huge, F.col("vec_id") == 0, 3).collect()
    assert [(r["rank"], r["vec_id"]) for r in found] == [(1, 1), (2, 1)]


def test_large_components_are_not_cut(spark):
    draw = random.Random(8)
    sizes = [1.0] * 200 + [4e5, 6e5, 1e6, 1e12, 3e38] * 4
    draw.shuffle(sizes)
    rows = [(i, [spark_float(draw.uniform(-x, x)) for _ in range(5)]) for i, x in enumerate([1e6, *sizes])]
    found = topk.top_k(spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA), F.col("vec_id") % 100 == 0, 10)
    want = [(q, n, i, min(max(s, -(2**63)), 2**63 - 1)) for q, n, i, s in expected(rows)]
    assert sorted(map(tuple, found.collect())) == sorted(want)
