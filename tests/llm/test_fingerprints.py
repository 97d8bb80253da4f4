"""Fingerprints: equal samples occur as often as the generalised Jaccard similarity says."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from crecer.llm import fingerprints


def signatures(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r["doc_id"]: r["signature"] for r in fingerprints.signatures(docs, ["doc_id"]).collect()}


def test_weights(spark):
    rows = spark.createDataFrame([("The cat, the CAT; the end.",), ("  ",), (None,)], "text string")
    found = [r[0] for r in rows.select(fingerprints.word_weights(F.col("text"))).collect()]
    assert sorted(w["weight"] for w in found[0]) == [1, 2, 3] and abs(sum(w["share"] for w in found[0]) - 1) < 1e-12
    assert [len(w) for w in found] == [3, 1, 1]


def test_equal_samples_estimate_similarity(spark):
    # Made-up texts in pairs of known similarity, with different words in each pair and uneven weights.
    pairs = 150
    for shared, own, times in ((6, 2, 1), (3, 3, 2), (1, 4, 5)):
        texts = []
        for p in range(pairs):
            common = [f"c{p}x{i}" for i in range(shared)]
            for side in "ab":
                texts.append(" ".join(common * (times if side == "a" else 1) + [f"{side}{p}x{i}" for i in range(own)]))
        found = signatures(spark, texts)
        equal = sum(a == b for p in range(pairs) for a, b in zip(found[2 * p], found[2 * p + 1], strict=True))
        one, other = Counter(texts[0].split()), Counter(texts[1].split())
        want = (one & other).total() / (one | other).total()
        assert abs(equal / (pairs * fingerprints.SAMPLES) - want) < 0.02, want


def test_odd_rows(spark):
    found = signatures(spark, [None, "", "!", "?", "a", "A", "b " * 5000])
    assert all(len(s) == fingerprints.SAMPLES for s in found.values())
    assert found[0] == found[1] and found[4] == found[5]
    assert len({tuple(s) for s in found.values()}) == 5
    assert signatures(spark, ["x"])[0] == signatures(spark, ["y", "x"])[1]
    none = spark.createDataFrame([], "doc_id long, text string")
    assert fingerprints.signatures(none, ["doc_id"]).count() == 0


def test_text_and_likeness(spark):
    size = fingerprints.SAMPLES
    row = spark.createDataFrame([([-1] + [5] * (size - 1), [5] * size)], "a array<int>, b array<int>")
    text, near = row.select(fingerprints.as_text(F.col("a")), fingerprints.likeness(F.col("a"), F.col("b"))).first()
    assert text == "FFFFFFFF" + "00000005" * (size - 1) and near == (size - 1) / size
