"""Quality and toxicity: held-out accuracy on generated texts, and odd rows."""

from __future__ import annotations

import random
import zlib

import pytest

from crecer.llm import quality, toxicity

DOCS, LABELS = "doc_id long, text string, score string", "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def folder(table_folder):
    """Invented sentences; poor ones shout, toxic ones hold made-up insults."""
    draw, docs, labels = random.Random(5), [], []
    for i in range(900):
        poor, toxic = draw.random() < 0.3, draw.random() < 0.3
        own = [draw.choice(["tana", "rilo", "semu", "vado", "kepi", "the", "of"]) for _ in range(draw.randrange(20, 200))]
        for _ in range(draw.randrange(1, 9) if toxic else 0):
            own.insert(draw.randrange(len(own)), draw.choice(["grobnik", "grobnast", "zlurp"]))
        docs.append((i, " ".join(w.upper() + "!!" if poor else w for w in own), ""))
        labels.append((i, int(not poor), int(toxic)))
    docs += [(1000, None, ""), (1001, "", ""), (1002, "tana rilo of " * 20_000, "")]
    labels += [(1000, None, None), (5000, 1, 0)]
    return table_folder(documents=(docs, DOCS), labels=(labels, LABELS))


def labels_of(spark, folder, name):
    return {r["doc_id"]: r[name] for r in spark.read.parquet(f"{folder}/labels.parquet").collect() if r[name] is not None}


def test_quality(spark, folder):
    rows, known = quality.document_quality(spark, folder).collect(), labels_of(spark, folder, "quality")
    assert len(rows) == 903 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    tested = [r["predicted"] == known[r["doc_id"]] for r in rows if r["held_out"] and r["doc_id"] in known]
    assert sum(tested) >= 0.97 * len(tested)


def test_toxicity(spark, folder):
    rows, known = toxicity.document_toxicity(spark, folder).collect(), labels_of(spark, folder, "toxic")
    assert len(rows) == 903 and all(0 <= r["severity"] <= 3 for r in rows)
    tested = [r["toxic"] == bool(known[r["doc_id"]]) for r in rows if r["held_out"] and r["doc_id"] in known]
    assert sum(tested) >= 0.97 * len(tested)


def test_without_labels(spark, table_folder):
    folder = table_folder(documents=([(1, "a", ""), (2, None, "")], DOCS), labels=([], LABELS))
    assert {r["score"] for r in quality.document_quality(spark, folder).collect()} == {0.5}
    assert not any(r["toxic"] for r in toxicity.document_toxicity(spark, folder).collect())


def test_chunks_cover_the_text():
    for size in (0, 1, 255, 256, 257, 480, 481, 5000):
        text = bytes(i % 251 + 1 for i in range(size))
        chunks = quality.chunks_of(text)
        again = b"".join(bytes(c[: quality.STEP]) for c in chunks[:-1]) + bytes(chunks[-1])
        assert again.rstrip(b"\0") == text
