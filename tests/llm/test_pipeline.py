"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    near, other, third = f"{text} end", "one two three four five six", "a b c d e f g h"
    rows = [(9, text), (2, near), (2, near), (2, other), (None, text), (None, third), (None, third), (5, "alone it stands here today")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(2, near), (2, other), (None, third), (5, rows[-1][1])], key=str)


CLASHING = "score double, _row_key string, passages int, secrets string, blob string, ids int, n_tokens int, Found string"


@pytest.fixture(scope="session")
def clashing(spark, table_folder):
    """Made-up documents, good and poor, with columns named as the stages' own; the credential is made up too."""
    draw = random.Random(6)
    words = "river stone light garden winter letter music bread window story".split()
    rows, labels = [], []
    for i in range(120):
        poor = i % 4 == 0
        text = "$$ click !!! win " * 12 if poor else " ".join(draw.choice(words) for _ in range(60)) + "."
        rows.append((i, f"{text} {i}" + " token=abcdefghijklmnop" * (i == 1), 0.5, f"k{i}", i, "s", "b", 7, 8, "F"))
        labels.append((i, int(not poor), 0))
    item = [("q1", " ".join(f"question{i}" for i in range(20)))]
    return table_folder(
        documents=(rows, f"doc_id long, text string, {CLASHING}"),
        labels=(labels, "doc_id long, quality int, toxic int"),
        benchmark=(item, "item_id string, text string"),
    )


def test_own_columns_come_out_unchanged(spark, clashing):
    before = {r["doc_id"]: r for r in spark.read.parquet(f"{clashing}/documents.parquet").collect()}
    result = corpus_pipeline.run(spark, clashing)
    after = result.collect()
    assert result.columns == ["doc_id", *(c.split()[0] for c in CLASHING.split(", ")), "ids_", "n_tokens_"]
    assert 60 <= len(after) <= 100
    for row in after:
        assert all(row[c] == before[row["doc_id"]][c] for c in before[1].asDict() if c != "text")
        assert row["n_tokens_"] == len(row["ids_"]) // 4 > 0


def test_masking_without_n_chars(spark, clashing):
    docs = spark.read.parquet(f"{clashing}/documents.parquet").where("doc_id < 3")
    masked = corpus_pipeline.mask_secrets(spark, docs, clashing)
    assert masked.columns == docs.columns
    assert [r["doc_id"] for r in masked.where("text like '%[SECRET]'").collect()] == [1]


def test_no_documents(spark, clashing):
    docs = spark.read.parquet(f"{clashing}/documents.parquet").where("doc_id < 0")
    for name, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs, clashing).count() == 0, name
