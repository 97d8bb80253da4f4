"""The similarity join against comparing all pairs of shingle sets."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from crecer.llm import jaccard


def sets_of(docs):
    for i, text in docs:
        own = re.findall(r"[0-9a-z\x80-\U0010ffff]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        yield i, {tuple(own[j : j + 5]) for j in range(max(1, len(own) - 4))} if own else {("", text or "")}


def expected(docs):
    sets = dict(sets_of(docs))
    links = {i: {j for j in sets if j != i and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])} for i in sets}
    for i in sets:
        group, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - group
            group |= new
            todo += new
        yield i, min(group), len(links[i])


def test_same_as_all_pairs(spark, table_folder):
    draw = random.Random(6)
    word = lambda: f"w{draw.randrange(4000)}"
    base = [[word() for _ in range(draw.choice([3, 8, 60, 300]))] for _ in range(40)]
    texts = [None, "", "", "!", "!", "?", "one", "ONE."]
    for own in base:
        texts.append(" ".join(own))
        for _ in range(draw.randrange(4)):
            near = list(own)
            for _ in range(draw.randrange(1 + len(own) // 40)):
                near[draw.randrange(len(near))] = word()
            texts.append(" ".join(near))
    crowd = [word() for _ in range(200)]  # a large group of near copies, joined in parts
    for _ in range(400):
        near = list(crowd)
        near[draw.randrange(200)] = word()
        texts.append(" ".join(near))
    crowd = [word() for _ in range(200)]  # another one, in which not all documents are linked
    for _ in range(300):
        near = list(crowd)
        for _ in range(draw.randrange(9)):
            near[draw.randrange(200)] = word()
        texts.append(" ".join(near))
    texts += [texts[20].upper()] * 5 + ["long " * 30_000 + word()]
    docs = list(enumerate(texts))
    draw.shuffle(docs)
    folder = table_folder(documents=([(i, t, 7) for i, t in docs], "doc_id long, text string, class_id int"))
    assert sorted(map(tuple, jaccard.near_duplicates(spark, folder).collect())) == sorted(expected(docs))


def test_rows_without_id_and_repeated_rows(spark):
    text = "a b c d e f g"
    rows = [(None, text), (4, text), (4, text), (None, None), (9, "x")]
    found = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r["doc_id"] or 0, r["class_id"] or 0) for r in found)) == [(0, 0), (0, 0), (4, 4), (4, 4), (9, 9)]
    assert jaccard.similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_chains_form_one_group(spark, tmp_path):
    edges = [(i + 1, i) for i in range(40)] + [(100, 99), (101, 99), (99, 98)]
    found = jaccard.connected(spark.createDataFrame(edges, "doc_id long, group long"), str(tmp_path))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(1, 41)} | {(99, 98), (100, 98), (101, 98)}


def test_work_grows_with_the_group(spark, tmp_path):
    """Close copies are sent to tasks a bounded number of times, however many there are."""
    kind = "doc_id long, bucket long, n_bytes long, copies long"
    for size in (600, 6000):
        words = [f"w{i}" for i in range(200)]
        docs = [(i, " ".join([*words[: i % 200], f"x{i}", *words[i % 200 + 1 :]]).encode()) for i in range(size)]
        docs += [(size + i, f"other {i}".encode()) for i in range(3)]
        texts = spark.createDataFrame(docs, "doc_id long, text binary")
        members = spark.createDataFrame([(i, 16, len(t), 1) for i, t in docs], kind)
        shared = members.groupBy("bucket").agg(F.count("*").alias("docs"), F.sum("n_bytes").alias("bytes"))
        circles, work = jaccard.deal_work(texts, members, shared, str(tmp_path / str(size)))
        assert circles.count() > 0.9 * size and circles.select("circle").distinct().count() == 1
        assert work.selectExpr("sum(size(work))").first()[0] < 1.5 * size
