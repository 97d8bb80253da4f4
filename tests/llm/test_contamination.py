"""Benchmark passages against a direct comparison of word windows."""

from __future__ import annotations

import hashlib
import random
import re

from crecer.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(docs, items):
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item, question in items:
            asked = words(question)
            size = min(13, len(asked))
            for window in {tuple(asked[i : i + size]) for i in range(len(asked) - size + 1)} if asked else ():
                for i in range(len(own) - size + 1):
                    if tuple(own[i : i + size]) == window:
                        hit.update(range(i, i + size))
                        found.add(str(item))
        names = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        yield doc_id, len(own), len(hit), len(found), names, bool(hit) and 20 * len(hit) >= len(own)


def test_same_as_comparing_windows(spark, table_folder):
    draw = random.Random(4)
    line = lambda n: " ".join(draw.choice(["Ab", "bc", "É", "c-d", "7", "ef."]) for _ in range(n))
    items = [(i, line(draw.choice([2, 5, 13, 20, 30]))) for i in range(12)] + [(12, None), (13, "--"), (3, "Ab bc")]
    docs = [(0, None), (1, ""), (2, "!?"), (3, line(20_000))]
    docs += [(i, f"{line(draw.randrange(40))}; {draw.choice(items)[1]}\n{line(draw.randrange(300))}") for i in range(4, 60)]
    folder = table_folder(
        documents=([(i, t, "x") for i, t in docs], "doc_id long, text string, passages string"), benchmark=(items, "item_id long, text string")
    )
    want = sorted(expected(docs, items))
    assert sorted(map(tuple, contamination.benchmark_passages(spark, folder).collect())) == want

    # The same in several blocks, each with its own automaton.
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    blocks = contamination.find_passages(read("documents"), read("benchmark"), ["doc_id"], block_bytes=150)
    found = blocks.select("doc_id", contamination.hit_words().alias("n"), "passages.items").collect()
    assert sorted((r["doc_id"], r["n"], len(r["items"])) for r in found) == [(w[0], w[2], w[3]) for w in want]


def test_rows_are_judged_alone_at_every_benchmark_size(spark):
    rows = [(None, "the answer is"), (None, "a b c d"), (1, "so the answer is"), (1, "e f"), (1, "e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(5, "the answer is"), (6, "x y"), (7, "z")], "item_id long, text string")
    for size in (1000, 8):
        found = contamination.find_passages(docs, items, block_bytes=size)
        found = found.select("doc_id", "text", "passages.n_words", contamination.hit_words().alias("n"))
        want = [(i, t, len(t.split()), 3 if "answer" in t else 0) for i, t in rows]
        assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


def test_spans_point_into_the_original_text(spark):
    text = 'Été: "The ANSWER, is" 42!'
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = contamination.find_passages(docs, spark.createDataFrame([(5, "the answer is")], "item_id long, text string")).first()
    (span,) = row["passages"]["spans"]
    assert text.encode()[span["start"] : span["end"]].decode() == "The ANSWER, is"


def test_empty_benchmark(spark, table_folder):
    folder = table_folder(documents=([(1, "a b")], "doc_id long, text string"), benchmark=([], "item_id long, text string"))
    (row,) = contamination.benchmark_passages(spark, folder).collect()
    assert (row["n_words"], row["n_hit"], row["contaminated"]) == (2, 0, False)
