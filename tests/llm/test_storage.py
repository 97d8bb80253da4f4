"""Shards and archives."""

from __future__ import annotations

import hashlib
import random
import zlib
from itertools import combinations

import numpy as np

from crecer.llm import sharding, warc


def test_cuts_are_minimax():
    draw = random.Random(8)
    for _ in range(200):
        sizes, shards = [draw.randrange(1, 30) for _ in range(draw.randrange(1, 9))], draw.randrange(1, 6)
        bounds = sharding.cuts(np.array(sizes), shards)
        load = lambda at: max(sum(sizes[a:b]) for a, b in zip([0, *at], [*at, len(sizes)], strict=True))
        best = min(load(at) for at in combinations(range(1, len(sizes)), min(shards, len(sizes)) - 1))
        assert len(bounds) == shards and load(bounds[1:].tolist()) == best
        assert len(set(bounds.tolist())) >= min(shards, len(sizes))


def test_shards(spark, table_folder, monkeypatch):
    monkeypatch.setattr(sharding, "PART_ROWS", 50)
    draw = random.Random(9)
    texts = [None, "", "é" * 70_000, *("x" * draw.randrange(2000) + str(i) for i in range(3000)), *["same"] * 400]
    folder = table_folder(documents=([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, shard int"))
    rows = sharding.balanced_shards(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    assert all((r["size"], r["text_crc32"]) == (len(t) + 16, zlib.crc32(t)) for r in rows for t in [(texts[r["doc_id"]] or "").encode()])
    slots, load, owner = {}, {}, {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
        load[r["shard"]] = load.get(r["shard"], 0) + r["size"]
        owner.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
    assert sorted(slots) == list(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in owner.values())  # equal texts stay together
    assert max(load.values()) == 140_016 or max(load.values()) < 1.1 * sum(load.values()) / 40


def test_no_documents(spark, table_folder):
    folder = table_folder(documents=([], "doc_id long, text string"), pages=([], "page_id long, url string, html string"))
    assert sharding.balanced_shards(spark, folder).collect() == []
    assert warc.archived_pages(spark, folder).collect() == []


def pages():
    draw = random.Random(10)
    texts = [None, "", "short", "short", "a" * 99, "a" * 99, "é" * 50, "é" * 50, "\r\n\r\n" * 60, "big" * 200_000]
    texts += ["".join(draw.choice("ab\r\n ") for _ in range(150)) for _ in range(60)] * 3
    return [(i, draw.choice([None, f"http://host/ü {i}\r\nX: y"]), t) for i, t in enumerate(texts)]


def test_archives_round_trip(spark, table_folder):
    rows = pages()
    first = {}
    for i, _, html in rows:
        first.setdefault(html or "", i)
    folder = table_folder(pages=([(*r, "d") for r in rows], "page_id long, url string, html string, digest string"))
    found = {r["page_id"]: r for r in warc.archived_pages(spark, folder).collect()}
    assert len(found) == len(rows)
    for i, _, html in rows:
        data, r = (html or "").encode(), found[i]
        refers = first[html or ""] if len(data) >= 100 and first[html or ""] != i else None
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r["record_type"], r["refers_to"]) == ("response" if refers is None else "revisit", refers)


def test_common_page_stays_spread(spark, tmp_path):
    """Without broadcasts, the copies of one page still go to many archives."""
    rows = [(i, None, "common page " * 50 if i % 3 else f"page {i} " * 50) for i in range(3000)]
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "web"))
        common = hashlib.sha256(rows[1][2].encode()).hexdigest()
        copies = [r["count"] for r in index.where(index.digest == common).groupBy("file").count().collect()]
        assert sum(copies) == 2000 and max(copies) < 500
        kinds = {r["page_id"]: r["refers_to"] for r in warc.read_records(index).collect()}
        assert kinds == {i: 1 if i % 3 and i != 1 else None for i in range(3000)}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_selected_records_only(spark, tmp_path):
    rows = pages()
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "web"))
    assert {(r["page_id"], r["url"]) for r in index.collect()} == {(i, u) for i, u, _ in rows}
    found = warc.read_records(index.where("page_id in (2, 8, 20)")).collect()
    assert {(r["page_id"], bytes(r["payload"]).decode()) for r in found} == {(i, rows[i][2]) for i in (2, 8, 20)}


def test_neighbours_are_read_together():
    rows = [dict(file=f, offset=o, length=10) for f, o in [("a", 0), ("a", 10), ("a", 50_000), ("a", 900_000), ("b", 900_010)]]
    assert [len(run) for run in warc.ranges(iter(rows))] == [3, 1, 1]
