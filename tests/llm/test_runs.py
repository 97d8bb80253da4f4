"""Periodic runs against trying every start and period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from crecer.llm import runs


def expected(words, least=runs.LEAST, times=runs.TIMES):
    found = set()
    for period in range(1, len(words) // times + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(least, times * period) and not any((s, n) == (start, end - start) for s, n, _ in found):
                    found.add((start, end - start, period))
                start = end - period + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts():
    draw = random.Random(2)
    for letters in (1, 2, 3, 6):
        for size in (0, 1, 5, 6, 7, 20, 80):
            yield [str(draw.randrange(letters)) for _ in range(size)]
    for _ in range(150):
        words = []
        while len(words) < 60:
            words += [draw.choice("abc") for _ in range(draw.randrange(1, 7))] * draw.randrange(1, 7)
        yield words


def test_same_as_trying_all():
    for words in made_up_texts():
        assert list(map(tuple, runs.find_runs([w.encode() for w in words]).tolist())) == expected(words), words


def test_common_prefixes():
    draw = random.Random(1)
    words = [draw.randrange(2) for _ in range(200)]
    shared = runs.CommonPrefixes(words)
    for i, j in [(draw.randrange(201), draw.randrange(201)) for _ in range(500)]:
        want = next((k for k in range(200) if max(i, j) + k >= 200 or words[i + k] != words[j + k]), 200)
        assert i == j or shared(np.array([i]), np.array([j]))[0] == want


def test_rows(spark):
    rows = [(1, "x " + "la  di\tda\n" * 5 + "y", 7), (2, None, 7), (2, "", 7), (None, "é é " * 6, 7), (3, "one two", 7), (3, "one two", 7)]
    found = runs.with_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    got = [(r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in found]
    assert got == [
        (1, 17, [(1, 15, 3)], "x la di da y"),
        (2, 0, [], ""),
        (2, 0, [], ""),
        (None, 6, [(0, 6, 1)], "é é"),
        (3, 2, [], "one two"),
        (3, 2, [], "one two"),
    ]
    assert runs.with_runs(spark.createDataFrame([], "text string")).columns == ["text", "n_words", "runs", "collapsed"]


@pytest.mark.parametrize("period", [1, 7, 5000])
def test_long_text(period):
    words = [b"%d" % (i % period) for i in range(40_000)]
    assert runs.find_runs(words).tolist() == [[0, 40_000, period]]
