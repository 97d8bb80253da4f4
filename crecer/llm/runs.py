"""Periodic runs of words: stretches of a text that repeat themselves over and over.

A run is a stretch with a smallest period q (words q apart are equal) of at least
``TIMES`` periods and ``LEAST`` words that no neighbouring word extends.  They are found
as the repetitions of a string are, in time in proportion to its length:

- Ukkonen's algorithm builds the suffix trees of the text and of its reversal.
- A tour around a tree meets its leaves in order; the shallowest node between two leaves
  is their lowest common ancestor, whose depth is the length that the two suffixes
  have in common.  A table of minima answers this in constant time.
- Every run holds a Lyndon root: a word sequence that ends where the next smaller
  suffix starts, by the order of words or by its reverse.  Each such root is a
  candidate, extended in both directions by what its two ends have in common.

Trees are built only where runs can be.  In a run, every three words in a row occur at
least three times; stretches of such triples are cut out, and cut again by their own counts.

Words are divided by ASCII white space.  Null texts have none.  Every row is looked at by itself,
whole; memory grows with its longest repetitive stretch, by about 500 bytes a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from crecer.session import ship_package

LEAST, TIMES = 6, 4
FOUND = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def suffix_order(words: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Start of every suffix in ascending order, and what each has in common with the one before.

    Ukkonen's algorithm: one pass adds a word to all suffixes at once.  Nodes are
    numbers; ``edges`` leads from a node by an edge's first word to the next node.
    """
    n = len(words)
    text = [*words, -1]  # ends every suffix in a leaf of its own, and sorts first
    radix = max(words) + 2
    start, end, link = [0], [0], [0]
    edges: dict[int, int] = {}  # node * radix + word + 1
    node = length = at = pending = 0  # the active point: edge text[at] of a node, and the place on it
    for i, word in enumerate(text):
        pending += 1
        last = 0
        while pending:
            if not length:
                at = i
            key = node * radix + text[at] + 1
            child = edges.get(key)
            if child is None:
                edges[key] = len(start)
                start.append(i)
                end.append(n + 1)
                link.append(0)
                if last:
                    link[last] = node
                last = 0
            else:
                size = min(end[child], i + 1) - start[child]
                if length >= size:
                    at, length, node = at + size, length - size, child
                    continue
                begin = start[child]
                if text[begin + length] == word:
                    length += 1
                    if last:
                        link[last] = node
                    break
                split = len(start)
                start += [begin, i]
                end += [begin + length, n + 1]
                link += [0, 0]
                edges[key] = split
                edges[split * radix + word + 1] = split + 1
                start[child] = begin + length
                edges[split * radix + text[begin + length] + 1] = child
                if last:
                    link[last] = split
                last = split
            pending -= 1
            if not node and length:
                length, at = length - 1, i - pending + 1
            elif node:
                node = link[node]
    return _tour(edges, radix, start, end, n)


def _tour(edges: dict[int, int], radix: int, start: list[int], end: list[int], n: int) -> tuple[np.ndarray, np.ndarray]:
    """The leaves of a suffix tree in order, with the depth of the shallowest node between neighbours."""
    keys = np.fromiter(edges, np.int64, len(edges))
    children = np.fromiter(edges.values(), np.int64, len(edges))
    order = np.argsort(keys)
    first = np.searchsorted(keys[order], np.arange(len(start) + 1) * radix).tolist()
    children = children[order].tolist()
    suffixes, shared = [], []
    stack, lowest = [(0, 0)], 0  # nodes to visit with the depth of their parents
    while stack:
        node, above = stack.pop()
        lowest = min(lowest, above)
        depth = above + end[node] - start[node]
        if first[node] == first[node + 1]:
            suffixes.append(n + 1 - depth)
            shared.append(lowest)
            lowest = depth
        else:
            stack += [(child, depth) for child in reversed(children[first[node] : first[node + 1]])]
    return np.array(suffixes[1:]), np.array(shared[1:])  # without the suffix that is only the end


class CommonPrefixes:
    """How many words two suffixes of a text have in common, from a table of minima."""

    def __init__(self, words: list[int]):
        suffixes, shared = suffix_order(words)
        self.n = len(words)
        self.rank = np.empty(self.n + 1, np.int64)
        self.rank[suffixes] = np.arange(self.n)
        self.rank[self.n] = -1
        self.table = [shared.astype(np.int32)]
        while 2 << (len(self.table) - 1) <= self.n:
            half, row = 1 << (len(self.table) - 1), self.table[-1]
            self.table.append(np.minimum(row[:-half], row[half:]))

    def __call__(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """For pairs of different starts; what starts at the end has nothing in common."""
        a, b = self.rank[one], self.rank[other]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        found = np.zeros(len(low), np.int64)
        inside = np.flatnonzero(low > 0)
        level = np.frexp((high - low)[inside].astype(float))[1] - 1
        for k in np.unique(level):
            at = inside[level == k]
            found[at] = np.minimum(self.table[k][low[at]], self.table[k][high[at] - (1 << int(k))])
        return found


def _next_smaller(rank: list[int]) -> list[int]:
    """For each place the next one with a smaller rank, or the end."""
    after, stack = [len(rank)] * len(rank), []
    for i, r in enumerate(rank):
        while stack and rank[stack[-1]] > r:
            after[stack.pop()] = i
        stack.append(i)
    return after


def runs_of_stretch(words: list[int]) -> np.ndarray:
    """``start, length, period`` of each run, a row each, in this order."""
    n = len(words)
    ahead, behind = CommonPrefixes(words), CommonPrefixes(words[::-1])
    rank = ahead.rank[:n]
    begin = np.tile(np.arange(n), 2)
    stop = np.array(_next_smaller(rank.tolist()) + _next_smaller((-rank).tolist()))
    ends = (np.arange(2 * n) < n) | (stop < n)  # in the reverse order, the end of the text comes last, not first
    begin, stop = begin[ends], stop[ends]
    period = stop - begin
    right = ahead(begin, stop)
    left = behind(n - begin, n - stop)  # from the words before both ends, backwards
    found = np.stack([begin - left, left + period + right, period], axis=1)
    return np.unique(found[found[:, 1] >= np.maximum(LEAST, TIMES * period)], axis=0)


def _stretches(words: np.ndarray, offset: int = 0) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of a text, with their starts, whose triples of words all occur three times in them."""
    if len(words) < LEAST:
        return
    _, ids = np.unique(words, return_inverse=True)
    _, pairs = np.unique(ids[:-1] * len(ids) + ids[1:], return_inverse=True)
    _, triples, counts = np.unique(pairs[:-1] * len(ids) + ids[2:], return_inverse=True, return_counts=True)
    often = counts[triples] >= 3
    if often.all():
        yield offset, ids
        return
    edges = np.flatnonzero(np.diff(often, prepend=False, append=False))
    for a, b in zip(edges[::2], edges[1::2]):
        yield from _stretches(words[a : b + 2], offset + int(a))


def find_runs(words: list[bytes]) -> np.ndarray:
    """``start, length, period`` of each run of a text, by start, then period."""
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    found = [runs_of_stretch(part.tolist()) + [offset, 0, 0] for offset, part in _stretches(ids)]
    found = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that a run repeats: each run leaves its first period, unless another drops it."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def with_runs(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed``, the text without its repetitions.

    All columns and rows stay, or only the columns in ``keep``; columns already named like the new ones are replaced.
    """
    ship_package(docs.sparkSession)
    made = docs.sparkSession.createDataFrame([], FOUND).schema
    keep = [c for c in (docs.columns if keep is None else keep) if c not in made.names]
    kept = docs.select(*keep).schema
    for field in made:
        kept = kept.add(field)
    types = to_arrow_schema(made)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 64):
                part = batch.slice(i, 64)
                rows = []
                for value in part.column(text):
                    words = (value.as_py() or "").encode().split()
                    runs = find_runs(words)
                    listed = [dict(zip(("start", "length", "period"), r, strict=True)) for r in runs.tolist()]
                    rows.append((len(words), listed, b" ".join(collapse(words, runs)).decode()))
                columns = [pa.array([r[k] for r in rows], types.field(k).type) for k in range(3)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), *columns], kept.names)

    return docs.select(*dict.fromkeys([*keep, text])).mapInArrow(run, kept)
