"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pieces (see :mod:`crecer.llm.pieces`); inside a piece the
adjacent pair of lowest rank is merged, the leftmost first, until no pair has a
rank.  A segment tree over the piece's byte positions keeps the leftmost
minimum at its root, so each merge costs three logarithmic point updates on the
live neighbours and a piece of any length stays cheap.

Token ids travel as binary columns of little-endian unsigned 32-bit integers.
Null texts encode as empty ones.  Repeated rows give repeated results.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crecer.llm.columns import add_column
from crecer.llm.pieces import split

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
KEPT_PIECES = 500_000  # encoded pieces a task remembers before it starts anew
NONE = 1 << 62


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Ranks by token, from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in data.splitlines() if line)}


class Encoder:
    """Encodes pieces by a rank table, remembering those seen before."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.known: dict[bytes, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        ranks, n = self.ranks, len(piece)
        if piece in ranks:
            return [ranks[piece]]
        leaves = 1 << (n - 1).bit_length()
        tree = [NONE] * (2 * leaves)  # rank * leaves + position, so that ties go left
        for i in range(n - 1):
            rank = ranks.get(piece[i : i + 2])
            if rank is not None:
                tree[leaves + i] = rank * leaves + i
        for i in range(leaves - 1, 0, -1):
            one, two = tree[2 * i], tree[2 * i + 1]
            tree[i] = one if one < two else two
        end = list(range(1, n + 1))  # of the token that starts at a live position
        before = list(range(-1, n))  # the live position before it

        while tree[1] != NONE:
            left = tree[1] & (leaves - 1)
            right = end[left]
            end[left] = stop = end[right]
            before[stop] = left
            changed = [(right, NONE)]
            for at in (left, before[left]):  # the pairs that start here and just before
                if at >= 0:
                    after = end[at]
                    rank = ranks.get(piece[at : end[after]]) if after < n else None
                    changed.append((at, NONE if rank is None else rank * leaves + at))
            for at, key in changed:
                node = leaves + at
                tree[node] = key
                while node > 1:
                    node >>= 1
                    one, two = tree[2 * node], tree[2 * node + 1]
                    if two < one:
                        one = two
                    if tree[node] == one:
                        break
                    tree[node] = one
        ids, at = [], 0
        while at < n:
            ids.append(ranks[piece[at : end[at]]])
            at = end[at]
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of each text."""
        known, out = self.known, []
        for pieces in split(texts):
            for piece in set(pieces).difference(known):
                known[piece] = b"".join(i.to_bytes(4, "little") for i in self.merge(piece))
            out.append(b"".join(map(known.__getitem__, pieces)))
            if len(known) > KEPT_PIECES:
                known.clear()
        return out


@lru_cache(1)
def _encoder(table: Broadcast) -> Encoder:
    return Encoder(read_ranks(table.value))


@lru_cache(1)
def _tokens(table: Broadcast) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(table.value).items()}


def rank_table(spark: SparkSession, path: str) -> Broadcast:
    """The rank file, sent once to every executor; it holds one short line per token."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(df: DataFrame, table: Broadcast, text: str = "text", ids: str = "ids", keep: list[str] | None = None) -> DataFrame:
    """``df``, or its columns in ``keep``, with the packed token ids of ``text``."""
    return add_column(df, text, ids, "binary", lambda texts: _encoder(table).encode([t or "" for t in texts]), keep)


def decode(df: DataFrame, table: Broadcast, ids: str = "ids", data: str = "decoded") -> DataFrame:
    """``df`` with the bytes that the packed ids stand for; null ids give no bytes."""

    def join(rows: list[bytes | None]) -> list[bytes]:
        tokens = _tokens(table)
        return [b"".join(map(tokens.__getitem__, memoryview(r or b"").cast("I"))) for r in rows]

    return add_column(df, ids, data, "binary", join)


def token_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of every document and what they decode to, as digests.

    Columns: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.  ``tokenizers`` is
    the folder of the rank file, by default the one TOKENIZER_DIR names.
    """
    table = rank_table(spark, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return decode(encode(docs, table, keep=["doc_id"]), table).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
