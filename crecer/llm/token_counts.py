"""Token counts from a tokenizer compiled to finite-state transducers.

Two transducers do the work.  The first (:mod:`crecer.llm.pieces`) cuts texts
into pieces; its chunk maps are composed by a parallel prefix scan.  The second
reads the bytes of a piece, and each of its transitions carries the change in
the number of tokens that the bytes read so far encode to, so a piece's count
is the sum along its path.

Why finitely many states are enough: the encoding of a prefix ends in one last
token, and before it stands the encoding of the shorter prefix.  Which token is
last after the next byte depends only on the trailing bytes that can still
begin a longer token, and on the last token at each position among them.
States and transitions are added when a text first needs them.

Null texts count as empty.  Added special tokens written out in a text count as
one token each, as the tokenizer library has it by default.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crecer.llm.columns import add_column
from crecer.llm.pieces import split

TOKENIZER_FILE = "byte_bpe_50k.json"
KEPT_STATES, KEPT_PIECES = 200_000, 400_000  # a task starts anew beyond these
TOKEN_LIMIT = 512


def byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: printable bytes
    stand for themselves, the others follow from code point 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Counter:
    """Counts the tokens of pieces by a transducer that grows with use."""

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self.ranks = {pair: rank for rank, pair in reversed([*enumerate(merges)])}
        self.tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in merges}
        self.openings = {t[:i] for t in self.tokens for i in range(1, len(t))}
        self.joins: dict[tuple[bytes, bytes], bool] = {}
        self.clear()

    @classmethod
    def load(cls, model: dict) -> Counter:
        letters = byte_letters()
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        return cls([tuple(bytes(letters[c] for c in part) for part in pair) for pair in pairs])

    def clear(self) -> None:
        # A state: the trailing bytes that may begin a token, and for each position
        # from before them to their end the last token there (empty at the piece's
        # start) and its count, relative to the count at the end.
        start = (b"", (b"",), (0,))
        self.states, self.numbers = [start], {start: 0}
        self.moves: list[dict[int, tuple[int, int]]] = [{}]
        self.known: dict[bytes, int] = {}

    def merged(self, parts: list[bytes]) -> list[bytes]:
        """Tokens of a short run of bytes, merged pair by pair."""
        while len(parts) > 1:
            rank, i = min((self.ranks.get(pair, 1 << 60), i) for i, pair in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == 1 << 60:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def joined(self, before: bytes, token: bytes) -> bool:
        """Whether the two tokens stay as they are side by side (``before`` may be empty)."""
        found = self.joins.get((before, token))
        if found is None:
            parts = self.merged([bytes([b]) for b in before + token])
            found = self.joins[before, token] = parts == [t for t in (before, token) if t]
        return found

    def extend(self, state: int, byte: int) -> tuple[int, int]:
        """Add the transition for one byte: the next state and the tokens gained."""
        tail, last, counts = self.states[state]
        tail += bytes([byte])
        at = next(i for i in range(len(tail)) if tail[i:] in self.tokens and self.joined(last[i], tail[i:]))
        gained = counts[at] + 1
        last, counts = (*last, tail[at:]), (*(c - gained for c in counts), 0)
        cut = next((i for i in range(len(tail)) if tail[i:] in self.openings), len(tail))
        following = (tail[cut:], last[cut:], counts[cut:])
        number = self.numbers.setdefault(following, len(self.states))
        if number == len(self.states):
            self.states.append(following)
            self.moves.append({})
        self.moves[state][byte] = number, gained
        return number, gained

    def count(self, piece: bytes) -> int:
        """Tokens of one piece: the sum of what its transitions carry."""
        state = total = 0
        for byte in piece:
            state, gained = self.moves[state].get(byte) or self.extend(state, byte)
            total += gained
        return total

    def counts(self, texts: list[str]) -> list[int]:
        known, out = self.known, []
        for pieces in split(texts):
            for piece in set(pieces).difference(known):
                known[piece] = self.count(piece)
            out.append(sum(map(known.__getitem__, pieces)))
            if len(known) > KEPT_PIECES or len(self.states) > KEPT_STATES:
                self.clear()
                self.joins.clear()
                known = self.known
        return out


class Tokenizer:
    """A byte-level BPE tokenizer file, compiled for counting."""

    def __init__(self, data: bytes):
        spec = json.loads(data)
        step = spec["pre_tokenizer"] or {}
        added = spec["added_tokens"]
        if spec["normalizer"] or step.get("type") != "ByteLevel" or step.get("add_prefix_space") or not step.get("use_regex", True):
            raise ValueError("only plain byte-level BPE tokenizers can be compiled")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("added tokens that take in their surroundings can't be compiled")
        self.counter = Counter.load(spec["model"])
        longest_first = sorted((re.escape(t["content"]) for t in added), key=len, reverse=True)
        self.added = re.compile("|".join(longest_first) or r"(?!)")

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        parts = [self.added.split(t) for t in texts]
        found = iter(self.counter.counts([p for own in parts for p in own]))
        return [sum(next(found) for _ in own) + len(own) - 1 for own in parts]


@lru_cache(1)
def _tokenizer(file: Broadcast) -> Tokenizer:
    return Tokenizer(file.value)


def count_tokens(docs: DataFrame, path: str, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_tokens`` of every whole text, by the tokenizer file at ``path``."""
    with open(path, "rb") as source:
        file = docs.sparkSession.sparkContext.broadcast(source.read())
    return add_column(docs, "text", "n_tokens", "bigint", lambda texts: _tokenizer(file).counts([t or "" for t in texts]), keep)


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``tokenizers`` is the folder of the tokenizer file, by default the one
    TOKENIZER_DIR names; ``over_limit`` marks texts of more than 512 tokens.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("n_bytes", n_bytes)
    counted = count_tokens(docs, path, keep=["doc_id", "n_bytes"])
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
