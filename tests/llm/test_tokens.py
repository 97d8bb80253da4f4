"""Encoding, decoding and counting against the public tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from crecer.llm import bpe, token_counts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOCS = "doc_id long, text string, ids string"  # one column clashes with what encoding adds


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(3)
    signs = "''''strevdlmx  \n\t a1é中٣!? ὠ😀"
    made = ["".join(draw.choice(signs) for _ in range(draw.randrange(60))) for _ in range(300)]
    long = ["a" * 5000, " " * 3000, "ab'll " * 9000, "x<|endoftext|> y<|endoftext|>"]
    return [None, "", *long, *made, *made[:3]]


def test_encode_and_decode(spark, texts, table_folder, tokenizers_dir):
    folder = table_folder(documents=([(i, t, "") for i, t in enumerate(texts)], DOCS))
    with open(os.path.join(tokenizers_dir, bpe.RANK_FILE), "rb") as file:
        ranks = bpe.read_ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.token_ids(spark, folder, tokenizers_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        ids = np.array(library.encode_ordinary(text), "<u4")
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(ids.tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_token_counts(spark, texts, table_folder, tokenizers_dir):
    folder = table_folder(documents=([(i, t, "") for i, t in enumerate(texts)], DOCS))
    library = Tokenizer.from_file(os.path.join(tokenizers_dir, token_counts.TOKENIZER_FILE))
    rows = token_counts.token_counts(spark, folder, tokenizers_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(text.encode()), n, n > 512)


def test_no_documents(spark, table_folder, tokenizers_dir):
    folder = table_folder(documents=([], DOCS))
    assert bpe.token_ids(spark, folder, tokenizers_dir).collect() == []
    assert token_counts.token_counts(spark, folder, tokenizers_dir).collect() == []
