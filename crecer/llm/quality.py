"""Document quality from a byte-level convolutional network.

The network reads raw UTF-8 bytes, so it needs no words and no language.  A
text is cut into overlapping chunks that cover it to its last byte.  Learned
filters slide over each chunk, the strongest response of every filter is kept
per chunk, and the mean and the maximum of those responses over all chunks are
combined into one probability that the text is good.

The network is fitted on a bounded sample of labelled rows (``SAMPLE_ROWS`` per
label); every document is then scored whole, in Spark tasks.

Null texts score as empty ones; an empty text is one chunk of padding.  Rows
with a null label, or whose document is missing, are not learned from; if one
label has no rows at all, every text gets the same score, the share of good
labels (one half without any label).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crecer.llm.columns import add_column

SAMPLE_ROWS = 1500  # labelled rows per label that the fit reads at most
CHUNK, STEP = 256, 224  # bytes in a chunk, and from one chunk to the next
WIDTH, FILTERS = 5, 16
STEPS, BATCH, RATE = 900, 24, 0.01  # of the fit
BLOCK = 32  # chunks whose responses are held at once
FIT_CHUNKS = 24  # chunks of one text that one step of the fit looks at
THRESHOLD = 0.3


def chunks_of(text: bytes) -> np.ndarray:
    """Overlapping chunks that cover the text, the last one padded with zeros."""
    count = max(0, -(-(len(text) - CHUNK) // STEP)) + 1
    padded = np.zeros((count - 1) * STEP + CHUNK, np.uint8)
    padded[: len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


@dataclass
class Network:
    filters: np.ndarray  # WIDTH x 256 x FILTERS: response to each byte at each offset
    bias: np.ndarray
    weights: np.ndarray  # of the means, then of the maxima
    offset: float

    def respond(self, chunks: np.ndarray, out: np.ndarray | None = None, spare: np.ndarray | None = None) -> np.ndarray:
        """Responses by position, chunk and filter; ``out`` and ``spare`` are reused buffers."""
        positions, columns = CHUNK - WIDTH + 1, np.ascontiguousarray(chunks.T).astype(np.intp)
        out = np.take(self.filters[0], columns[:positions], axis=0, mode="clip", out=out)
        spare = np.empty_like(out) if spare is None else spare
        for k in range(1, WIDTH):
            np.take(self.filters[k], columns[k : k + positions], axis=0, mode="clip", out=spare)
            np.add(out, spare, out=out)
        return out

    def strongest(self, chunks: np.ndarray) -> np.ndarray:
        """The strongest response of every filter in every chunk."""
        most = np.empty((len(chunks), FILTERS), np.float32)
        out, spare = np.empty((2, CHUNK - WIDTH + 1, BLOCK, FILTERS), np.float32)
        for i in range(0, len(chunks), BLOCK):
            part = chunks[i : i + BLOCK]
            buffers = (out, spare) if len(part) == BLOCK else ()
            most[i : i + BLOCK] = self.respond(part, *buffers).max(axis=0)
        return np.maximum(most + self.bias, 0)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability that each text is good."""
        cut = [chunks_of(t) for t in texts]
        means, maxima = pool(self.strongest(np.concatenate(cut)), np.array([len(c) for c in cut]))
        z = np.concatenate([means, maxima], 1) @ self.weights + self.offset
        return 1 / (1 + np.exp(-np.clip(z.astype(float), -30, 30)))


def pool(strongest: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and maximum of the chunks' responses for each document."""
    starts = np.cumsum(sizes) - sizes
    return np.add.reduceat(strongest, starts) / sizes[:, None], np.maximum.reduceat(strongest, starts)


def fit(texts: list[bytes], labels: list[int], seed: int = 7) -> Network:
    """Fit the network by stochastic gradient descent (Adam) on the log loss."""
    rng = np.random.default_rng(seed)
    net = Network(
        rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.1, 2 * FILTERS).astype(np.float32),
        0.0,
    )
    y = np.asarray(labels, float)
    if len(set(labels)) < 2:
        share = float(np.clip(y.mean() if len(y) else 0.5, 0.001, 0.999))
        net.weights[:] = 0
        net.offset = float(np.log(share / (1 - share)))
        return net
    cut = [chunks_of(t) for t in texts]
    params = [net.filters, net.bias, net.weights, np.zeros(1, np.float32)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    step, rounds = 0, -(-len(cut) // BATCH)
    for _ in range(-(-STEPS // rounds)):
        for rows in np.array_split(rng.permutation(len(cut)), rounds):
            step += 1
            parts = [c if len(c) <= FIT_CHUNKS else c[rng.choice(len(c), FIT_CHUNKS, False)] for c in (cut[i] for i in rows)]
            sizes, chunks = np.array([len(p) for p in parts]), np.concatenate(parts)
            responses = net.respond(chunks)
            at = responses.argmax(axis=0)
            strongest = np.take_along_axis(responses, at[None], 0)[0] + net.bias
            active = strongest > 0
            strongest = np.maximum(strongest, 0)
            means, maxima = pool(strongest, sizes)
            z = np.concatenate([means, maxima], 1) @ net.weights + params[3][0]
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y[rows]) * balance[rows] / len(rows)

            owner = np.repeat(np.arange(len(parts)), sizes)
            top = strongest == maxima[owner]
            top = top / np.add.reduceat(top, np.cumsum(sizes) - sizes, dtype=float)[owner]
            back = error[owner, None] * (net.weights[:FILTERS] / sizes[owner, None] + net.weights[FILTERS:] * top) * active
            slope = np.zeros_like(net.filters)
            rows_at, filters_at = np.arange(len(chunks))[:, None], np.arange(FILTERS)[None, :]
            for k in range(WIDTH):
                np.add.at(slope[k], (chunks[rows_at, at + k], filters_at), back)
            slopes = [slope, back.sum(0), error @ np.concatenate([means, maxima], 1), error.sum(keepdims=True)]
            rate = RATE * (1 - 0.9 * min(1, step / STEPS))
            for p, g, m, v in zip(params, slopes, first, second, strict=True):
                m += 0.1 * (g + 1e-5 * p - m)
                v += 0.01 * (np.square(g) - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            net.offset = float(params[3][0])
    return net


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by their id's checksum; nothing is learned from their labels."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> list[tuple[bytes, int]]:
    """At most ``rows`` texts for either value of ``label``, outside the held-out fold.

    The sample is the rows whose hashed ids are smallest, so it is the same on
    every run and does not follow the order or the source of the documents.
    """
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col(label).alias("label"))
    picked = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        picked = part if picked is None else picked.unionAll(part)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = texts.join(F.broadcast(picked), "doc_id").select("doc_id", "text", "label").collect()
    return [(bytes(r["text"]), int(r["label"])) for r in sorted(found, key=lambda r: r["doc_id"])]


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Network:
    """Fit the network on the bounded labelled sample."""
    sample = labelled_sample(docs, labels, "quality", rows)
    return fit([t for t, _ in sample], [y for _, y in sample])


def score_documents(docs: DataFrame, net: Network, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``: the probability that each whole text is good."""
    return add_column(docs, "text", "score", "double", lambda texts: net.scores([(t or "").encode() for t in texts]).tolist(), keep)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    net = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_documents(docs, net, keep=["doc_id"]).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
