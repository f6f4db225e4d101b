"""Text quality by a small byte-level convolutional network.

Learned filters of ``WIDTH`` bytes run over the whole document.  Their responses are
max-pooled in overlapping chunks, each chunk gives a logit, and the document's
probability comes from the mean of its chunks' logits.  The network is plain numpy.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.common import map_rows

WIDTH, FILTERS = 4, 24
#: Chunks are two neighbouring halves, so each half lies in two chunks.
HALF = 128
#: Bounds of the training sample: labelled documents, and chunks of each, spread over its whole text.
SAMPLE_DOCUMENTS, SAMPLE_CHUNKS = 4000, 8
#: Bytes whose responses are held at once.
BLOCK = 1 << 16
#: Probability of quality 1 from which a document counts as good.
GOOD = 0.7


def halves(text: str | None) -> np.ndarray:
    """The text's bytes, padded with zeros to whole halves (two at least) and one filter's overlap."""
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    size = max(2, -(-len(data) // HALF)) * HALF + WIDTH - 1
    return np.concatenate([data, np.zeros(size - len(data), dtype=np.uint8)])


def sample_chunks(text: str | None, count: int = SAMPLE_CHUNKS) -> np.ndarray:
    """At most ``count`` chunks, evenly spread from the first to the last one."""
    data = halves(text)
    last = (len(data) - WIDTH + 1) // HALF - 2
    starts = np.unique(np.linspace(0, last, count).round().astype(int)) * HALF
    return data[starts[:, None] + np.arange(2 * HALF + WIDTH - 1)]


@dataclass
class ByteCnn:
    """``filters[k, byte, f]`` is what filter f gives for a byte at its place k."""

    filters: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @cached_property
    def pairs(self) -> list[np.ndarray]:
        """Responses to two bytes at once, for half the look-ups."""
        return [(self.filters[k + 1][:, None, :] + self.filters[k][None, :, :]).reshape(1 << 16, -1)
                for k in range(0, WIDTH, 2)]

    def score(self, text: str | None) -> float:
        """Probability that the whole text has quality 1."""
        data = halves(text)
        two = data[:-1].astype(np.uint16) | data[1:].astype(np.uint16) << 8
        size = len(data) - WIDTH + 1
        pooled = []
        for at in range(0, size, BLOCK):
            end = min(size, at + BLOCK)
            found = self.pairs[0].take(two[at:end], axis=0)
            for k, table in enumerate(self.pairs[1:], 1):
                found += table.take(two[at + 2 * k:end + 2 * k], axis=0)
            pooled.append(found.reshape(-1, HALF, found.shape[1]).max(axis=1))
        parts = np.concatenate(pooled)
        logits = np.tanh(np.maximum(parts[:-1], parts[1:])) @ self.output + self.bias
        return float(1 / (1 + np.exp(-logits.mean(dtype=np.float64))))


def train(chunks: list[np.ndarray], labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01,
          decay: float = 1e-4, seed: int = 0) -> ByteCnn:
    """Fit the network by Adam; each item of ``chunks`` holds one document's chunks.

    Small samples get more epochs, so that there are enough steps.  Without both
    labels there is nothing to tell apart, and every text scores their share.
    """
    share = float(np.mean(labels)) if len(labels) else 1.0
    random = np.random.default_rng(seed)
    weights = [random.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
               random.normal(0, 0.3, FILTERS).astype(np.float32), np.zeros(1, dtype=np.float32)]
    weights[0][:, 0] = 0  # padding
    if share in (0.0, 1.0):
        return ByteCnn(weights[0], 0 * weights[1], np.float32([20 * share - 10]))
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    steps, step = max(epochs * -(-len(labels) // batch), 400), 0
    places = np.arange(FILTERS)
    while step < steps:
        order = random.permutation(len(labels))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            data = np.concatenate([chunks[i] for i in chosen])
            counts = np.array([len(chunks[i]) for i in chosen])
            of = np.repeat(np.arange(len(chosen)), counts)
            found = sum(weights[0][k].take(data[:, k:k + 2 * HALF], axis=0) for k in range(WIDTH))
            best = found.argmax(axis=1)
            hidden = np.tanh(np.take_along_axis(found, best[:, None], axis=1)[:, 0])
            logits = np.bincount(of, hidden @ weights[1] + weights[2][0]) / counts
            error = (1 / (1 + np.exp(-logits)) - labels[chosen]) / len(chosen)
            each = (error / counts)[of].astype(np.float32)
            back = each[:, None] * weights[1] * (1 - hidden ** 2)
            slopes = [np.zeros_like(weights[0]), hidden.T @ each, each.sum(keepdims=True)]
            for k in range(WIDTH):
                np.add.at(slopes[0][k], (data[np.arange(len(data))[:, None], best + k], places), back)
            slopes[0][:, 0] = 0
            step += 1
            speed = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for w, slope, (mean, square) in zip(weights, slopes, moments, strict=True):
                slope += decay * w
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope ** 2 - square)
                w -= speed * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return ByteCnn(*weights)


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, by a hash of their id, whose labels are never learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_on_labels(documents: DataFrame, labels: DataFrame, documents_at_most: int = SAMPLE_DOCUMENTS) -> ByteCnn:
    """Fit the network on a random sample of labelled documents that aren't held out.

    At most ``documents_at_most`` documents of ``SAMPLE_CHUNKS`` chunks each come to the driver (9 MB).
    """
    known = (labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
             .groupBy(F.col("doc_id").alias("_id")).agg(F.max("quality").alias("quality"))
             .orderBy(F.xxhash64("_id"), "_id").limit(documents_at_most))
    texts = documents.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("_id"))
    rows = map_rows(texts.select("doc_id", "text", "quality"), lambda ids, texts, marks: (
        ids, [sample_chunks(text.as_py()).tobytes() for text in texts], marks.cast("int32")),
        "doc_id long, chunks binary, quality int").dropDuplicates(["doc_id"]).collect()
    rows.sort(key=lambda row: row["doc_id"])
    return train([np.frombuffer(row["chunks"], dtype=np.uint8).reshape(-1, 2 * HALF + WIDTH - 1) for row in rows],
                 np.array([row["quality"] for row in rows], dtype=np.float64))


def quality_score(model: ByteCnn, documents: DataFrame) -> Column:
    """A column with the score of each whole ``text``; NULL texts score like empty ones."""
    sent = documents.sparkSession.sparkContext.broadcast(model)  # of fixed size

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(sent.value.score)

    return score(F.coalesce("text", F.lit("")))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``GOOD`` on) of each document, learned from ``labels``.

    Only texts are inputs of a score.  Empty tables give an empty result; without labels all texts count as good.
    """
    model = train_on_labels(documents, labels)
    scored = documents.select("doc_id", held_out().alias("held_out"), quality_score(model, documents).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
