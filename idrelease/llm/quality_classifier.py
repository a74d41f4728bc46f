"""A quality classifier: logistic regression over hashed word n-grams.

Words and pairs of neighbouring words are hashed to weights.  Training follows
the regularised leader: each document updates the weights of its own n-grams,
each at a step that shrinks with what that weight has already seen, and weights
with little evidence stay at zero.  A score is one sparse dot product.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Number of weights, a power of two.  The one beyond them is the constant's.
WEIGHTS = 1 << 18

#: Labelled documents that a classifier is trained on at most.
SAMPLE = 10_000

#: A run of letters and digits, or of other signs; bytes from 0x80 on belong to letters.
TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")


@dataclass(frozen=True)
class Leader:
    """Settings of the training: step size, its smoothing, and the two penalties."""

    step: float = 0.5
    smooth: float = 1.0
    sparse: float = 0.02
    ridge: float = 0.1
    rounds: int = 3


def held_out() -> Column:
    """Whether a document is of the quarter whose labels are for checking only."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def ngrams(text: str | None) -> np.ndarray:
    """The weight numbers of a text's words and word pairs, repeats included.

    A word said twice in a row is one and the same pair for all words, so that
    stuttering is known also in words that training never saw.
    """
    words = np.array([zlib.crc32(word) for word in TOKEN.findall((text or "").lower().encode())], np.uint64)
    pairs = (words[:-1] * np.uint64(0x9E3779B1) + words[1:]) >> np.uint64(7)
    pairs[words[1:] == words[:-1]] = 0
    return (np.concatenate([words, pairs]) % np.uint64(WEIGHTS)).astype(np.int32)


def _values(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams and their values: counts scaled to length one, with the constant last."""
    index, count = np.unique(grams, return_counts=True)
    value = np.sqrt(count)
    value /= np.linalg.norm(value) or 1.0
    return np.append(index, WEIGHTS), np.append(value, 1.0)


def follow_leader(documents: list[tuple[np.ndarray, int]], settings: Leader = Leader()) -> np.ndarray:
    """The weights after all documents, each a pair of n-grams and label, in their order."""
    pull, seen = np.zeros(WEIGHTS + 1), np.zeros(WEIGHTS + 1)

    def weights(index) -> np.ndarray:
        over = np.maximum(np.abs(pull[index]) - settings.sparse, 0) * np.sign(pull[index])
        return -over / ((settings.smooth + np.sqrt(seen[index])) / settings.step + settings.ridge)

    for _ in range(settings.rounds):
        for grams, label in documents:
            # Made anew in each round, as the values of all documents take several times the memory of their n-grams.
            index, value = _values(grams)
            now = weights(index)
            slope = (1 / (1 + np.exp(-now @ value)) - label) * value
            grown = seen[index] + slope**2
            pull[index] += slope - (np.sqrt(grown) - np.sqrt(seen[index])) / settings.step * now
            seen[index] = grown
    return weights(slice(None)).astype(np.float32)


def train_quality(docs: DataFrame, labels: DataFrame, *, sample: int = SAMPLE, settings: Leader = Leader()) -> np.ndarray:
    """Weights learnt from ``labels`` (``doc_id``, ``quality`` 0 or 1) and the texts of ``docs``.

    At most ``sample`` labelled documents are used, picked and ordered by a hash
    of their doc_id, so reruns agree.  Their n-grams are made in parallel; one
    task then trains.  Labels that are null or without a document are left out.
    Without any labelled document the weights are those that score everything 1.
    """
    picked = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", "quality", F.xxhash64("doc_id").alias("turn"))
        .orderBy("turn", "doc_id")
        .limit(sample)
    )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [ngrams(text.as_py()).tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["turn"], batch["quality"], pa.array(grams, pa.binary())], names=["turn", "quality", "grams"]
            )

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = [
            (np.frombuffer(grams.as_buffer(), np.int32), quality)
            for batch in batches
            for grams, quality in zip(batch["grams"], batch["quality"].to_pylist())
        ]
        weights = follow_leader(documents, settings) if documents else np.zeros(0, np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], names=["weights"])

    rows = (
        # At most ``sample`` rows of three numbers.
        docs.select("doc_id", "text")
        .join(F.broadcast(picked), "doc_id")
        .select("turn", F.col("quality").cast("int").alias("quality"), "text")
        .mapInArrow(hashed, "turn long, quality int, grams binary")
        .repartition(1)
        .sortWithinPartitions("turn", "grams")
        .mapInArrow(trained, "weights binary")
        .collect()
    )
    learnt = np.frombuffer(rows[0]["weights"], np.float32) if rows else np.zeros(0, np.float32)
    if len(learnt):
        return learnt
    keep_all = np.zeros(WEIGHTS + 1, np.float32)
    keep_all[WEIGHTS] = 50.0
    return keep_all


def score_quality(text: str, weights: np.ndarray) -> Column:
    """The score of the column ``text``, 0 to 1, higher where label 1 is likelier; null counts as empty."""

    def scores(texts: pa.Array) -> pa.Array:
        totals = []
        for one in texts:
            index, value = _values(ngrams(one.as_py()))
            totals.append(weights[index] @ value)
        return pa.array(1 / (1 + np.exp(-np.array(totals, float))))

    return F.arrow_udf(scores, "double")(F.col(text))
