"""Toxic text, by FTRL-proximal logistic regression over hashed word n-grams and skip-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.common import append_columns, utf8_bytes
from pitchside.llm.contamination import words

BITS = 20
#: Labelled documents that a model is fitted on, at most.
SAMPLE = 12_000
THRESHOLD = 0.7
#: Word digests remembered by a task; the table is emptied when it is full.
WORDS = 400_000
_PAIR, _SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class _Digests(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


class Features:
    """Coordinates of a text's words, pairs of neighbours and pairs with one word between."""

    def __init__(self) -> None:
        self.digests = _Digests()

    def __call__(self, text: bytes | None) -> np.ndarray:
        seq = words(text)
        one = np.fromiter(map(self.digests.__getitem__, seq), np.uint64, len(seq))
        pairs = (one[:-1] * _PAIR) ^ (one[1:] >> np.uint64(7))
        skips = (one[:-2] * _SKIP) ^ (one[2:] >> np.uint64(9))
        mixed = np.concatenate([one, pairs * _PAIR, skips * _SKIP])
        return (mixed >> np.uint64(64 - BITS)).astype(np.int32)


@dataclass(frozen=True)
class Ftrl:
    """Learning settings: rate ``alpha / (beta + sqrt(sum of squared gradients))`` per coordinate,
    penalties ``l1`` (sparsity) and ``l2``, and passes over the sample."""

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.0
    passes: int = 3

    def fit(self, rows: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, np.ndarray]:
        """Non-zero coordinates and their weights; the last coordinate is the bias, without penalty."""
        bias = 1 << BITS
        z, n = np.zeros(bias + 1), np.zeros(bias + 1)
        rows = [(np.append(np.unique(x), bias), y) for x, y in rows]
        for _ in range(self.passes):
            for x, y in rows:
                w = self._weights(z[x], n[x])
                g = _logistic(w.sum()) - y
                more = np.sqrt(n[x] + g * g)
                z[x] += g - (more - np.sqrt(n[x])) / self.alpha * w
                n[x] += g * g
        w = self._weights(z, n)
        at = np.flatnonzero(w)
        return at, w[at]

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """From ``z`` and ``n`` of some coordinates, the bias last."""
        l1 = np.full(len(z), self.l1)
        l1[-1] = 0
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


def _logistic(x: float) -> float:
    return 1 / (1 + math.exp(-max(-35.0, min(35.0, x))))


@dataclass(frozen=True)
class Model:
    """Sparse weights: a few thousand coordinates whatever the size of the corpus."""

    at: np.ndarray
    weights: np.ndarray

    def scorer(self):
        dense = np.zeros((1 << BITS) + 1, np.float32)
        dense[self.at] = self.weights
        used, bias, features = dense != 0, float(dense[-1]), Features()

        def score(text: bytes | None) -> float:
            x = features(text)
            return _logistic(bias + float(dense[np.unique(x[used[x]])].sum()))

        return score


def fit(docs: DataFrame, labels: DataFrame, settings: Ftrl = Ftrl(), sample: int = SAMPLE) -> Model:
    """A model of ``labels`` (doc_id, toxic) over the texts of ``docs``.

    At most ``sample`` labelled rows are used, chosen by a hash of their id.  Their ids are broadcast
    to the documents and one task learns from them in order of that hash.  Labels other than
    0 and 1 are skipped.  Without labels every text scores 0.5.
    """
    chosen = (
        labels.filter("doc_id is not null and toxic in (0, 1)")
        .select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic"))
        .withColumn("order", F.xxhash64("_id", F.lit("sample")))
        .orderBy("order", "_id", "toxic")
        .limit(sample)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    rows = rows.select("order", "doc_id", "text", "toxic").repartition(1).sortWithinPartitions("order", "doc_id", "text")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        known = [
            (features(t), y)
            for b in batches
            for t, y in zip(utf8_bytes(b.column("text")), b.column("toxic").to_pylist(), strict=True)
        ]
        if known:
            at, weights = settings.fit(known)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights)], names=["at", "weight"])

    found = rows.mapInArrow(learn, "at bigint, weight double").toPandas()
    return Model(found["at"].to_numpy(np.int64), found["weight"].to_numpy(np.float64))


def score(df: DataFrame, model: Model, text: str = "text", column: str = "score") -> DataFrame:
    """``df`` with the probability, 0 to 1, that ``text`` is toxic.  Null and empty texts get the
    share that the bias gives.  An existing ``column`` is replaced."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def scorer():
        of = shared.value.scorer()
        return lambda part: [[of(t) for t in utf8_bytes(part.column(text))]]

    return append_columns(df, text, [(column, "double", pa.float64())], scorer)
