"""Quality score of a document from a naive Bayes support vector machine over word n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from changepulse.llm.boosted_trees import sigmoid
from changepulse.llm.quality_rules import labelled_sample
from changepulse.llm.text_hashes import WHITE_SPACE, pieces, runs, slices, text_bytes

BUCKET_BITS = 20


def indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed n-grams of each text, and the bounds of each text among them.

    The n-grams are words, pairs of neighbouring words, and the last two bytes
    of a word with the last two of the word before it, which see endings,
    marks and repetitions that no single word shows.
    """
    data, offsets = text_bytes(texts)
    words = pieces(data, offsets, WHITE_SPACE)
    owners = words.owners().astype(np.uint64)
    pairs, firsts = runs(words, 2)
    endings = data[words.ends - 1].astype(np.uint64)
    endings = endings * np.uint64(256) + np.where(words.ends - words.starts > 1, data[words.ends - 2], 0).astype(np.uint64)
    joined = endings[firsts] * np.uint64(65536) + endings[firsts + 1]
    same = words.hashes[firsts] == words.hashes[firsts + 1]
    joined = (joined * np.uint64(2) + same.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    top = np.uint64(64 - BUCKET_BITS)
    keys = np.concatenate([owners << np.uint64(BUCKET_BITS) | words.hashes >> top,
                           owners[firsts] << np.uint64(BUCKET_BITS) | pairs >> top,
                           owners[firsts] << np.uint64(BUCKET_BITS) | joined >> top])
    keys = np.unique(keys)
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(BUCKET_BITS))
    return (keys & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int32), bounds


@dataclass(frozen=True)
class Classifier:
    """Weight of each n-gram bucket, and the line that maps a margin to a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margins(self, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0.0], np.cumsum(self.weights[buckets], dtype=np.float64)))
        sizes = np.sqrt(np.maximum(np.diff(bounds), 1))
        return (sums[bounds[1:]] - sums[bounds[:-1]]) / sizes + self.bias

    def probability(self, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self.margins(buckets, bounds) + self.shift)


def _count_ratios(buckets: np.ndarray, bounds: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed share of class 1 to its share of class 0."""
    owners = np.repeat(y, np.diff(bounds))
    one, zero = (np.bincount(buckets[owners == k], minlength=1 << BUCKET_BITS) + 1.0 for k in (1, 0))
    return np.log(one / one.sum()) - np.log(zero / zero.sum())


def _dual_descent(buckets: np.ndarray, bounds: np.ndarray, y: np.ndarray, ratios: np.ndarray, cost: float,
                  rounds: int) -> tuple[np.ndarray, float]:
    """Linear hinge-loss weights of the scaled indicators by dual coordinate descent."""
    weights, bias = np.zeros(len(ratios)), 0.0
    alpha, signs, random = np.zeros(len(y)), np.where(y == 1, 1.0, -1.0), np.random.default_rng(7)
    rows = [buckets[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    values = [ratios[r] / np.sqrt(max(len(r), 1)) for r in rows]
    norms = np.array([v @ v + 1 for v in values])
    for _ in range(rounds):
        for i in random.permutation(len(y)):
            slack = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            step = np.clip(alpha[i] - slack / norms[i], 0, cost) - alpha[i]
            if step:
                alpha[i] += step
                weights[rows[i]] += step * signs[i] * values[i]
                bias += step * signs[i]
    return weights * ratios, bias


def _calibrated(margins: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits labels to margins, by Newton's method."""
    x, line = np.stack([margins, np.ones(len(y))], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = sigmoid(x @ line)
        line = line - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (p - y) + 1e-2 * line)
    return max(float(line[0]), 1e-3), float(line[1])


def fit(buckets: np.ndarray, bounds: np.ndarray, y: np.ndarray, cost: float = 1.0, rounds: int = 10) -> Classifier:
    """Fit the classifier to 0/1 labels; every fourth row is kept aside to calibrate the scores."""
    aside = np.arange(len(y)) % 4 == 3
    if len(set(y[~aside])) < 2 or len(set(y[aside])) < 2:
        aside = np.zeros(len(y), bool)
    part = np.repeat(~aside, np.diff(bounds))
    own, own_bounds = buckets[part], np.concatenate(([0], np.cumsum(np.diff(bounds)[~aside])))
    weights, bias = _dual_descent(own, own_bounds, y[~aside], _count_ratios(own, own_bounds, y[~aside]), cost, rounds)
    raw = Classifier(weights.astype(np.float32), bias, 1.0, 0.0)
    rows = aside if aside.any() else ~aside
    slope, shift = _calibrated(raw.margins(buckets, bounds)[rows], y[rows])
    return Classifier(raw.weights, bias, slope, shift)


@F.arrow_udf(ArrayType(IntegerType()))
def _buckets(texts: pa.Array) -> pa.Array:
    parts = [indicators(part) for part in slices(texts)]
    return pa.concat_arrays([pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found))
                             for found, bounds in parts]) if parts else pa.array([], pa.list_(pa.int32()))


def fit_classifier(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_size: int = 10_000,
                   text: str = "text", key: str = "doc_id") -> Classifier | None:
    """Fit on at most ``sample_size`` labelled documents; None unless both labels occur.

    Only the hashed n-grams of the sample reach the driver.
    """
    sample = labelled_sample(docs, labels, label, sample_size, text, key)
    rows = sample.select(_buckets("text").alias("buckets"), "label").toArrow()
    found = rows["buckets"].combine_chunks()
    found = found.chunk(0) if isinstance(found, pa.ChunkedArray) else found
    y = rows["label"].to_numpy()
    if len(set(y)) < 2:
        return None
    # Rows arrive in no fixed order; sorting them makes the fit repeatable.
    lists = found.to_numpy(zero_copy_only=False)
    order = sorted(range(len(y)), key=lambda i: (len(lists[i]), lists[i].tobytes(), y[i]))
    bounds = np.concatenate(([0], np.cumsum([len(lists[i]) for i in order])))
    return fit(np.concatenate([lists[i] for i in order]), bounds, y[order])


def score(docs: DataFrame, classifier: Classifier | None, text: str = "text", into: str = "score") -> DataFrame:
    """Add the column ``into``: the probability that a text has label 1.

    Whole texts are scored. Null and empty texts get the score of a text
    without n-grams; without a classifier every score is 0.5. Rows and other
    columns stay as they are, except a column named like ``into``.
    """
    if classifier is None:
        return docs.withColumn(into, F.lit(0.5))

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        parts = [classifier.probability(*indicators(part)) for part in slices(texts)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return docs.withColumn(into, scored(F.col(text)))
