"""Linear models over hashed byte trigrams, shared by the text classifiers.

A text's features are the shares of its byte trigrams that fall into each bucket. A linear
score is therefore the mean weight of its trigrams, summed over the whole text in slices.
Models are fitted on the driver from a bounded sample; scoring runs in the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096
SLICE = 1 << 20


def buckets(text: bytes) -> Iterator[np.ndarray]:
    """Bucket of every byte trigram (padded at both ends), a slice of the text at a time."""
    text = b" " + text + b" "
    for low in range(0, max(1, len(text) - 2), SLICE):
        b = np.frombuffer(text[low : low + SLICE + 2], np.uint8).astype(np.uint32)
        yield (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761) >> np.uint32(20)


def shares(text: bytes) -> np.ndarray:
    counts = sum(np.bincount(b, minlength=BUCKETS) for b in buckets(text))
    return (counts / max(1, counts.sum())).astype(np.float32)


def score(text: bytes, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """One score per row of ``weights`` (models by buckets)."""
    total, n = np.zeros(len(weights)), 0
    for b in buckets(text):
        total += [np.take(w, b).sum(dtype=np.float64) for w in weights]
        n += len(b)
    return total / max(1, n) + bias


def hashed_sample(rows: DataFrame, group: str, n: int) -> DataFrame:
    """Up to ``n`` rows of each group, chosen by a hash of doc_id.

    Each of a group's 64 parts first gives twice its expected share and a few rows more, so
    that no task orders a large group.
    """
    order = F.xxhash64("doc_id")
    for most, parts in ((n // 32 + 8, (group, F.pmod(order, F.lit(64)))), (n, (group,))):
        place = F.row_number().over(Window.partitionBy(*parts).orderBy(order, "doc_id"))
        rows = rows.withColumn("place", place).where(F.col("place") <= most).drop("place")
    return rows


def _features(extra):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            x = [np.concatenate([shares(t.encode()), extra(t)]).astype(np.float32).tobytes() for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(x, pa.binary())], ["label", "features"])
    return run


def nothing_more(text: str) -> np.ndarray:
    return np.empty(0)


def collect_features(sample: DataFrame, label_type: str, extra=nothing_more) -> tuple[np.ndarray, np.ndarray]:
    """Labels and feature matrix of a sample (label, text) whose size the caller has bounded.

    ``extra`` gives further features of a text, after those of its trigrams.
    """
    rows = sample.mapInArrow(_features(extra), f"label {label_type}, features binary").toArrow()
    x = np.stack([np.frombuffer(f.as_buffer(), np.float32) for f in rows.column("features")])
    return np.array(rows.column("label").to_pylist()), x


def fit_margin(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, penalty: float = 1e-3,
               steps: int = 300) -> tuple[np.ndarray, float]:
    """Linear support vector machine (squared hinge) for ``y`` of -1 and 1: weights and bias.

    Features are scaled to unit variance for the fit; accelerated gradient steps.
    """
    weight = np.ones(len(y)) if weight is None else weight
    # Each class counts as much as the other.
    sides = [weight[y > 0].sum(), weight[y < 0].sum()]
    weight = (weight / np.where(y > 0, *np.maximum(sides, 1e-9)) / 2).astype(np.float32)
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-4
    z = np.ones((len(x), x.shape[1] + 1), np.float32)
    np.subtract(x, mean, out=z[:, :-1])
    z[:, :-1] /= spread
    v = np.ones(z.shape[1], np.float32)
    for _ in range(20):
        v = z.T @ (weight * (z @ v))
        top = float(np.linalg.norm(v))
        v /= top
    w = ahead = np.zeros(z.shape[1], np.float32)
    step = 1 / (2.2 * top + penalty)
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (z @ ahead))
        new = ahead - step * (penalty * ahead - 2 * (z.T @ (weight * y * slack)))
        ahead, w = new + k / (k + 3) * (new - w), new
    scaled = w[:-1] / spread
    return scaled.astype(np.float32), float(w[-1] - scaled @ mean)
