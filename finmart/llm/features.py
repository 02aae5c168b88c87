"""Text features for small linear models, and bounded samples to fit them on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.llm.text import SLICE_BYTES, flat, slices, words

#: Hash buckets of the word features.
BUCKETS = 1024
#: Leading columns of a feature row: the bias and the measures of style.
STYLE = 9
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
_UPPER = np.isin(np.arange(256), range(65, 91))
_DIGIT = np.isin(np.arange(256), range(48, 58))


def featurize(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: bias, measures of its writing style, and hashed word frequencies.

    An empty text has the bias alone.
    """
    found = words(data, offsets)
    n, size = np.diff(found.bounds), np.diff(offsets)
    each = lambda flags: np.add.reduceat(np.append(flags, 0), offsets[:-1]) * (size > 0)
    per_char = lambda table: each(table[data].astype(np.int64)) / np.maximum(size, 1)
    text = np.repeat(np.arange(len(n)), n)
    pair = text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ found.key
    distinct = np.bincount(text[np.unique(pair, return_index=True)[1]], minlength=len(n))
    letters = per_char(_LETTER)
    style = np.column_stack([
        np.ones(len(n)), letters, per_char(_UPPER) * 4, per_char(_DIGIT) * 4,
        np.where(size > 0, 1 - letters - per_char(_DIGIT) - n / np.maximum(size, 1), 0) * 4,
        distinct / np.maximum(n, 1), np.log1p(n) / 10, (n < 50) * 1.0, np.minimum(size / np.maximum(n, 1), 40) / 10])
    bucket = (found.key % np.uint64(BUCKETS)).astype(np.int64)
    table = np.bincount(text * BUCKETS + bucket, minlength=len(n) * BUCKETS).reshape(len(n), BUCKETS)
    return np.hstack([style, np.sqrt(table / np.maximum(n, 1)[:, None])]).astype(np.float32)


def feature_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of a task's rows with their feature matrix."""
    for batch in slices(batches, limit=SLICE_BYTES // 2):
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            yield part, featurize(*flat(part.column("text")))


def sample_features(docs: DataFrame, targets: DataFrame | None, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and integer ``target`` of at most ``limit`` documents, chosen by a hash of doc_id.

    ``targets`` has ``doc_id`` and ``target``; without it all documents count, with target 0. The
    sample is drawn from the ids alone, so texts are never shuffled, and only the sample reaches
    the driver. Rows come in the order of their ids.
    """
    ids = docs.select("doc_id")
    ids = ids.withColumn("_target", F.lit(0)) if targets is None else ids.join(
        targets.select("doc_id", F.col("target").cast("int").alias("_target")), "doc_id")
    ids = F.broadcast(ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).dropDuplicates(["doc_id"]))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, matrix in feature_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("_target"), pa.array([m.tobytes() for m in matrix], pa.binary())],
                ["doc_id", "target", "features"])

    found = docs.select("doc_id", "text").join(ids, "doc_id").mapInArrow(vectors, "doc_id long, target int, features binary").toArrow().sort_by("doc_id")
    matrix = [np.frombuffer(x.as_py(), np.float32) for x in found.column("features")]
    width = len(featurize(np.zeros(0, np.uint8), np.zeros(2, np.int64))[0])
    return np.array(matrix, np.float32).reshape(-1, width), found.column("target").to_numpy()


def descend(weights: np.ndarray, gradient, steps: int = 400, rate: float = 0.05) -> np.ndarray:
    """Minimise by gradient steps with momentum and per-weight scaling (Adam)."""
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        g = gradient(weights)
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        weights = weights - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights
