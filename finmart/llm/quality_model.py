"""Document quality learned from trusted positives and unlabelled web text.

A linear model minimises the non-negative unbiased risk of positive-unlabelled learning: the
loss of the positives, weighted by the class prior, plus the loss of the unlabelled texts as
negatives less what the positives among them contribute, which is never allowed below zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.llm.features import STYLE, descend, feature_slices, sample_features

#: Texts of each kind that the model is fitted on.
SAMPLE_ROWS = 6000
PREDICT_FROM = 0.3


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> np.ndarray:
    """Weights of the logistic model with the least non-negative risk.

    The many word features are held back far more than the few measures of style.
    """
    decay = np.where(np.arange(positive.shape[1]) < STYLE, 1e-5, 3e-2)
    if not len(positive) or not len(unlabelled):
        weights = np.zeros((positive if len(positive) else unlabelled).shape[1])
        weights[0] = np.log(prior / (1 - prior))
        return weights
    softplus = lambda x: np.logaddexp(0, x)

    def gradient(w: np.ndarray) -> np.ndarray:
        at_p, at_u = positive @ w, unlabelled @ w
        as_positive = -prior * (_sigmoid(-at_p) @ positive) / len(positive)
        as_negative = (_sigmoid(at_u) @ unlabelled) / len(unlabelled) - prior * (_sigmoid(at_p) @ positive) / len(positive)
        risk = softplus(at_u).mean() - prior * softplus(at_p).mean()
        return (as_positive + as_negative if risk >= 0 else -as_negative) + decay * w

    return descend(np.zeros(positive.shape[1]), gradient, steps=1000, rate=0.1)


def score_quality(docs: DataFrame, labels: DataFrame, unlabelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Per document a ``score`` from 0 to 1, higher for texts like the positives.

    ``labels`` has ``doc_id`` and ``quality`` (1: trusted positive). Its share of ones estimates
    the class prior; the model itself sees only the positives' texts and those of
    ``unlabelled``. At most ``sample_rows`` texts of each are used for fitting; all of ``docs``
    are scored, whole, with null texts as empty ones. Repeated rows are scored each. Without
    positives every text gets the prior.
    """
    labels = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    prior = labels.agg(F.avg("quality")).first()[0]
    prior = min(max(0.5 if prior is None else prior, 0.01), 0.99)
    positive, _ = sample_features(docs, labels.where("quality = 1").select("doc_id", F.col("quality").alias("target")), sample_rows)
    other, _ = sample_features(unlabelled, None, sample_rows)
    weights = fit_positive_unlabelled(positive.astype(np.float64), other.astype(np.float64), prior)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, matrix in feature_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(_sigmoid(matrix @ weights), pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def quality_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out to measure it."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(fold != 0)
    scored = score_quality(docs, labels.select("doc_id", "quality"), docs.where(fold != 0))
    return scored.select("doc_id", (fold == 0).alias("held_out"), "score",
                         (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted"))
