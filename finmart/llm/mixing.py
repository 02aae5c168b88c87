"""Mixing documents so that domains reach target shares of the tokens.

A document belongs to several domains in part: a classifier learned from a labelled table gives
its posterior. Each document then gets a non-negative rate, how often it should be seen, by
projected-gradient least squares: the expected tokens of the domains meet the targets while
rates stay as near one as that allows. Every gradient is a sum over all documents.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.llm.features import descend, feature_slices, sample_features
from finmart.llm.scratch import settle
from finmart.llm.text import flat, words

#: Domains of the labelled table and the share of training tokens each should get.
TARGETS = {"good": 0.90, "poor": 0.06, "toxic": 0.04}
SAMPLE_ROWS = 6000
#: Share of the tokens from which a domain's steps are scaled to its size.
LEAST_SHARE = 1e-3

log = logging.getLogger("finmart.llm")


def fit_classes(features: np.ndarray, target: np.ndarray, n_classes: int, decay: float = 1e-4) -> np.ndarray:
    """Weights of a softmax classifier; classes without examples keep a low posterior."""
    wanted = np.eye(n_classes)[target]
    width = features.shape[1]

    def gradient(w: np.ndarray) -> np.ndarray:
        guess = posterior(features, w.reshape(width, n_classes))
        return (features.T @ (guess - wanted) / max(1, len(features))).ravel() + decay * w

    return descend(np.zeros(width * n_classes), gradient, steps=200).reshape(width, n_classes)


def posterior(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    score = features @ weights
    likely = np.exp(score - score.max(axis=1, keepdims=True))
    return likely / likely.sum(axis=1, keepdims=True)


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str], sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Per document its words (``n_tokens``) and the chance of every domain (``posterior``).

    ``labelled`` has ``doc_id`` and ``domain``; at most ``sample_rows`` of these documents are
    used for fitting.
    """
    number = F.coalesce(*(F.when(F.col("domain") == d, i) for i, d in enumerate(domains)))
    features, target = sample_features(docs, labelled.select("doc_id", number.alias("target")).where("target is not null"), sample_rows)
    weights = fit_classes(features.astype(np.float64), target, len(domains))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, matrix in feature_slices(batches):
            n = np.diff(words(*flat(part.column("text"))).bounds)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n, pa.int64()), pa.array(list(posterior(matrix, weights)), pa.list_(pa.float64()))],
                ["doc_id", "n_tokens", "posterior"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, n_tokens long, posterior array<double>")


def rates(member: np.ndarray, lift: np.ndarray) -> np.ndarray:
    """Rates after gradient steps that add up to ``lift``, which depend on a document's posterior alone."""
    return np.maximum(0, 1 + member @ lift)


def fit_rates(members: DataFrame, targets: np.ndarray, iterations: int = 100, tolerance: float = 1e-4) -> DataFrame:
    """Add the fitted ``rate`` to documents with ``n_tokens`` and ``posterior``.

    Steps start from rates of one, are scaled by each domain's share so that rare domains move
    as fast as common ones, and go on until every domain is within ``tolerance`` of its target.
    Their sum is projected, not each step, which leads to the rates nearest to one. If the
    targets are not met within ``iterations``, the closest rates found are used and a warning
    names the shares reached. Each iteration adds up the expected tokens of the domains over all
    documents; only those sums reach the driver. The table must be a written one, as every
    iteration reads it. Without any tokens all rates are one.
    """
    total = members.agg(F.sum("n_tokens")).first()[0] or 0

    def with_rates(batches: Iterator[pa.RecordBatch], lift: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        for batch in batches:
            member = np.stack(batch.column("posterior").to_numpy(zero_copy_only=False)) if batch.num_rows else np.zeros((0, len(targets)))
            yield batch, member, rates(member, lift)

    def shares(lift: np.ndarray) -> np.ndarray:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            expected = np.zeros(len(targets))
            for batch, member, now in with_rates(batches, lift):
                expected += (batch.column("n_tokens").to_numpy() * now) @ member
            yield pa.RecordBatch.from_pydict({"domain": np.arange(len(targets), dtype=np.int32), "tokens": expected.tolist()})

        found = members.mapInArrow(sums, "domain int, tokens double").groupBy("domain").sum("tokens").collect()
        # rounded, so that the order in which tasks are added up does not change a rate
        return np.round(np.array([tokens for _, tokens in sorted(found)]) / total, 12)

    best = lift = last = np.zeros(len(targets))
    reached, least, scale, momentum = targets, np.inf, None, 0
    for _ in range(iterations if total else 0):
        ahead = lift + momentum / (momentum + 3) * (lift - last)
        found = shares(ahead)
        miss = targets - found
        if miss @ miss < least:
            best, reached, least = ahead, found, miss @ miss
        if np.abs(miss).max() <= tolerance:
            best, reached = ahead, found
            break
        scale = np.maximum(found, LEAST_SHARE) if scale is None else scale
        last, lift = lift, ahead + miss / scale
        momentum = momentum + 1 if miss @ (lift - last) > 0 else 0
    if total and np.abs(targets - reached).max() > tolerance:
        log.warning("domains reach shares of %s, not their targets of %s", reached.round(4).tolist(), targets.round(4).tolist())

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, now in with_rates(batches, best):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(now)], [*batch.schema.names, "rate"])

    return members.mapInArrow(final, "doc_id long, n_tokens long, posterior array<double>, rate double")


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """Per document ``n_tokens``, ``posterior`` (in the order of ``targets``) and ``rate``.

    A null or empty text has no tokens and moves no sum, but gets a rate too. Repeated rows
    get one each; further columns of ``docs`` are ignored. ``targets`` are scaled to add up to
    one; the total of tokens is kept.
    """
    share = np.array(list(targets.values()), float)
    return fit_rates(settle(domain_posteriors(docs, labelled, list(targets))), share / share.sum())


def resample(docs: DataFrame, rated: DataFrame) -> DataFrame:
    """Repeat every document as often as its ``rate`` says, with the columns it came with.

    A rate between whole numbers is rounded up or down by a hash of the id, so expected totals
    are met and a rerun chooses the same documents.
    """
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    times = rated.select("doc_id", F.floor(F.col("rate") + draw).cast("int").alias("_times")).dropDuplicates(["doc_id"])
    return docs.join(times.where("_times > 0"), "doc_id").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(*docs.columns)


def labelled_domains(labels: DataFrame) -> DataFrame:
    """Ids with the domain their labels give: toxic, else good or poor by quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", domain.alias("domain")).where("domain is not null").dropDuplicates(["doc_id"])


def mixing_rates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sampling rate of every document for a mostly clean training mix."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return mixing_rates(docs, labelled_domains(labels))
