"""Toxicity scores from confirmed toxic examples and unlabelled text.

Confirmed clean documents only tell how much text is toxic: a linear model is fitted with the
non-negative positive-unlabelled risk. Unlabelled text counts as clean, the
share of toxic text expected in it is subtracted again, and where that turns
the clean part of the risk negative (a sign of overfitting) the step goes back.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from clicklens.llm.text import let

STEM = 5
TOXIC_SCORE = 0.7


@dataclass(frozen=True)
class ToxicityFit:
    """Settings of the fit; the query uses the defaults."""

    buckets: int = 262_144
    # Documents the model is fitted on, on average at most.
    max_toxic: int = 3_000
    max_unlabelled: int = 9_000
    # Share of toxic text that is assumed where the labels name no clean document; too low a share costs recall.
    prior_without_clean: float = 0.1
    # Standard errors by which a word must be more frequent in toxic text to count.
    min_deviations: float = 2.5
    steps: int = 200
    rate: float = 0.05
    decay: float = 1e-4


def word_features(text: Column, buckets: int) -> Column:
    """Distinct bucket numbers of the text's lower-cased words and of their first letters."""
    tokens = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"))
    stems = F.array_distinct(F.transform(tokens, lambda t: F.substring(t, 1, STEM)))
    return let(tokens, lambda t: F.array_distinct(F.transform(
        F.concat(F.transform(t, lambda w: F.xxhash64(w)), F.transform(stems, lambda s: F.xxhash64(F.lit("stem"), s))),
        lambda h: F.pmod(h, F.lit(buckets)).cast("int"))))


def _thinned(docs: DataFrame, most: int) -> DataFrame:
    """About ``most`` of the documents at most, chosen by id hash."""
    grain = 1 << 30
    share = min(1.0, most / max(1, docs.count()))
    return docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(grain)) < int(share * grain))


def telling_features(toxic: np.ndarray, rest: np.ndarray, n_toxic: int, n_rest: int, prior: float,
                     min_deviations: float) -> np.ndarray:
    """Log ratio of each feature's share in toxic and in clean text; 0 unless it is clearly above chance.

    The share in clean text is the one in unlabelled text less what toxic text adds to it.
    """
    p = toxic / n_toxic
    q = np.clip((rest / n_rest - prior * p) / max(1 - prior, 1e-9), 0, None)
    spread = np.sqrt((p * (1 - p) + 1 / n_toxic) / n_toxic + (q * (1 - q) + 1 / n_rest) / n_rest)
    return np.where(p - q > min_deviations * spread, np.log((p * n_toxic + 1) / (q * n_toxic + 1)), 0.0)


def fit_positive_unlabelled(toxic: pa.ListArray, unlabelled: pa.ListArray, prior: float, how: ToxicityFit) -> np.ndarray:
    """Weights per bucket, the last one the bias, that minimise the non-negative risk."""
    n_toxic, n = len(toxic), len(toxic) + len(unlabelled)
    scale = telling_features(*(np.bincount(x.flatten().to_numpy(), minlength=how.buckets) for x in (toxic, unlabelled)),
                             n_toxic, n - n_toxic, prior, how.min_deviations)
    buckets = np.concatenate([x.flatten().to_numpy() for x in (toxic, unlabelled)])
    row = np.repeat(np.arange(n), np.concatenate([np.diff(x.offsets.to_numpy()) for x in (toxic, unlabelled)]))
    row, buckets = row[scale[buckets] > 0], buckets[scale[buckets] > 0]
    used, column = np.unique(buckets, return_inverse=True)
    value, is_toxic = scale[buckets], np.arange(n) < n_toxic
    share = np.where(is_toxic, prior / n_toxic, 1 / (n - n_toxic))
    weights, mean, square = (np.zeros(len(used) + 1) for _ in range(3))
    weights[-1] = -2.0
    for step in range(1, how.steps + 1):
        margin = np.bincount(row, value * weights[column], n) + weights[-1]
        as_clean = np.logaddexp(0, margin) * share
        slope = share / (1 + np.exp(-np.clip(margin, -30, 30)))
        if as_clean[~is_toxic].sum() >= as_clean[is_toxic].sum():
            # Toxic rows: risk as toxic minus risk as clean, whose slope is constant.
            pull = np.where(is_toxic, -share, slope)
        else:
            pull = np.where(is_toxic, slope, -slope)
        gradient = np.append(np.bincount(column, value * pull[row], len(used)) + how.decay * weights[:-1], pull.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        weights -= how.rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    full = np.zeros(how.buckets + 1)
    full[used], full[-1] = weights[:-1] * scale[used], weights[-1]
    return full


def toxicity_model(docs: DataFrame, labels: DataFrame, how: ToxicityFit = ToxicityFit()) -> np.ndarray:
    """Weights fitted on bounded samples of ``docs``: confirmed toxic ones, and any others.

    The share of toxic text is taken from ``labels``, or from ``how`` if these name
    toxic documents only. Without a toxic example every document scores 0.
    """
    marks = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = marks.agg(F.avg("toxic")).first()[0]
    if prior == 1:
        prior = how.prior_without_clean
    known = docs.select("doc_id", "text").join(_thinned(marks.filter("toxic = 1"), how.max_toxic), "doc_id", "left_semi")
    samples = [x.select(word_features(F.col("text"), how.buckets).alias("f")).toArrow()["f"].combine_chunks()
               for x in (known, _thinned(docs.select("doc_id", "text"), how.max_unlabelled))]
    if not prior or not all(len(x) for x in samples):
        return np.append(np.zeros(how.buckets), -np.inf)
    return fit_positive_unlabelled(*samples, prior, how)


def toxicity_score(text: Column, weights: np.ndarray) -> Column:
    """The model's score of a text, from 0 to 1; null and empty texts get that of no words."""
    @F.pandas_udf(DoubleType())
    def score(features: pd.Series) -> pd.Series:
        total = np.array([weights[np.asarray(f, dtype=np.int64)].sum() for f in features]) + weights[-1]
        return pd.Series(np.exp(-np.logaddexp(0, -total)))

    return score(word_features(text, len(weights) - 1))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document; a third of the ids is held out from the fit."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    weights = toxicity_model(docs.filter(~held_out), labels.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), weights).alias("score")).select(
        "*", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
