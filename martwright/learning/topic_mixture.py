"""A mixture-of-unigrams topic model for short texts, fitted on the full corpus by expectation maximisation (EM).

Words are hashed into a fixed number of buckets, so the model size is independent of corpus and vocabulary size.
Expected counts are summed as fixed-point integers, so the fit is independent of row order and partitioning.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_WORD_BUCKETS = 2**16
_FIXED_POINT_SCALE = 2**16
# Smoothing weight of the corpus-wide word distribution in each topic, so no single word determines a text's topic.
_BACKGROUND_SHARE = 0.2


def hash_words(words: Column) -> Column:
    return F.array_distinct(
        F.transform(words, lambda word: F.pmod(F.hash(word), F.lit(_NUM_WORD_BUCKETS)))
    )


def _compute_topic_probabilities(
    texts: pa.ListArray, log_chances: np.ndarray
) -> np.ndarray:
    """Return each text's topic probabilities. A text without words gets a uniform distribution."""
    log_likelihoods = np.zeros((len(texts), log_chances.shape[1]))
    np.add.at(
        log_likelihoods,
        texts.value_parent_indices().to_numpy(),
        log_chances[texts.flatten().to_numpy()],
    )
    relative_likelihoods = np.exp(
        log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
    )
    return relative_likelihoods / relative_likelihoods.sum(axis=1, keepdims=True)


def _compute_expected_counts(
    batches: Iterable[pa.RecordBatch], log_chances: np.ndarray
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(log_chances.shape, np.int64)
    for (texts,) in (batch.columns for batch in batches):
        scaled_probs = np.rint(
            _compute_topic_probabilities(texts, log_chances) * _FIXED_POINT_SCALE
        ).astype(np.int64)
        np.add.at(
            counts,
            texts.flatten().to_numpy(),
            scaled_probs[texts.value_parent_indices().to_numpy()],
        )
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": nonzero_indices, "units": counts.flat[nonzero_indices]}
    )


def fit(
    texts: DataFrame, topic_count: int, seed: int = 0, iterations: int = 20
) -> np.ndarray:
    """Fit the log probability of each word bucket per topic. ``texts`` has one column, produced by ``hash_words``."""
    log_probs = np.random.default_rng(seed).normal(
        scale=0.3, size=(_NUM_WORD_BUCKETS, topic_count)
    )
    for _ in range(iterations):
        partial_counts = texts.mapInArrow(
            partial(_compute_expected_counts, log_chances=log_probs),
            "cell long, units long",
        )
        total_counts = (
            partial_counts.groupBy("cell").agg(F.sum("units").alias("units")).toArrow()
        )
        counts = np.ones(log_probs.shape)
        counts.flat[total_counts["cell"].to_numpy()] += total_counts["units"].to_numpy()
        background_probs = counts.sum(axis=1, keepdims=True) / counts.sum()
        log_probs = np.log(
            (1 - _BACKGROUND_SHARE) * counts / counts.sum(axis=0)
            + _BACKGROUND_SHARE * background_probs
        )
    return log_probs


def predict_topic(word_buckets: Column, log_chances: np.ndarray) -> Column:
    """Return a struct of the most likely ``topic`` (1-based) and its probability, ``topic_share``."""

    def predict_batch(texts: pa.Array) -> pa.Array:
        topic_probs = _compute_topic_probabilities(texts, log_chances)
        columns = [
            topic_probs.argmax(axis=1).astype(np.int32) + 1,
            topic_probs.max(axis=1),
        ]
        return pa.StructArray.from_arrays(columns, ["topic", "topic_share"])

    return F.arrow_udf(predict_batch, "topic int, topic_share double")(word_buckets)
