"""Train a toxicity model on labelled documents: learn new terms, fuzzy-match exclusions and score calibration."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.lexicon import MAX_TERM_LENGTH, STEM_WILDCARD, Lexicon
from martwright.llm.near_dedup import Likeness, find_bucket_leaders
from martwright.llm.toxicity import ToxicityModel, normalize_tokens, score_toxicity
from martwright.llm.words import Ragged, chunk_slices, split_words
from martwright.scratch import Scratch

_STEM_LENGTHS = (4, 5)
_NEAR_DUPLICATE_CONFIG = Likeness(shingle_words=3, bands=8, rows_per_band=3)
_NEWTON_STEPS = 200


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the total and toxic document frequency of each word and stem, per chunk."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            tokens, doc_tokens = split_words(batch["text"][chunk])
            vocabulary, words_by_token = normalize_tokens(tokens)
            words = words_by_token.take(doc_tokens.values)
            words = Ragged(words.values, words.bounds[doc_tokens.bounds]).distinct()
            stems = [
                pc.utf8_replace_slice(
                    vocabulary, length, np.iinfo(np.int32).max, STEM_WILDCARD
                )
                for length in _STEM_LENGTHS
            ]
            for candidates, min_length in zip(
                [vocabulary, *stems], (1, *_STEM_LENGTHS)
            ):
                is_long_enough = pc.greater_equal(
                    pc.utf8_length(vocabulary), min_length
                )
                is_valid = pc.and_(pc.utf8_is_alpha(vocabulary), is_long_enough)
                valid_words = words.where(
                    is_valid.to_numpy(zero_copy_only=False)[words.values]
                )
                encoded = candidates.dictionary_encode()
                terms = Ragged(
                    encoded.indices.to_numpy()[valid_words.values], valid_words.bounds
                ).distinct()
                toxic_doc_terms = terms.values[
                    np.repeat(batch["toxic"][chunk].to_numpy(), terms.sizes) == 1
                ]
                yield pa.record_batch(
                    {
                        "term": encoded.dictionary,
                        "documents": np.bincount(
                            terms.values, minlength=len(encoded.dictionary)
                        ),
                        "toxic": np.bincount(
                            toxic_doc_terms, minlength=len(encoded.dictionary)
                        ),
                    }
                ).filter(pc.field("documents") > 0)


def _aggregate_term_counts(examples: DataFrame) -> DataFrame:
    schema = "term string, documents long, toxic long"
    partial_counts = examples.select(
        F.make_valid_utf8("text").alias("text"), "toxic"
    ).mapInArrow(_count_terms, schema)
    return partial_counts.groupBy("term").agg(
        F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic")
    )


def _select_predictive_terms(
    counts: DataFrame, base_rate: float, min_precision: float, max_p_value: float
) -> dict[str, float]:
    """Return weights for the high-precision terms that are statistically significant under the Chernoff bound."""
    toxic = F.col("toxic")
    clean = F.col("documents") - F.col("toxic")
    log_likelihood_ratio = sum(
        F.zeroifnull(observed * F.log(observed / F.col("documents") / expected_rate))
        for observed, expected_rate in ((toxic, base_rate), (clean, 1 - base_rate))
    )
    precision_threshold = base_rate + (1 - base_rate) * min_precision
    predictive_terms = counts.where(
        (toxic >= precision_threshold * F.col("documents"))
        & (log_likelihood_ratio >= -math.log(max_p_value))
        & (F.length("term") <= MAX_TERM_LENGTH)
    )
    return dict(
        sorted(
            predictive_terms.select("term", toxic / (F.col("documents") + 1)).collect()
        )
    )


def _find_fuzzy_false_positives(counts: DataFrame, terms: list[str]) -> set[str]:
    """Return the words that fuzzy-match a term but occur mostly in clean documents."""

    def matches_lexicon(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(terms)
        for words in batches:
            yield pa.array(lexicon.match(words.to_numpy(zero_copy_only=False))[0] >= 0)

    benign_words = counts.where(
        (2 * F.col("toxic") <= F.col("documents"))
        & ~F.col("term").endswith(STEM_WILDCARD)
    )
    fuzzy_matches = benign_words.select("term").where(
        F.arrow_udf(matches_lexicon, "boolean")("term")
    )
    return {row.term for row in fuzzy_matches.collect()} - set(terms)


def _calibrate_model(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit a logistic regression to the evidence histogram, with a unit normal prior around the current coefficients."""
    evidence = F.round(score_toxicity(F.col("text"), model)["evidence"], 1)
    histogram = (
        examples.select(evidence.alias("evidence"), "toxic")
        .groupBy("evidence", "toxic")
        .count()
    )
    bins, labels, counts = np.array(sorted(histogram.collect()), float).T
    features = np.stack([np.ones_like(bins), bins])
    prior = coefficients = np.array([model.intercept, model.slope])
    for _ in range(_NEWTON_STEPS):
        scores = (1 + np.tanh(coefficients @ features / 2)) / 2
        gradient = features @ (counts * (scores - labels)) + coefficients - prior
        step = np.linalg.solve(
            features * counts * scores * (1 - scores) @ features.T + np.eye(2), gradient
        )
        coefficients = coefficients - step / max(1, np.abs(step).max())
    return replace(
        model, intercept=float(coefficients[0]), slope=float(coefficients[1])
    )


def _sample_labels(labels: DataFrame, sample_size: int) -> DataFrame:
    """Sample the valid labels with the smallest id hashes, prefiltering to about twice that many before sorting."""
    valid = labels.where(F.isnotnull("doc_id") & F.col("toxic").isin(0, 1))
    id_hash = F.xxhash64("doc_id")
    fraction = (2 * sample_size + 100) / max(
        valid.agg(F.approx_count_distinct("doc_id")).first()[0], 1
    )
    sample = (
        valid.where(id_hash / 2.0**64 + 0.5 <= fraction)
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    return sample.orderBy(id_hash, "doc_id").limit(sample_size)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel = ToxicityModel(),
    max_examples: int = 200_000,
    min_precision: float = 0.8,
    max_p_value: float = 5e-4,
) -> ToxicityModel:
    """Extend and calibrate ``base_model`` using the documents that ``labels`` marks as ``toxic`` 0 or 1.

    At most ``max_examples`` labels are sampled by a hash of ``doc_id``, which bounds the broadcast size and the model
    size. Examples are deduplicated so that rare words in a heavily duplicated text are not learned as terms. A term is
    learned if its precision is at least ``base_rate + (1 - base_rate) * min_precision``, where ``base_rate`` is the
    fraction of toxic examples, and the bound on its p-value is at most ``max_p_value``.

    Null ids, null or invalid labels and texts without words are skipped. Conflicting labels resolve to toxic. If fewer
    than two classes remain, ``base_model`` is returned unchanged.
    """
    sampled_labels = _sample_labels(labels, max_examples)
    with Scratch(docs.sparkSession) as staging:
        labelled = staging.save(
            docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
        )
        examples = labelled.join(
            F.broadcast(
                staging.save(find_bucket_leaders(labelled, _NEAR_DUPLICATE_CONFIG))
            ),
            "doc_id",
        )
        base_rate = examples.agg(F.avg("toxic")).first()[0]
        if base_rate in (None, 0, 1):
            return base_model
        counts = staging.save(_aggregate_term_counts(examples))
        weights = {
            **_select_predictive_terms(counts, base_rate, min_precision, max_p_value),
            **base_model.weights,
        }
        weights = dict(sorted(weights.items(), key=lambda entry: (-entry[1], entry[0])))
        harmless = (
            base_model.harmless | _find_fuzzy_false_positives(counts, list(weights))
        ) - weights.keys()
        return _calibrate_model(
            replace(base_model, weights=weights, harmless=frozenset(harmless)), examples
        )
