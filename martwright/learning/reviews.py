"""Sentiment classification and topic modelling on the full text of review messages."""

from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright import scratch
from martwright.functions.encoding import repair_garbling
from martwright.functions.text import extract_words
from martwright.functions.times import parse_time
from martwright.learning import topic_mixture
from martwright.learning.linear import (
    TRAIN,
    predict_probability_from_vectors,
    assign_split,
)
from martwright.session import cached

_NUM_WORD_FEATURES = 2**16
_WORDS_PER_TOPIC = 8


def _prepare_messages(reviews: DataFrame, *columns: Column) -> DataFrame:
    """Deduplicate reviews with a message, repair their encoding, tokenize into ``words`` and save to scratch."""
    message = F.col("review_comment_message")
    reviews_with_message = reviews.where(message != "").distinct()
    repaired_text = repair_garbling(message)["text"]
    return scratch.save(
        reviews_with_message.select(
            "review_id",
            "order_id",
            *columns,
            extract_words(repaired_text).alias("words")
        )
    )


def predict_negative_sentiment(reviews: DataFrame, test_from: date) -> DataFrame:
    """Predict the ``probability`` that a review scores 1 or 2 rather than 4 or 5, using only its message's words.

    Reviews created on or after ``test_from`` are held out.
    """
    score = F.col("review_score")
    label = F.when(score.isin(1, 2), 1).when(score.isin(4, 5), 0)
    is_held_out = F.to_date(parse_time("review_creation_date")) >= F.lit(test_from)
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=_NUM_WORD_FEATURES,
        binary=True,
    )
    featurized = hashing_tf.transform(
        _prepare_messages(
            reviews, assign_split(label, is_held_out), label.alias("label")
        )
    )
    training = featurized.where(F.col("split") == TRAIN).withColumn("weight", F.lit(1))
    return predict_probability_from_vectors(training, featurized, prior_rows=3).drop(
        "words", "features"
    )


def _get_topic_keywords(assignments: DataFrame) -> DataFrame:
    """Return the most distinctive words per ``topic``, since the most frequent words are common to all topics."""
    occurrences = assignments.select(
        "topic", F.explode(F.array_distinct("words")).alias("word")
    )
    word_counts = occurrences.groupBy("topic", "word").count()
    topic_sizes = word_counts.groupBy("topic").agg(F.sum("count").alias("size"))
    topic_frequency = F.col("count") / F.col("size")
    corpus_frequency = (
        F.sum("count").over(Window.partitionBy("word"))
        / topic_sizes.select(F.sum("size")).scalar()
    )
    rank = F.row_number().over(
        Window.partitionBy("topic").orderBy(F.desc("relevance"), "word")
    )
    return (
        word_counts.join(F.broadcast(topic_sizes), "topic")
        .withColumn(
            "relevance", topic_frequency * F.log(topic_frequency / corpus_frequency)
        )
        .withColumn("place", rank)
        .where(F.col("place") <= _WORDS_PER_TOPIC)
        .groupBy("topic")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("place", "word")))["word"], " "
            ).alias("topic_words")
        )
    )


def assign_topics(reviews: DataFrame, topic_count: int = 8, seed: int = 0) -> DataFrame:
    """Assign each distinct review a ``topic``, with its probability (``topic_share``) and keywords (``topic_words``).

    The model is fitted on every word of every message. A review without a topic gets a ``reason``: ``no_message``, or
    ``no_words`` if its message has no letters.
    """
    messages = _prepare_messages(reviews).withColumn(
        "slots", topic_mixture.hash_words(F.col("words"))
    )
    with_words = messages.where(F.size("words") > 0)
    without_words = messages.where(F.size("words") == 0)
    with cached(with_words.select("slots")) as corpus:
        model = topic_mixture.fit(corpus, topic_count, seed)
    prediction = topic_mixture.predict_topic(F.col("slots"), model).alias("likeliest")
    review_key = ["review_id", "order_id"]
    assignments = scratch.save(
        with_words.select(*review_key, "words", prediction).select(
            *review_key, "words", "likeliest.*"
        )
    )
    without_message = reviews.where(
        "nullif(review_comment_message, '') IS NULL"
    ).distinct()
    unassigned = without_words.selectExpr(*review_key, "'no_words' AS reason").union(
        without_message.selectExpr(*review_key, "'no_message'")
    )
    labelled = assignments.join(F.broadcast(_get_topic_keywords(assignments)), "topic")
    labelled = labelled.select(*review_key, "topic", "topic_share", "topic_words")
    return labelled.unionByName(unassigned, allowMissingColumns=True)
