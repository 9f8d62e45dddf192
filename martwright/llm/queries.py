"""Queries that run each operator on a full table in a data directory. Every query takes ``(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import scratch
from martwright.llm import (
    approximation_files,
    license_scan,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    small_world,
    toxicity,
    toxicity_training,
    url_filter,
)
from martwright.llm.license_signatures import BASE_SIGNATURES, SIGNATURES
from martwright.llm.numbering import stored_order
from martwright.llm.url_filter import ALLOW, BLOCK, Rule
from martwright.llm.words import word_count
from martwright.sources.tables import read_table

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# Decreasing, increasing and peaked weight curves, with average weights of 3, 1 and 2 over the training run.
SOURCE_CURVES = ((4, 3, 2), (0.5, 1, 1.5), (1, 3, 1))
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

COMMON_LINE_DOCUMENTS = 10
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the labelled documents, holding out 20% for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return toxicity_training.fit(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and matched terms."""
    prediction = toxicity.score_toxicity(
        F.col("text"), train_toxicity_model(spark, data_dir)
    )
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", prediction.alias("toxicity"))
        .select(
            "doc_id",
            _is_held_out().alias("held_out"),
            "toxicity.score",
            (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
            "toxicity.n_hits",
            "toxicity.n_quoted",
            F.array_join("toxicity.terms", ",").alias("terms"),
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on its matching rule or a blocked alias."""
    return url_filter.classify_pages(read_table(spark, data_dir, "pages"), URL_RULES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and schedule positions, ordered by first appearance in training."""
    docs = read_table(spark, data_dir, "documents")
    word_counts = scratch.save(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("words"))
    )
    curriculum = mixing.Curriculum.in_rotation(SOURCE_CURVES)
    scheduled = mixing.schedule_documents(
        word_counts, curriculum, MIX_BUDGET, MAX_EPOCHS, size=F.col("words")
    )
    sampled_words = F.col("size") * F.size("positions")
    report = scheduled.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "positions",
    )
    return report.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def line_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents and return each document's line counts and cleaned text digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = line_dedup.drop_common_lines(docs, COMMON_LINE_DOCUMENTS)
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(F.nvl("text", F.lit("")), 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at 80% Jaccard similarity of word bigrams and flag the document kept from each group."""
    return near_dedup.find_duplicate_groups(
        read_table(spark, data_dir, "documents"), near_dedup.Likeness(shingle_words=2)
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, along with a raw match count for the three base phrases."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    base_matches = F.filter(
        "matches",
        lambda match: match["priority"].isin(*map(SIGNATURES.index, BASE_SIGNATURES)),
    )
    return (
        license_scan.scan_licenses(read_table(spark, data_dir, "documents"))
        .withColumn("base", base_matches)
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.start").cast("long").alias("first_word"),
            F.array_max("base.start").cast("long").alias("last_word"),
            format_labels(F.col("base.label")).alias("base_labels"),
            format_labels(F.concat("base.label", "detections.label")).alias("labels"),
            "score",
        )
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the graph index for the 5 approximate nearest neighbours, by cosine, of every 50th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = scratch.save(small_world.build_index(vectors))
    return small_world.find_nearest_neighbours(
        index, vectors.where("vec_id % 50 = 0"), k=5
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 20 inner-product matches of every 20th embedding, quantized to multiples of 1/64."""
    quantized = approximation_files.fixed_point(F.col("embedding"), 64)
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    index = scratch.save(approximation_files.build_index(vectors))
    return approximation_files.top_k(index, vectors.where("vec_id % 20 = 0"), k=20)


def tokenize_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, order: Column | None = None
) -> DataFrame:
    """Tokenize documents into pieces. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return packing.tokenize_into_pieces(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, order
    )


def _with_checksums(pieces: DataFrame) -> DataFrame:
    return scratch.save(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum in place of its token ids."""
    return packing.place_pieces(
        _with_checksums(tokenize_documents(docs)), SEQUENCE_TOKENS
    )


def build_curriculum_manifest(docs: DataFrame) -> DataFrame:
    """Like ``build_packing_manifest``, but sequences follow the order in which the documents were stored."""
    pieces = _with_checksums(tokenize_documents(docs, order=stored_order()))
    return packing.place_in_order(pieces, SEQUENCE_TOKENS).drop("order")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing manifest for all documents, using as few training sequences as the planner can find."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))
