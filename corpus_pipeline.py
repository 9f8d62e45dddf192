"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the source
table directory. Every stage except the last preserves the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import scratch
from martwright.llm import line_dedup, mixing, near_dedup, queries, toxicity
from martwright.sources.tables import read_table


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars``. Drop boilerplate-only documents but keep blank ones."""
    cleaned_df = line_dedup.strip_boilerplate(docs, queries.COMMON_LINE_DOCUMENTS)
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, using 80% similarity on five-word shingles.

    Documents with no words are always kept.
    """
    return near_dedup.drop_near_duplicates(
        docs, near_dedup.Likeness(shingle_words=5, percent=80)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, repeated as scheduled by the mix. Documents with no words are excluded."""
    curriculum = mixing.Curriculum.in_rotation(queries.SOURCE_CURVES)
    return mixing.expand_to_training_order(
        mixing.schedule_documents(
            docs, curriculum, queries.MIX_BUDGET, queries.MAX_EPOCHS
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the sequence and offset of every document chunk, with sequences numbered in training order.

    Repeated documents are packed once per occurrence. A null or empty text yields one chunk with only the EOS token.
    """
    return queries.build_curriculum_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_common_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs
