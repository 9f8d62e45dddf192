"""Small synthetic test corpora and pure Python reference implementations of the operators' shared helpers."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import scratch
from martwright.session import create_report_df

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words: int, vocab_size: int = 5000) -> str:
    """Generate seeded random text, using only consonants to avoid matching real words."""
    rng = random.Random(seed)
    digit_to_consonant = str.maketrans(string.digits, "bcdfghjkmn")
    return " ".join(
        f"x{rng.randrange(vocab_size)}".translate(digit_to_consonant)
        for _ in range(num_words)
    )


def table(spark: SparkSession, rows, schema: str, clashing: str = "") -> DataFrame:
    """Materialize rows as a scratch table, adding a column per name in ``clashing`` to test name collisions."""
    extra_columns = {name: F.lit(f"my {name}") for name in clashing.split()}
    return scratch.save(
        create_report_df(spark, list(rows), schema)
        .withColumns(extra_columns)
        .coalesce(2)
    )


def create_documents_df(spark: SparkSession, texts, clashing: str = "") -> DataFrame:
    return table(spark, enumerate(texts), "doc_id long, text string", clashing)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|InArrow|ExistingRDD", physical_plan(df)))
