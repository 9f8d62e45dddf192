import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martwright import scratch
from martwright.llm import (
    chat_format,
    cross_checks,
    queries,
    toxicity,
    toxicity_training,
)
from martwright.sources.tables import read_table
from tests.comparison import assert_matches_sql, assert_rows, collect_rows, run_selected
from tests.llm.corpus import generate_text, table

QUERIES = {
    "toxicity_scores": queries.toxicity_scores,
    "url_verdicts": queries.url_verdicts,
    "chat_digests": lambda spark, data_dir: chat_format.compute_round_trip_digests(
        chat_format.format_conversations(read_table(spark, data_dir, "conversations"))
    ),
    "approximate_neighbours": queries.approximate_neighbours,
    "source_mix": queries.source_mix,
    "highest_inner_products": queries.highest_inner_products,
    "packed_pieces": queries.packed_pieces,
    "license_labels": queries.license_labels,
    "line_dedup_digests": queries.line_dedup_digests,
    "near_duplicate_groups": queries.near_duplicate_groups,
    "pipeline": corpus_pipeline.run,
}


@pytest.mark.parametrize(
    "name", ["line_dedup_digests", "highest_inner_products", "near_duplicate_groups"]
)
def test_matches_sql(spark, data_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir),
        getattr(cross_checks, f"{name.upper()}_SQL"),
        data_dir,
    )


@pytest.fixture(scope="class")
def results_without_rows(request, spark, data_dir, tmp_path_factory):
    empty_data_dir = tmp_path_factory.mktemp("no_rows")
    for name in ("documents", "labels", "pages", "embeddings", "conversations"):
        pq.write_table(
            pq.read_schema(f"{data_dir}/{name}.parquet").empty_table(),
            empty_data_dir / f"{name}.parquet",
        )
    with run_selected(
        request,
        spark,
        lambda name: collect_rows(QUERIES[name](spark, str(empty_data_dir))),
    ) as futures:
        yield futures


class TestEmptyTables:
    @pytest.mark.parametrize("name", QUERIES)
    def test_returns_empty_result(self, results_without_rows, name):
        assert results_without_rows[name].result() == []


def test_each_pipeline_stage_processes_previous_stage_output(spark, tmp_path):
    # Synthetic data: twelve clean documents with a shared footer, an insult, a footer-only text, duplicates and blanks.
    texts = [f"{generate_text(seed, 100)}\nShare this page" for seed in range(12)]
    texts += [
        f"{generate_text(12, 100)} you idiot",
        "share this page",
        generate_text(0, 100),
        f"{generate_text(1, 100)} more",
        None,
        "",
    ]
    columns = {
        "doc_id": range(18),
        "text": texts,
        "lang": ["en"] * 18,
        "source": ["a", None] * 9,
    }
    columns["n_chars"] = [len(text or "") for text in texts]
    pq.write_table(pa.table(columns), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": [0, 1], "toxic": [0, None]}), tmp_path / "labels.parquet"
    )
    docs_df = read_table(spark, str(tmp_path), "documents")
    outputs = {}
    schema = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == schema
        docs_df = scratch.save(stage(spark, docs_df, str(tmp_path)))
        outputs[name] = collect_rows(docs_df)
    ids_by_stage = {
        name: sorted(row[0] for row in rows) for name, rows in outputs.items()
    }
    assert ids_by_stage["toxicity"] == [*range(12), 13, 14, 15, 16, 17]
    assert ids_by_stage["line_dedup"] == [*range(12), 14, 15, 16, 17]
    assert (
        3,
        generate_text(3, 100),
        "en",
        None,
        len(generate_text(3, 100)),
    ) in outputs["line_dedup"]
    assert ids_by_stage["near_dedup"] == [*range(12), 16, 17]
    assert (
        ids_by_stage["mixing"]
        == ids_by_stage["packing"]
        == sorted([*range(12), *range(0, 12, 2)])
    )


def test_all_stages_handle_null_ids_duplicates_long_texts_and_column_name_collisions(
    spark, tmp_path
):
    rows = [
        (None, generate_text(0, 50), None),
        *[(1, generate_text(1, 50), None)] * 2,
        (2, generate_text(2, 20_000), "long"),
        (3, None, None),
    ]
    colliding_columns = "n_chars document key lines n_dropped root size position length"
    docs_df = table(
        spark, rows, "doc_id long, text string, source string", colliding_columns
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, [(None, 1), (3, None)], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    *upstream_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in upstream_stages:
        input_columns = docs_df.columns
        docs_df = scratch.save(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.columns == input_columns
    expected_ids = [None, None, 1, 1, 1, 1, 2]
    assert_rows(
        docs_df.select("doc_id", "document", "size"),
        [(doc_id, "my document", "my size") for doc_id in expected_ids],
    )
    assert_rows(
        pack(spark, docs_df, str(tmp_path)).where("piece = 0").select("doc_id"),
        zip(expected_ids),
    )


def test_invalid_utf8_is_decoded_as_replacement_character(spark):
    # Synthetic data: an insult and a greeting, both deliberately corrupted.
    raw_texts = [b"you\xffidiot", b"good \xe2\x82 day \xc3"]
    corrupt_df = table(
        spark, enumerate(raw_texts), "doc_id long, text binary"
    ).withColumn("text", F.expr("string(text)"))
    sanitized_df = table(
        spark,
        enumerate(text.decode(errors="replace") for text in raw_texts),
        "doc_id long, text string",
    )
    model = toxicity_training.fit(
        corrupt_df, table(spark, [(0, 1), (1, 0)], "doc_id long, toxic int")
    )
    assert_rows(
        toxicity.drop_toxic(corrupt_df, model).selectExpr("binary(text)"),
        [(raw_texts[1],)],
    )
    assert_rows(
        queries.tokenize_documents(corrupt_df),
        collect_rows(queries.tokenize_documents(sanitized_df)),
    )
    turn_exprs = ("doc_id AS conv_id", "0 AS turn", "'assistant' AS role", "text")
    formatted = [
        collect_rows(chat_format.format_conversations(df.selectExpr(*turn_exprs)))
        for df in (corrupt_df, sanitized_df)
    ]
    assert_rows(*formatted)
