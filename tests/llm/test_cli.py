"""End-to-end CLI tests that read and write tables. All texts, insults, URLs and chat turns are synthetic."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from martwright.llm import cli, queries
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpus import generate_text, table


@pytest.fixture
def stored(spark, tmp_path_factory):
    def write_table(rows, schema: str) -> str:
        path = str(tmp_path_factory.mktemp("source") / "table")
        table(spark, rows, schema).write.parquet(path)
        return path

    return write_table


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command: str, input_path: str, *options: str) -> str:
        cli.main([command, input_path, str(tmp_path / command), *options])
        return str(tmp_path / command)

    return run_command


def test_chained_commands_produce_token_ids_in_curriculum_order(spark, stored, run):
    rows = [
        (1, f"{generate_text(1, 30)}\nfooter", "late"),
        (2, f"{generate_text(2, 30)}\nfooter", "early"),
    ]
    rows += [
        (3, f"{generate_text(2, 30)} more", "early"),
        (4, "you idiot", "early"),
        (5, generate_text(5, 30), "unwanted"),
    ]
    docs_path = run(
        "drop-toxic", stored(rows, "doc_id long, text string, source string")
    )
    docs_path = run(
        "drop-near-duplicates",
        run("drop-common-lines", docs_path, "--min-documents", "2"),
    )
    docs_path = run("mix", docs_path, "early=1,0", "late=0,1")
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    expected = [
        [
            *Tokenizer.from_file(tokenizer_path)
            .encode(generate_text(n, 30), add_special_tokens=False)
            .ids,
            1,
        ]
        for n in (2, 1)
    ]
    packed_path = run(
        "pack",
        docs_path,
        "--tokenizer",
        tokenizer_path,
        "--end-id",
        "1",
        "--capacity",
        str(max(map(len, expected))),
    )
    sequences = collect_rows(
        spark.read.parquet(packed_path).orderBy("sequence_id").select("ids")
    )
    assert [np.frombuffer(ids, "<u4").tolist() for (ids,) in sequences] == expected


def test_url_verdicts_apply_blocklist_allowlist_and_redirects(
    spark, stored, run, tmp_path
):
    urls = [
        "http://bad.test/a",
        "http://bad.test/fine",
        "http://alias.test/",
        "http://other.test/",
    ]
    pages_path = stored(
        [(*page, None) for page in enumerate(urls)],
        "page_id long, url string, html string",
    )
    (tmp_path / "block").write_text("bad.test\n")
    (tmp_path / "allow").write_text("bad.test/fine\n")
    list_options = (
        "--block",
        str(tmp_path / "block"),
        "--allow",
        str(tmp_path / "allow"),
    )
    output_path = run(
        "judge-urls",
        pages_path,
        *list_options,
        "--redirects",
        stored([(urls[2], urls[0])], "url string, target string"),
    )
    verdicts_df = spark.read.parquet(output_path).select("page_id", "verdict")
    assert_rows(verdicts_df, enumerate(["block", "allow", "block", "allow"]))


@pytest.mark.parametrize("command, best", [("nearest", 1), ("top-products", 2)])
def test_each_search_command_uses_its_own_similarity_metric(
    spark, stored, run, command, best
):
    schema = "vec_id long, embedding array<float>"
    vectors_path = stored([(1, [1.0, 0.0]), (2, [5.0, 5.0])], schema)
    queries_path = stored([(9, [1.0, 0.1])], schema)
    result_df = spark.read.parquet(
        run(command, vectors_path, "--queries", queries_path, "-k", "1")
    )
    assert_rows(result_df.select("query_id", "vec_id"), [(9, best)])


def test_writes_chats_in_requested_format(spark, stored, run):
    turns_path = stored(
        [(1, 0, "user", "hello")], "conv_id long, turn int, role string, text string"
    )
    formatted_df = spark.read.parquet(
        run("format-chats", turns_path, "--format", "headers")
    )
    assert_rows(formatted_df.select("text"), [("<|im_start|>user\nhello<|im_end|>\n",)])


def test_does_not_overwrite_existing_output(spark, stored, run):
    output_path = run(
        "scan-licenses",
        stored([(1, "Under the MIT License.")], "doc_id long, text string"),
    )
    with pytest.raises(SystemExit):
        run("scan-licenses", stored([], "doc_id long, text string"))
    assert_rows(
        spark.read.parquet(output_path).select("detections.label"), [(["mit"],)]
    )
