from collections import Counter

import pytest

from martwright import filesystem
from martwright.llm import line_dedup
from tests import made_up
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpus import ascii_lower, create_documents_df, physical_plan, table


def key_of(line: str) -> str:
    return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))


@pytest.mark.usefixtures("as_if_large")
def test_drops_lines_by_document_frequency_on_edge_case_rows(spark):
    texts = [
        None,
        "",
        "\n \n",
        "twice\ntwice\ntwice",
        "TWICE",
        "É\n\xa0menu",
        "é",
        "é",
        " Menu\r\n\nown\n",
        "menu",
    ]
    texts += [f"MENU\t\nshared by three {i // 3}\nown {i}" for i in range(90)]
    texts += ["\n".join(f"menu\nline {i}" for i in range(20_000))]
    rows = [
        *enumerate(texts),
        (None, "menu\nno id"),
        (None, "no id\nmenu"),
        *[(500, "repeated row\nmenu")] * 3,
    ]
    doc_counts = Counter(
        key
        for _, text in set(rows)
        for key in set(map(key_of, (text or "").split("\n")))
    )
    expected = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if not key_of(line) or doc_counts[key_of(line)] < 3
        ]
        expected.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                "my key",
                "my lines",
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    docs_df = table(
        spark, rows, "doc_id long, text string", clashing="key lines n_lines"
    )
    assert_rows(line_dedup.drop_common_lines(docs_df, min_documents=3), expected)


def test_line_store_compacts_runs_and_handles_crash_and_replay(
    spark, tmp_path, stop_once
):
    def open_store():
        return line_dedup.LineStore(spark, str(tmp_path), min_documents=3, fanout=2)

    texts = (["slow\nfast", "fast", "fast"], ["slow\nfast\npair"], ["slow\npair"])
    batches = [create_documents_df(spark, batch) for batch in texts]
    open_store().add(line_dedup.hash_lines(batches[0]), 0)
    stop_once(filesystem, "write_note", lambda spark, path: "level1" in path)
    with pytest.raises(made_up.Stop):
        open_store().add(line_dedup.hash_lines(batches[1]), 1)
    latest_run_df = spark.read.parquet(f"{tmp_path}/{open_store().runs()[-1].name}")
    assert (
        latest_run_df.count() == 2
    ), "the line that was common already is anti-joined away"
    open_store().add(line_dedup.hash_lines(batches[1]), 1)
    assert collect_rows(open_store().clean_batch(batches[2], 2)) == [(0, "pair", 2, 1)]
    assert [run[:3] for run in open_store().runs()] == [(1, 0, 1), (0, 2, 2)]
    assert "Exchange" not in physical_plan(open_store().common_hashes())
