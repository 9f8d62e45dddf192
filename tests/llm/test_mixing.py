from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright import scratch
from martwright.llm import mixing, queries
from martwright.session import temporary_settings
from tests.comparison import connect, collect_rows
from tests.llm.corpus import physical_plan, uses_python_workers, table, split_words


def compute_expected_targets(source_sizes: Counter) -> dict:
    """Allocate the budget by weight, iteratively capping sources at twice their size and redistributing the excess."""
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights, remaining_budget, targets = (
        {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)},
        1.5 * source_sizes.total(),
        {},
    )
    while True:
        allocations = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        if not (
            over_cap := [
                name
                for name in allocations
                if allocations[name] > 2 * source_sizes[name]
            ]
        ):
            return targets | allocations
        for name in over_cap:
            targets[name] = 2 * source_sizes[name]
            remaining_budget -= targets[name]
            del weights[name]


def test_sampled_source_sizes_are_within_half_a_document_of_target(spark, data_dir):
    rows = (
        connect(data_dir).sql("SELECT doc_id, source, text FROM documents").fetchall()
    )
    docs = {doc_id: (source, len(split_words(text))) for doc_id, source, text in rows}
    source_sizes, sampled_sizes = Counter(), Counter()
    for source, size in docs.values():
        source_sizes[source] += size
    targets = compute_expected_targets(source_sizes)
    mix_rows = collect_rows(queries.source_mix(spark, data_dir))
    assert sorted(row[0] for row in mix_rows) == sorted(docs)
    for doc_id, size, source_size, target, sampled_words, _ in mix_rows:
        source = docs[doc_id][0]
        assert (size, source_size, target) == (
            docs[doc_id][1],
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert sampled_words in (0, size, 2 * size)
        sampled_sizes[source] += sampled_words
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(size for name, size in docs.values() if name == source) / 2
        )
    with temporary_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert collect_rows(queries.source_mix(spark, data_dir)) == mix_rows


def test_source_proportions_follow_curriculum_in_each_window(spark):
    curves = {"web": (4, 0, 0), "books": (0, 4, 1), "code": (0, 0, 3)}
    source_expr = "array('web', 'books', 'code', 'junk')[int(id % 4)] AS source"
    docs_df = spark.range(16_000).selectExpr("id AS doc_id", source_expr)
    scheduled_df = mixing.schedule_documents(
        docs_df, mixing.Curriculum.by_name(curves), budget=0.25, size=F.lit(5)
    )
    assert not uses_python_workers(mixing.expand_to_training_order(scheduled_df))
    ordered_sources = [
        source
        for _, source in collect_rows(mixing.expand_to_training_order(scheduled_df))
    ]
    assert len(ordered_sources) == 4000
    for start in range(0, 4000, 400):
        window_counts = Counter(ordered_sources[start : start + 400])
        for source, curve in curves.items():
            assert window_counts[source] == pytest.approx(
                100 * np.interp(start + 200, (0, 2000, 4000), curve), abs=2
            )
    positions = sorted(
        position
        for (position,) in collect_rows(scheduled_df.select(F.explode("positions")))
    )
    assert positions == pytest.approx(np.arange(4000) * 5 + 2.5, abs=7.5)


def test_preserves_schema_and_assigns_targets_for_edge_case_rows(spark):
    rows = [
        (1, "a b", None),
        (None, "c", None),
        (2, None, "z"),
        (3, " ", "é"),
        *[(4, "a b c", "Z")] * 3,
    ]
    rows += [(5, "long " * 100_000, ""), (6, "", "")]
    docs_df = table(
        spark,
        rows,
        "doc_id long, text string, source string",
        clashing="size document target _range",
    )
    scheduled_df = mixing.schedule_documents(
        docs_df, mixing.Curriculum.in_rotation(queries.SOURCE_CURVES), 1.5, 2
    )
    targets = compute_expected_targets(
        Counter({None: 3, "z": 0, "é": 0, "Z": 9, "": 100_000})
    )
    actual = collect_rows(
        scheduled_df.select(
            "document.doc_id", "document.source", "target", F.size("positions")
        )
    )
    assert all(
        target == pytest.approx(targets[source]) for _, source, target, _ in actual
    )
    expected_sample_counts = [
        (1, 2),
        (None, 2),
        (2, 0),
        (3, 0),
        (4, 2),
        (4, 2),
        (4, 2),
        (5, 1),
        (6, 0),
    ]
    assert Counter((doc_id, count) for doc_id, _, _, count in actual) == Counter(
        expected_sample_counts
    )
    assert (
        mixing.expand_to_training_order(scheduled_df).schema.toNullable()
        == docs_df.schema.toNullable()
    )


@pytest.mark.usefixtures("as_if_large")
def test_schedules_many_skewed_sources_without_single_partition_exchange(
    spark, monkeypatch
):
    rows = [(i, f"s{i % 2999}" if i % 3 else None, 1 + i**2 % 97) for i in range(9000)]
    docs_df = table(spark, rows, "doc_id long, source string, words int")
    source_sizes = Counter()
    for _, source, num_words in rows:
        source_sizes[source] += num_words
    original_save, plans = scratch.save, []
    monkeypatch.setattr(
        scratch, "save", lambda df: plans.append(physical_plan(df)) or original_save(df)
    )
    scheduled_df = mixing.schedule_documents(
        docs_df,
        mixing.Curriculum.in_rotation(queries.SOURCE_CURVES),
        1.5,
        2,
        F.col("words"),
    )
    assert dict(
        collect_rows(scheduled_df.select("document.source", "target"))
    ) == pytest.approx(compute_expected_targets(source_sizes))
    assert "_salt" in physical_plan(scheduled_df)
    assert not any(
        "SinglePartition" in plan for plan in [*plans, physical_plan(scheduled_df)]
    )


def test_excess_budget_is_unused_and_unweighted_sources_are_not_sampled(spark):
    rows = [(1, "a", "x y z"), (2, "b", "x " * 70), (3, "c", "x")]
    docs_df = table(spark, rows, "doc_id long, source string, text string")
    scheduled_df = mixing.schedule_documents(
        docs_df, mixing.Curriculum.by_name({"a": (0.7, 0.7), "b": (0.1, 0.1)}), 10, 3
    )
    assert sorted(collect_rows(scheduled_df.select("target", F.size("positions")))) == [
        (0, 0),
        (9, 3),
        (210, 3),
    ]


@pytest.mark.parametrize("curves", [[], [(1,)], [(1, 2), (1, 2, 3)], [(1, -1)]])
def test_rejects_invalid_curves(curves):
    with pytest.raises(ValueError):
        mixing.Curriculum.in_rotation(curves)
