import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from martwright.llm import near_dedup, similarity_sketch
from martwright.llm.words import Ragged
from tests.comparison import assert_rows, plans_for_large_input
from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    generate_text,
    table,
    split_words,
)


def shingles(text: str | None, width: int) -> set:
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_duplicate_groups(texts, width: int) -> list[tuple]:
    shingle_sets, groups = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for (left_id, left_set), (right_id, right_set) in combinations(
        enumerate(shingle_sets), 2
    ):
        if left_set and 100 * len(left_set & right_set) >= 80 * len(
            left_set | right_set
        ):
            low, high = sorted((groups[left_id], groups[right_id]))
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(shingle_sets[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]


def generate_near_duplicates(count: int) -> list[str]:
    """Repeatedly copy and mutate texts to form transitively linked groups with many pairs just below the threshold."""
    rng = random.Random(0)
    texts = [generate_text(0, 60)]
    for i in range(count):
        words = rng.choice(texts[-15:]).split()
        for position in rng.sample(range(60), rng.randint(0, 4)):
            words[position] = f"edit{i}"
        texts.append(" ".join(words))
    return rng.sample(texts, count)


@given(st.lists(st.none() | st.text("aAbÉé \n\xa0", max_size=14)), st.integers(1, 5))
def test_hashing_preserves_shingle_intersection_sizes(texts, width):
    hashed_sets = list(
        map(
            set,
            similarity_sketch.build_shingle_sets(pa.array(texts, pa.string()), width)
            .to_arrow()
            .to_pylist(),
        )
    )
    raw_sets = [shingles(text, width) for text in texts]
    actual, expected = (
        [len(left & right) for left in sets for right in sets]
        for sets in (hashed_sets, raw_sets)
    )
    assert actual == expected


@pytest.mark.parametrize("union", [2, 10, 5000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(union):
    elements = (
        np.random.default_rng(union)
        .integers(2**63, size=(200, union))
        .astype(np.uint64)
    )
    full_sketches, subset_sketches = (
        similarity_sketch.compute_sketches(
            Ragged.of_sizes(elements[:, :size].ravel(), [size] * 200), 240
        )
        for size in (union, union // 2)
    )
    estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert subset_sketches.max() < np.iinfo(np.uint64).max
    assert (
        estimates.mean() == pytest.approx(0.5, abs=0.01)
        and estimates.std() < 1.15 * (0.25 / 240) ** 0.5
    )


def test_groups_match_brute_force_at_threshold_and_on_edge_cases(spark):
    texts = [
        None,
        "",
        " ",
        "one",
        " ONE\n",
        "É",
        "é",
        "a b c d e",
        "a b c d e f",
        "p q r s",
        "p q r s t",
    ]
    texts += [
        generate_text(1, 100_000),
        generate_text(1, 90_000),
        f"{generate_text(1, 50_000)} {generate_text(2, 50_000)}",
        *generate_near_duplicates(150),
    ]
    groups_df = near_dedup.find_duplicate_groups(
        create_documents_df(spark, texts, "keys group root"), near_dedup.Likeness(2)
    )
    assert_rows(groups_df, brute_force_duplicate_groups(texts, 2))


def test_multi_block_candidate_groups_keep_duplicates_and_prune_boilerplate_matches(
    spark, monkeypatch
):
    boilerplate_texts = [
        f"{generate_text('passage', 75)} {generate_text(seed, 25)}"
        for seed in range(1, 201)
    ]
    texts = [*boilerplate_texts, *generate_near_duplicates(200), *["the same"] * 100]
    texts += [f"{text} too" for text in boilerplate_texts[:9]]
    original_fn = near_dedup._seats_across_blocks
    unpruned_counts = []

    def record_unpruned_count(candidates_df, *args):
        unpruned_counts.append(
            candidates_df.where("doc_id BETWEEN 9 AND 199 AND blocks >= 3").count()
        )
        return original_fn(candidates_df, *args)

    monkeypatch.setattr(near_dedup, "_seats_across_blocks", record_unpruned_count)
    monkeypatch.setattr(near_dedup, "_BLOCKS_WORTH_THINNING", 3)
    with plans_for_large_input(spark):
        groups_df = near_dedup.find_duplicate_groups(
            create_documents_df(spark, texts),
            near_dedup.Likeness(2, block_bytes=40_000),
        )
        assert_rows(groups_df, brute_force_duplicate_groups(texts, 2))
    assert unpruned_counts == [0]


def test_dedup_keeps_null_ids_and_treats_repeated_id_as_one_document(spark):
    retained_rows = [
        (1, "a b"),
        (1, "a b"),
        (None, "a b"),
        (3, None),
        (4, None),
        (6, "e f"),
    ]
    dropped_rows = [(2, "A  b"), (2, "c d"), (5, "c d")]
    docs_df = table(
        spark,
        retained_rows + dropped_rows,
        "doc_id long, text string",
        clashing="kept document",
    )
    assert_rows(
        near_dedup.drop_near_duplicates(docs_df),
        [(*row, "my kept", "my document") for row in retained_rows],
    )
