import math
import os
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martwright import scratch
from martwright.llm import packing, packing_plan, queries
from martwright.llm.token_ids import TextEncoder
from martwright.llm.words import WordEncoder
from tests.comparison import connect, collect_rows
from tests.llm.corpus import generate_text, table


def tokenizer_file(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name: str = queries.TOKENIZER_FILE) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


@cache
def encoder(name: str) -> TextEncoder:
    return TextEncoder(tokenizer(name))


def tokenize_into_chunks(text: str | None, capacity: int) -> list[bytes]:
    ids = np.array(
        [*tokenizer().encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )
    return [
        ids[start : start + capacity].tobytes()
        for start in range(0, len(ids), capacity)
    ]


def count_gapless_sequences(placements, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


EDGE_CASE_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0.,!'sAÉßΣİ\u0301漢1😀",
    "the",
    "'ll",
    "<|endoftext|>",
]
FRAGMENTS = st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.none() | st.lists(FRAGMENTS).map("".join)))
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_ids(name, texts):
    expected = [
        tokenizer(name).encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert (
        encoder(name)(pa.array(texts, pa.string())).to_arrow().to_pylist() == expected
    )


def test_word_encoder_caches_words_until_capacity_is_exceeded():
    cache_misses = []

    def encode_words(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([list(word.encode()) for word in words.to_pylist()])

    word_encoder = WordEncoder(encode_words, capacity=2)
    assert [
        bytes(word_encoder(pa.array([text])).values.tolist())
        for text in ("a b a", "b c", "a")
    ] == [b"aba", b"bc", b"a"]
    assert cache_misses == ["a", "b", "c", "a"]


@given(st.lists(st.integers(0, 30), min_size=1, max_size=25))
def test_knapsack_finds_highest_value_configuration(item_prices):
    prices = np.array([0, *item_prices], float)
    best_values = [0]
    for capacity in range(1, len(prices)):
        best_values.append(
            max(
                prices[length] + best_values[capacity - length]
                for length in range(1, capacity + 1)
            )
        )
    configuration = packing_plan.find_best_configuration(
        prices, np.arange(1, len(prices))
    )
    assert (
        sum(configuration) <= len(item_prices)
        and prices[list(configuration)].sum() == best_values[-1]
    )


@settings(deadline=None, max_examples=15)
@given(
    st.dictionaries(
        st.integers(1, 64), st.integers(1, 5) | st.integers(1, 10**11), max_size=4
    )
)
def test_plan_has_exactly_one_slot_per_piece(histogram):
    slot_counts = Counter()
    for configuration, num_sequences in packing_plan.plan_sequences(
        histogram, 64
    ).items():
        assert 0 < sum(configuration) <= 64
        for length in configuration:
            slot_counts[length] += num_sequences
    assert slot_counts == histogram


def test_plan_is_optimal_on_best_fit_decreasing_worst_case():
    assert (
        sum(
            packing_plan.plan_sequences(
                {51: 600, 27: 600, 26: 600, 23: 1200}, 100
            ).values()
        )
        == 900
    )


def test_packs_generated_documents_into_near_minimal_sequence_count(spark, data_dir):
    expected = [
        (doc_id, piece, piece * 4096, len(ids) // 4, zlib.crc32(ids))
        for doc_id, text in connect(data_dir)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
        for piece, ids in enumerate(tokenize_into_chunks(text, 4096))
    ]
    placements = collect_rows(queries.packed_pieces(spark, data_dir))
    assert sorted(row[:5] for row in placements) == sorted(expected)
    num_sequences = count_gapless_sequences(
        [(*row[5:], row[3]) for row in placements], 4096
    )
    assert num_sequences <= math.ceil(sum(row[3] for row in placements) / 4096) + 1


def test_sequences_preserve_all_pieces_of_edge_case_and_duplicate_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "a " * 15),
        (4, "a " * 16),
        (5, generate_text(0, 3000)),
    ]
    rows += [(6, "b c")] * 40
    docs_df = table(spark, rows, "doc_id long, text string", clashing="length offset")
    placements_df = packing.place_pieces(
        scratch.save(packing.tokenize_into_pieces(docs_df, tokenizer_file(), 16, 1)), 16
    )
    unpacked = Counter()
    for _, ids, doc_ids, offsets in collect_rows(
        packing.assemble_sequences(placements_df)
    ):
        assert len(ids) <= 4 * 16
        unpacked.update(
            zip(
                doc_ids,
                (
                    part.tobytes()
                    for part in np.split(np.frombuffer(ids, "<u4"), offsets[1:])
                ),
            )
        )
    assert unpacked == Counter(
        (doc_id, ids) for doc_id, text in rows for ids in tokenize_into_chunks(text, 16)
    )


def test_ordered_packing_approximately_preserves_order_without_extra_sequences(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "_SEQUENCES_AT_ONCE", 7)
    lengths = (
        np.random.default_rng(0)
        .choice([64, 64, 64, 50, 33, 21, 9, 5, 2], 9000)
        .tolist()
    )
    rows = [(-i, 0, length, i) for i, length in enumerate(lengths)]
    pieces_df = table(spark, rows, "doc_id long, piece int, length long, order long")
    placements = collect_rows(packing.place_in_order(pieces_df, 64))
    assert sorted(row[:4] for row in placements) == sorted(rows)
    num_sequences = count_gapless_sequences(
        [(*row[4:], row[2]) for row in placements], 64
    )
    assert num_sequences == sum(
        packing_plan.plan_sequences(Counter(lengths), 64).values()
    )
    assert (
        max(abs(row[3] / len(rows) - row[4] / num_sequences) for row in placements)
        < 0.06
    )


def test_ordered_packing_handles_ties_nulls_and_duplicates_and_preserves_columns(spark):
    rows = [
        (None, 0, 8, None),
        *[(1, 0, 4, 5)] * 6,
        (2, 0, 8, 5),
        (2, 1, 8, 5),
        (0, 0, 8, 6),
    ]
    pieces_df = table(
        spark,
        rows,
        "doc_id long, piece int, length long, order long",
        clashing="rank row offset",
    )
    placements = packing.place_in_order(pieces_df, 8).orderBy("sequence_id").collect()
    assert (
        count_gapless_sequences(
            [(row.sequence_id, row.offset, row.length) for row in placements], 8
        )
        == 7
    )
    assert [(row.doc_id, row.piece) for row in placements if row.length == 8] == [
        (None, 0),
        (2, 0),
        (2, 1),
        (0, 0),
    ]
    assert Counter(row[:6] for row in placements) == Counter(
        (*row, "my rank", "my row") for row in rows
    )


def test_curriculum_manifest_follows_stored_document_order(spark):
    docs_df = spark.range(40).select(
        F.col("id").alias("doc_id"), F.lit("a " * 3000).alias("text")
    )
    manifest_df = queries.build_curriculum_manifest(
        scratch.save(docs_df.orderBy(F.desc("doc_id")))
    )
    assert sorted(collect_rows(manifest_df.select("sequence_id", "doc_id"))) == list(
        enumerate(reversed(range(40)))
    )
