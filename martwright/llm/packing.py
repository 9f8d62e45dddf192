"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

Only the histogram of piece lengths is collected to the driver. The resulting plan is a slot table whose size does not
depend on the number of pieces, and each piece is matched to a slot by its rank among pieces of the same length. Pieces
of equal length are interchangeable, so that rank can follow a training order without requiring more sequences.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from martwright.llm.numbering import with_row_index
from martwright.llm.packing_plan import Configuration, plan_sequences
from martwright.llm.queues import GroupQueues
from martwright.llm.token_ids import TextEncoder
from martwright.llm.words import Ragged, chunk_slices, concat_ranges
from martwright.session import create_report_df

_PIECE_COLUMNS = "piece int, start long, length long, ids binary"
_SLOT_COLUMNS = "slot_length long, first_rank long, end_rank long, each long, first_sequence long, first_offset long"
_SEQUENCES_AT_ONCE = 4096


def _split_token_batch(
    keys: pa.RecordBatch, tokens: Ragged, capacity: int, end_id: int
) -> pa.RecordBatch:
    ids = Ragged.of_sizes(
        np.insert(tokens.values, tokens.bounds[1:], end_id).astype("<u4"),
        tokens.sizes + 1,
    )
    counts = -(-ids.sizes // capacity)
    doc_idx = np.repeat(np.arange(len(counts)), counts)
    piece_idx = concat_ranges(np.zeros_like(counts), counts)
    lengths = np.minimum(ids.sizes[doc_idx] - piece_idx * capacity, capacity)
    byte_offsets = np.cumulative_sum(
        lengths * ids.values.itemsize, dtype=np.int32, include_initial=True
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids.values)]
    return pa.record_batch(
        {
            **{name: keys[name].take(doc_idx) for name in keys.column_names},
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    order: Column | None = None,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split it into pieces of ``capacity`` tokens; the last may be shorter.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32). A null or empty text yields
    one piece containing only ``end_id``. Each row is a separate document regardless of its ``doc_id``, and other
    columns are ignored. The tokenizer is broadcast, so executors do not need its file. If given, ``order`` is copied to
    each piece as an ``order`` column for ``place_in_order``. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"tokenizer": Tokenizer.from_file(tokenizer_file)}
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = TextEncoder(
                broadcast_state.value["tokenizer"]
            )
        for batch in batches:
            keys = batch.drop_columns(["text"])
            for chunk in chunk_slices(batch["text"]):
                yield _split_token_batch(
                    keys[chunk],
                    broadcast_state.value["encoder"](batch["text"][chunk]),
                    capacity,
                    end_id,
                )

    passthrough_cols = [
        F.col("doc_id").cast("long"),
        *([] if order is None else [order.alias("order")]),
    ]
    texts = docs.select(*passthrough_cols, F.make_valid_utf8("text").alias("text"))
    return texts.mapInArrow(
        tokenize_batches,
        StructType([*texts.drop("text").schema, *StructType.fromDDL(_PIECE_COLUMNS)]),
    )


def _build_slots(spark: SparkSession, plan: Mapping[Configuration, int]) -> DataFrame:
    """Build the slot table: a range of piece ranks per configuration and length, with ``each`` pieces per sequence."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for config, n_sequences in plan.items():
        offset = 0
        for length, per_sequence in Counter(config).items():
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + per_sequence * n_sequences,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += per_sequence * n_sequences
            offset += per_sequence * length
        first_sequence += n_sequences
    return create_report_df(spark, rows, _SLOT_COLUMNS)


def place_pieces(pieces: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Add or replace each piece's zero-based ``sequence_id`` and its ``offset`` in that sequence, without gaps.

    ``pieces`` requires ``doc_id``, ``piece`` and ``length`` and is read twice, so materialize it first. Every row gets
    its own position, including duplicates. The assignment of equal-length pieces depends on ``seed``, not on row order.
    Sequences are numbered by configuration; shuffle them before training, or use ``place_in_order``.
    """
    rows = pieces.select("length", F.struct("*").alias("row"))
    queues = GroupQueues(
        rows, "length", F.lit(1), [F.col("row.doc_id"), F.col("row.piece")], seed
    )
    slots = _build_slots(
        pieces.sparkSession, plan_sequences(dict(queues.totals().collect()), capacity)
    )
    join_condition = F.expr(
        "length = slot_length AND first_rank <= rank AND rank < end_rank"
    )
    placed_row = (
        F.col("row")
        .withField(
            "sequence_id", F.expr("first_sequence + (rank - first_rank) DIV each")
        )
        .withField(
            "offset", F.expr("first_offset + (rank - first_rank) % each * length")
        )
    )
    return (
        queues.with_total_before("rank")
        .join(F.broadcast(slots), join_condition)
        .select(placed_row.alias("row"))
        .select("row.*")
    )


def _interleave_slots(slots: DataFrame) -> DataFrame:
    """Return each position's ``length``, ``sequence_id`` and ``offset``, spreading configurations evenly over the run."""
    chunks = (
        slots.where("first_offset = 0")
        .selectExpr("first_sequence", "(end_rank - first_rank) DIV each AS uses")
        .withColumn(
            "first_use",
            F.explode(
                F.sequence(F.lit(0), F.col("uses") - 1, F.lit(_SEQUENCES_AT_ONCE))
            ),
        )
    )
    n_partitions = int(slots.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    use_idx = F.explode(
        F.sequence(
            "first_use", F.least(F.col("first_use") + _SEQUENCES_AT_ONCE, "uses") - 1
        )
    )
    # Without per-configuration jitter, all single-use configurations would land at the same point in the run.
    jitter = F.xxhash64("first_sequence") / 2.0**64 + 0.5
    sequences = chunks.repartition(
        n_partitions, "first_sequence", "first_use"
    ).withColumn("use", use_idx)
    sequences = sequences.select(
        "first_sequence", ((F.col("use") + jitter) / F.col("uses")).alias("moment")
    )
    sequences = with_row_index(sequences, ["moment", "first_sequence"], "sequence_id")
    offset_expr = "explode(sequence(first_offset, first_offset + (each - 1) * slot_length, slot_length)) AS offset"
    sequence_slots = sequences.join(F.broadcast(slots), "first_sequence")
    return sequence_slots.selectExpr(
        "slot_length AS length", "sequence_id", offset_expr
    )


def place_in_order(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack into the same number of sequences as ``place_pieces``, with ``sequence_id`` following the pieces' ``order``.

    Pieces of each length fill that length's positions in order, so packing preserves a curriculum. As a fraction of
    the run, a piece deviates from its target position by about 1 / sqrt(n), for n pieces of that length, or by more if
    the length is concentrated at one end of the run. Nulls sort first, and ties are broken by ``doc_id`` and
    ``piece``. Both sides of the join are ranked with range sorts, so a dominant length does not cause skew.
    """
    slots = _build_slots(
        pieces.sparkSession,
        plan_sequences(dict(pieces.groupBy("length").count().collect()), capacity),
    )
    positions = with_row_index(
        _interleave_slots(slots), ["length", "sequence_id", "offset"], "rank"
    )
    rows = pieces.select(F.struct("*").alias("row"))
    rows = with_row_index(
        rows, ["row.length", "row.order", "row.doc_id", "row.piece"], "rank"
    )
    placed_row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        rows.join(positions.hint("merge"), "rank")
        .select(placed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets`` in order."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
