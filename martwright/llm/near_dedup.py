"""Find near-duplicate documents using shingle sketches, LSH banding, exact verification and connected components.

Candidate pairs are never materialized. Documents with identical shingle sets are deduplicated first. Each LSH bucket's
leader is its minimum id, and buckets with the same leader form a candidate group, so a text is shuffled once per
candidate group instead of once per band. A task compares the members that share a bucket and are not yet known to be
connected, and returns only the edges of a spanning forest. A candidate group too large for one task is split into
blocks, which are compared in tiles. The first pass compares each block internally and with the leader; the second
compares two blocks only if they still contain documents from different components. Before the second pass, texts that
only share a long passage are pruned by counting the shingles unique to each.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright import scratch
from martwright.llm.similarity_sketch import (
    compute_band_keys,
    hash_uint64,
    build_shingle_sets,
)
from martwright.llm.words import Ragged, chunk_slices
from martwright.operators.components import connected_components
from martwright.operators.joins import skew_join
from martwright.scratch import Scratch

_SIGNATURE = "doc_id long, n_shingles long, n_bytes long, set_hash long, set_check long, keys array<long>"
_SET = ["set_hash", "set_check"]
# Added to each text's size to bound the number of documents per block when texts are short.
_DOCUMENT_OVERHEAD_BYTES = 8192
# At this many blocks or more, counting a candidate group's shingles is cheaper than comparing its blocks pairwise.
_BLOCKS_WORTH_THINNING = 16


@dataclass(frozen=True)
class Likeness:
    """Documents match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    With the default bands, the LSH false negative rate is 5 in a million at exactly 80% similarity and 6 in a billion
    at 85%. ``block_bytes`` limits how much text a task compares at once and does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    rows_per_band: int = 6
    block_bytes: int = 2 * 1024 * 1024

    def __post_init__(self):
        if not (
            self.shingle_words > 0
            and 0 < self.percent <= 100
            and 0 < self.bands < 64
            and self.rows_per_band > 0
        ):
            raise ValueError(
                f"{self} needs positive values, at most 100 percent and at most 63 bands."
            )


def _compute_signature_batches(
    batches: Iterable[pa.RecordBatch], likeness: Likeness
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            texts = batch["text"][chunk]
            shingle_sets = build_shingle_sets(texts, likeness.shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk],
                    "n_shingles": shingle_sets.sizes,
                    "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                    "set_hash": shingle_sets.sums(
                        hash_uint64(shingle_sets.values, -1)
                    ).view(np.int64),
                    "set_check": shingle_sets.sums(
                        hash_uint64(shingle_sets.values, -2)
                    ).view(np.int64),
                    "keys": compute_band_keys(
                        shingle_sets, likeness.bands, likeness.rows_per_band
                    ).to_arrow(),
                }
            )


def compute_signatures(docs: DataFrame, likeness: Likeness) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``n_bytes``, 128-bit shingle set hash and LSH bucket ``keys``."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_compute_signature_batches, likeness=likeness), _SIGNATURE
    )


def _explode_band_keys(signatures: DataFrame) -> DataFrame:
    return signatures.select(
        "doc_id", "n_bytes", F.posexplode("keys").alias("band", "key")
    )


def _build_candidate_groups(
    signatures: DataFrame, block_bytes: int, workspace: Scratch
) -> DataFrame:
    """Return each member's ``leader``, bitmask of shared ``bands``, ``load`` and its group's number of ``blocks``."""
    band_keys = _explode_band_keys(signatures)
    buckets = band_keys.groupBy("key").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    shared_buckets = workspace.save(buckets.where("leader < last").drop("last"))
    load = F.least(
        (F.max("n_bytes") + _DOCUMENT_OVERHEAD_BYTES) / block_bytes, F.lit(1.0)
    )
    members = workspace.save(
        skew_join(band_keys, shared_buckets, "key")
        .where("doc_id != leader")
        .groupBy("leader", "doc_id")
        .agg(F.expr("bit_or(shiftleft(1L, band)) AS bands"), load.alias("load"))
    )
    block_counts = workspace.save(
        members.groupBy("leader").agg(F.ceil(F.sum("load")).alias("blocks"))
    )
    return workspace.save(skew_join(members, block_counts, "leader"))


def _find_tile_edges(tile: pa.Table, likeness: Likeness) -> pa.Table:
    """Return edges that connect the components (``group`` values) of matching documents in a tile."""
    hashed_sets = build_shingle_sets(
        tile["text"].combine_chunks(), likeness.shingle_words
    )
    _, shingle_ids, doc_freqs = np.unique(
        hashed_sets.values, return_inverse=True, return_counts=True
    )
    sets = Ragged(shingle_ids, hashed_sets.bounds)
    sizes = hashed_sets.sizes
    # A shingle that occurs in only one text of the tile cannot be in any intersection.
    max_overlap = sets.sums(doc_freqs[shingle_ids] > 1)
    bands = tile["bands"].to_numpy()
    initial_labels = tile["group"].to_numpy()
    labels = initial_labels.copy()
    in_current_doc = np.zeros(len(doc_freqs), bool)

    def meets_threshold(overlap, size, other_sizes):
        return 100 * overlap >= likeness.percent * (size + other_sizes - overlap)

    candidates = np.flatnonzero(meets_threshold(max_overlap, sizes, max_overlap))
    for i, doc in enumerate(candidates[:-1]):
        others = candidates[i + 1 :]
        others = others[
            (labels[others] != labels[doc]) & (bands[others] & bands[doc] != 0)
        ]
        others = others[
            meets_threshold(
                np.minimum(max_overlap[doc], max_overlap[others]),
                sizes[doc],
                sizes[others],
            )
        ]
        if len(others):
            doc_shingles = shingle_ids[sets.bounds[doc] : sets.bounds[doc + 1]]
            other_sets = sets.take(others)
            in_current_doc[doc_shingles] = True
            matches = others[
                meets_threshold(
                    other_sets.sums(in_current_doc[other_sets.values]),
                    sizes[doc],
                    sizes[others],
                )
            ]
            in_current_doc[doc_shingles] = False
            if len(matches):
                merged_labels = np.append(labels[matches], labels[doc])
                labels[np.isin(labels, merged_labels)] = merged_labels.min()
    changed = labels != initial_labels
    return pa.table({"node": initial_labels[changed], "root": labels[changed]})


def _find_verified_edges(
    assignments: DataFrame, texts: DataFrame, likeness: Likeness
) -> DataFrame:
    """Verify candidates per tile. ``assignments`` has each document's current component (``group``) and ``tiles``."""
    tile_members = assignments.select(
        "doc_id", "leader", F.explode("tiles").alias("tile"), "group", "bands"
    )
    tiles = tile_members.join(texts, "doc_id").groupBy("leader", "tile")
    return tiles.applyInArrow(
        lambda tile: _find_tile_edges(tile, likeness), "node long, root long"
    )


def _assign_within_block_tiles(candidate_groups: DataFrame) -> DataFrame:
    leaders = candidate_groups.selectExpr(
        "leader", "leader AS doc_id", "-1L AS bands", "blocks"
    ).distinct()
    return (
        candidate_groups.select(
            "leader",
            "doc_id",
            "bands",
            F.array(F.pmod(F.xxhash64("doc_id"), "blocks")).alias("tiles"),
        )
        .union(leaders.withColumn("blocks", F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("group", F.col("doc_id"))
    )


def _prune_unmatchable_candidates(
    candidate_groups: DataFrame,
    texts: DataFrame,
    likeness: Likeness,
    workspace: Scratch,
) -> DataFrame:
    """Drop members of the largest candidate groups that have too many unique shingles to match any other member."""
    largest_groups = candidate_groups.where(
        F.col("blocks") >= _BLOCKS_WORTH_THINNING
    ).select("leader", "doc_id")
    if largest_groups.isEmpty():
        return candidate_groups

    def compute_shingles(batch: pa.Array) -> pa.Array:
        shingle_sets = (
            build_shingle_sets(batch[chunk], likeness.shingle_words)
            for chunk in chunk_slices(batch)
        )
        return pa.concat_arrays(
            [
                Ragged(values.view(np.int64), bounds).to_arrow()
                for values, bounds in shingle_sets
            ]
        )

    has_one_text = F.count("*").over(Window.partitionBy("doc_id", "leader")) == 1
    members = largest_groups.join(texts, "doc_id").withColumn(
        "has_one_text", has_one_text
    )
    members = members.withColumn(
        "shingles", F.arrow_udf(compute_shingles, "array<long>")("text")
    )
    size = F.when(F.col("has_one_text"), F.size("shingles"))
    unmatchable = (
        members.select("leader", "doc_id", size.alias("size"), "shingles")
        .select(
            "leader", "doc_id", "size", F.explode_outer("shingles").alias("shingle")
        )
        .groupBy("leader", "shingle")
        .agg(
            F.count("*").alias("holders"),
            F.min("doc_id").alias("doc_id"),
            F.min("size").alias("size"),
        )
        .where("holders = 1")
        .groupBy("leader", "doc_id", "size")
        .count()
        .where(
            100 * (F.col("size") - F.col("count"))
            < likeness.percent * F.col("size").cast("long")
        )
    )
    return candidate_groups.join(
        workspace.save(unmatchable), ["leader", "doc_id"], "left_anti"
    )


def _seats_across_blocks(
    candidate_groups: DataFrame, roots: DataFrame, workspace: Scratch
) -> DataFrame:
    """Assign tiles that compare a candidate group's outliers (members outside its largest component) with all members.

    Outliers and the largest component each get only the blocks they need. Groups without outliers get no tiles.
    """
    members = candidate_groups.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    members = workspace.save(members.withColumn("group", F.coalesce("root", "doc_id")))
    unresolved_groups = workspace.save(
        members.groupBy("leader", "group")
        .agg(F.sum("load").alias("load"))
        .groupBy("leader")
        .agg(
            F.count("*").alias("groups"),
            F.max(F.struct("load", "group"))["group"].alias("largest"),
            F.ceil(F.max("load")).alias("settled_blocks"),
            (F.floor(F.sum("load") - F.max("load")) + 1).alias("stray_blocks"),
        )
        .where("groups > 1")
    )
    # Outlier blocks use negative ids.
    is_outlier = F.col("group") != F.col("largest")
    doc_hash = F.xxhash64("doc_id")
    block_id = F.when(is_outlier, -1 - F.pmod(doc_hash, "stray_blocks")).otherwise(
        F.pmod(doc_hash, "settled_blocks")
    )
    paired_blocks = F.sequence(
        -F.col("stray_blocks"),
        F.when(is_outlier, F.col("settled_blocks") - 1).otherwise(-1),
    )

    def compute_tile_id(other_block_id: Column) -> Column:
        return F.xxhash64(
            F.least(block_id, other_block_id), F.greatest(block_id, other_block_id)
        )

    unresolved_members = skew_join(members, unresolved_groups, "leader")
    return unresolved_members.select(
        "leader",
        "doc_id",
        "bands",
        F.transform(paired_blocks, compute_tile_id).alias("tiles"),
        "group",
    )


def _find_component_roots(
    docs: DataFrame, signatures: DataFrame, likeness: Likeness, workspace: Scratch
) -> DataFrame:
    """Return the ``doc_id`` and component ``root`` of every document connected to one with a smaller id."""
    signatures = signatures.where("doc_id IS NOT NULL AND n_shingles > 0")
    distinct_sets = workspace.save(
        signatures.groupBy(*_SET, "keys").agg(
            F.min("doc_id").alias("doc_id"),
            F.max("n_bytes").alias("n_bytes"),
            F.count("*").alias("copies"),
        )
    )
    canonical_docs = workspace.save(
        distinct_sets.where("copies > 1").select(*_SET, F.col("doc_id").alias("root"))
    )
    exact_edges = skew_join(
        signatures.select("doc_id", *_SET), canonical_docs, _SET
    ).select("doc_id", "root")

    candidate_groups = _build_candidate_groups(
        distinct_sets, likeness.block_bytes, workspace
    )
    candidate_ids = workspace.save(
        candidate_groups.select(
            F.explode(F.array("leader", "doc_id")).alias("doc_id")
        ).distinct()
    )
    # Use a shuffle hash join to avoid sorting the texts.
    texts = workspace.save(
        docs.select("doc_id", "text").join(
            candidate_ids.hint("shuffle_hash"), "doc_id", "left_semi"
        )
    )
    edges = workspace.save(
        _find_verified_edges(
            _assign_within_block_tiles(candidate_groups), texts, likeness
        )
    )
    roots = connected_components(edges.union(exact_edges))
    multi_block_groups = candidate_groups.where("blocks > 1")
    if not multi_block_groups.isEmpty():
        assignments = _seats_across_blocks(
            _prune_unmatchable_candidates(
                multi_block_groups, texts, likeness, workspace
            ),
            roots,
            workspace,
        )
        edges = workspace.save(_find_verified_edges(assignments, texts, likeness))
        roots = roots if edges.isEmpty() else connected_components(roots.union(edges))
    return roots.withColumnRenamed("node", "doc_id")


def find_duplicate_groups(
    docs: DataFrame, likeness: Likeness = Likeness()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its component) and ``kept``.

    ``docs`` requires an integer ``doc_id`` and ``text``; other columns are ignored. Texts are never truncated.
    Null texts and texts without words match nothing. Rows with a null id also match nothing; they are kept and have no
    component. Rows that share an id are treated as one document, which can match through any of its texts.
    """
    with Scratch(docs.sparkSession) as workspace:
        signatures = workspace.save(compute_signatures(docs, likeness))
        shingle_counts = scratch.save(signatures.select("doc_id", "n_shingles"))
        roots = _find_component_roots(docs, signatures, likeness, workspace)
    return shingle_counts.join(roots, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.isnull("root").alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """Return, unchanged, the rows of ``docs`` that ``find_duplicate_groups`` keeps: the minimum id per component."""
    with Scratch(docs.sparkSession) as workspace:
        duplicates = _find_component_roots(
            docs,
            workspace.save(compute_signatures(docs, likeness)),
            likeness,
            workspace,
        )
    rows = docs.select("doc_id", F.struct("*").alias("document"))
    return rows.join(duplicates.hint("shuffle_hash"), "doc_id", "left_anti").select(
        "document.*"
    )


def find_bucket_leaders(docs: DataFrame, likeness: Likeness) -> DataFrame:
    """Return each ``doc_id`` that is the minimum in all its LSH buckets, for fast, unverified deduplication."""
    leaders = (
        _explode_band_keys(compute_signatures(docs, likeness))
        .groupBy("key")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    return (
        leaders.groupBy("doc_id")
        .count()
        .where(F.col("count") >= likeness.bands)
        .drop("count")
    )
