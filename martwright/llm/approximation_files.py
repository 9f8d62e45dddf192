"""Exact top-k inner product search over integer vectors, using one vector-approximation file (VA-file) per shard.

Based on Weber, Schek and Blott (1998). Each dimension is quantized into cells, and a vector is approximated by its
cell indices. Scanning the cells gives lower and upper bounds on every distance (the negated inner product). Exact
vectors are then read in lower-bound order until no remaining candidate can beat or tie the k-th result.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.vector_shards import (
    Arrays,
    Matches,
    build_shards,
    is_finite,
    search_shards,
)

_FILE_COLUMNS = "vec_ids array<long>, cells array<byte>, cell_lows array<long>, cell_highs array<long>, vectors array<long>"
# The inner product of two vectors whose squared norms are below this limit fits in 64 bits.
_LARGEST_SQUARED_LENGTH = 9e18


def fixed_point(vector: Column, scale: float) -> Column:
    """Multiply each component by ``scale`` and floor it. Non-finite or overflowing components become null."""
    scaled = F.transform(vector, lambda component: component.cast("double") * scale)
    return F.transform(
        scaled, lambda component: F.when(F.abs(component) < 2.0**63, F.floor(component))
    )


def _quantize_vectors(
    ids: np.ndarray, vectors: np.ndarray, cells_per_dimension: int
) -> Arrays:
    """Quantize each dimension, averaging equal-frequency and equal-width boundaries to keep outer cells narrow."""
    fractions = np.arange(1, cells_per_dimension) / cells_per_dimension
    mins = vectors.min(axis=0)
    maxs = vectors.max(axis=0)
    cells = np.zeros(vectors.shape, np.int8)
    lows, highs = (
        np.repeat(bounds[:, None], cells_per_dimension, axis=1)
        for bounds in (maxs, mins)
    )
    for dimension, values in enumerate(vectors.T):
        boundaries = (
            np.quantile(values, fractions)
            + mins[dimension]
            + fractions * (maxs[dimension] - mins[dimension])
        ) / 2
        cells[:, dimension] = np.searchsorted(boundaries, values)
        np.minimum.at(lows[dimension], cells[:, dimension], values)
        np.maximum.at(highs[dimension], cells[:, dimension], values)
    return {
        "vec_ids": ids,
        "cells": cells,
        "cell_lows": lows,
        "cell_highs": highs,
        "vectors": vectors,
    }


def _read_until_certain(
    vectors: np.ndarray,
    query: np.ndarray,
    lower_bounds: np.ndarray,
    upper_bounds: np.ndarray,
    count: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Score candidates until the top ``count`` and all ties are known. Return the scored row indices and scores."""
    candidates = np.flatnonzero(
        upper_bounds >= np.partition(lower_bounds, -count)[-count]
    )
    candidates = candidates[np.argsort(-upper_bounds[candidates])]
    scores = vectors[candidates[:count]] @ query
    while (
        len(scores) < len(candidates)
        and upper_bounds[candidates[len(scores)]]
        >= np.partition(scores, -count)[-count]
    ):
        scores = np.append(
            scores, vectors[candidates[len(scores) : 2 * len(scores)]] @ query
        )
    return candidates[: len(scores)], scores


def _load_shard_searcher(shard: Arrays) -> Callable[[np.ndarray, int], Matches]:
    ids = shard["vec_ids"]
    dimensions = shard["dimensions"]
    vectors = shard["vectors"].reshape(len(ids), dimensions)
    cell_offsets = np.arange(dimensions) * (
        len(shard["cell_lows"]) // max(dimensions, 1)
    )
    cells = shard["cells"].reshape(vectors.shape) + cell_offsets
    lows = shard["cell_lows"][cells]
    highs = shard["cell_highs"][cells]
    centres = (lows + highs) / 2
    # Pad the cells by more than the worst-case floating-point rounding error in the bounds.
    radii = (highs - lows) / 2 + (np.abs(lows) + np.abs(highs)) * (
        dimensions + 2
    ) * np.finfo(float).eps

    def search(queries: np.ndarray, count: int) -> Matches:
        count = min(count, len(ids))
        estimates = queries.astype(float) @ centres.T
        margins = np.abs(queries).astype(float) @ radii.T
        top_ids, top_scores = np.zeros((2, len(queries), count), np.int64)
        for query_idx, (query, estimate, margin) in enumerate(
            zip(queries, estimates, margins)
        ):
            rows, scores = _read_until_certain(
                vectors, query, estimate - margin, estimate + margin, count
            )
            top_indices = np.lexsort((ids[rows], -scores))[:count]
            top_ids[query_idx], top_scores[query_idx] = (
                ids[rows[top_indices]],
                scores[top_indices],
            )
        return (
            np.repeat(np.arange(len(queries)), count),
            top_ids.reshape(-1),
            top_scores.reshape(-1),
        )

    return search


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    if vectors.schema["embedding"].dataType.elementType.typeName() not in (
        "byte",
        "short",
        "integer",
        "long",
    ):
        raise ValueError("The vectors must hold whole numbers; see fixed_point.")
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, component: acc + F.pow(component, 2)
    )
    is_valid = (
        F.isnotnull("vec_id")
        & is_finite(F.col("embedding"))
        & (squared_norm < _LARGEST_SQUARED_LENGTH)
    )
    return vectors.where(is_valid).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<long>")
    )


def build_index(
    vectors: DataFrame, shard_rows: int = 16_384, bits: int = 5
) -> DataFrame:
    """Build a VA-file with ``bits`` per component for each shard of ``vec_id`` and ``embedding``, as storable rows.

    Drops rows with a null id, a null vector or component, or a norm large enough for a score to overflow 64 bits.
    Rows are deduplicated, and other columns are ignored.
    """
    if not 1 <= bits <= 7:
        raise ValueError("A cell number has 1 to 7 bits.")
    quantize = partial(_quantize_vectors, cells_per_dimension=2**bits)
    return build_shards(
        _filter_valid_vectors(vectors), quantize, _FILE_COLUMNS, shard_rows
    )


def top_k(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int = 65_536
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` highest inner products per query.

    ``queries`` has the same schema and filtering rules as the indexed table. A query never matches its own id or a
    vector of a different dimension, and ties go to the smaller id. Zero and empty vectors score 0.
    """
    return search_shards(
        index,
        _filter_valid_vectors(queries),
        _load_shard_searcher,
        "long",
        k,
        block_rows,
    )
