"""Approximate nearest neighbour search by cosine similarity, using one HNSW graph per shard.

Based on the hierarchical navigable small world graphs of Malkov and Yashunin (2018). Nodes are numbered in random order
and each layer holds a prefix of them, so a graph is stored as one flat adjacency array, layer by layer, with a fixed
number of slots per node. Searches and insertions are batched and vectorized with numpy.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.vector_shards import (
    Arrays,
    Matches,
    build_shards,
    is_finite,
    search_shards,
)
from martwright.llm.words import Ragged

_NO_NODE = -1
_INSERT_BATCH_SIZE = 256
_EXPANSION_BATCH_SIZE = 4
# Small enough that the vectors gathered for one product fit in the CPU cache.
_VECTOR_BATCH_SIZE = 2048
_PRUNE_BATCH_SIZE = 256
# Sentinel that sorts last in a beam: infinite distance, no node, and the unexpanded flag cleared.
_EMPTY_BEAM_ENTRY = np.int64(np.float32(np.inf).view(np.int32)) << 32


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Return unit vectors in double precision. Scaling first avoids underflow and overflow on extreme components."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(float)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _select_nearest(
    count: int, similarities: np.ndarray, *arrays: np.ndarray
) -> list[np.ndarray]:
    """Return the top ``count`` entries of each row, sorted by descending similarity."""
    order = np.argsort(-similarities, axis=1)[:, :count]
    return [
        np.take_along_axis(array, order, axis=1) for array in (similarities, *arrays)
    ]


def _encode_beam_entries(similarities: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack the distance, the node id plus one and an unexpanded flag into an int64, so a plain sort orders a beam."""
    distances = np.maximum(1 - similarities, 0).view(np.int32).astype(np.int64)
    return distances << 32 | (nodes + 1) << 1 | 1


def _decode_beam_nodes(entries: np.ndarray) -> np.ndarray:
    return (entries.astype(np.int32) >> 1) - 1


def _to_padded_matrix(
    rows: np.ndarray, values: np.ndarray, row_count: int, padding: int
) -> np.ndarray:
    """Build a padded matrix from values and their row indices. ``rows`` must be sorted in ascending order."""
    counts = np.bincount(rows, minlength=row_count)
    matrix = np.full((row_count, counts.max(initial=1)), padding, values.dtype)
    matrix[np.arange(matrix.shape[1]) < counts[:, None]] = values
    return matrix


class HnswGraph:
    """``layers[0]`` holds all nodes. Row ``i`` of a layer lists the neighbours of node ``i``, padded with -1."""

    def __init__(
        self, points: np.ndarray, layer_sizes: np.ndarray, neighbours: np.ndarray
    ):
        self.points = points.astype(np.float32)
        self.layers = np.split(
            neighbours.reshape(layer_sizes.sum(), -1), np.cumsum(layer_sizes)[:-1]
        )

    def _nearness(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        similarities = (self.points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == _NO_NODE, -np.inf, similarities)

    def _paired_nearness(
        self, queries: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the cosine similarity between each ``nodes[i]`` and ``queries[rows[i]]``."""
        similarities = np.empty(len(nodes), np.float32)
        for start in range(0, len(nodes), _VECTOR_BATCH_SIZE):
            batch = slice(start, start + _VECTOR_BATCH_SIZE)
            similarities[batch] = np.einsum(
                "ij,ij->i",
                self.points.take(nodes[batch], 0),
                queries.take(rows[batch], 0),
            )
        return similarities

    def _beam_search(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        width: int,
    ) -> np.ndarray:
        """Return the ``width`` nearest nodes found per query, stopping once none of them has an unvisited neighbour."""
        # Each query has a row of flags, one per node. An extra flag before node 0 marks the padding as visited.
        row_bits = len(layer).bit_length()
        is_unvisited = np.ones(len(queries) << row_bits, bool)
        is_unvisited[:: 1 << row_bits] = False
        beams = np.full((len(queries), width), _EMPTY_BEAM_ENTRY)
        active_rows = np.arange(len(queries))
        frontier = [entry_points[:, :width]]
        while len(active_rows):
            newly_visited = []
            for nodes in frontier:
                flag_indices = (nodes + (active_rows[:, None] << row_bits | 1)).reshape(
                    -1
                )
                newly_visited.append(
                    flag_indices.compress(is_unvisited.take(flag_indices))
                )
                is_unvisited[newly_visited[-1]] = False
            flag_indices = np.sort(np.concatenate(newly_visited))
            rows = flag_indices >> row_bits
            nodes = (flag_indices & (1 << row_bits) - 1) - 1
            candidates = _encode_beam_entries(
                self._paired_nearness(queries, rows, nodes), nodes
            )
            accepted = np.flatnonzero(candidates < beams[:, -1].take(rows))
            new_entries = _to_padded_matrix(
                rows[accepted], candidates[accepted], len(queries), _EMPTY_BEAM_ENTRY
            )
            beam = np.sort(
                np.hstack([beams[active_rows], new_entries[active_rows]]), axis=1
            )[:, :width]

            rows = np.arange(len(active_rows))
            is_unexpanded = beam & 1 == 1
            frontier = []
            is_active = is_unexpanded.any(axis=1)
            for _ in range(min(width, _EXPANSION_BATCH_SIZE)):
                nearest_unexpanded = rows, is_unexpanded.argmax(axis=1)
                is_unexpanded[nearest_unexpanded] = False
                beam[nearest_unexpanded] &= ~1
                frontier.append(
                    layer.take(
                        _decode_beam_nodes(beam[nearest_unexpanded][is_active]), axis=0
                    )
                )
            beams[active_rows] = beam
            active_rows = active_rows[is_active]
        return _decode_beam_nodes(beams)

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Descend greedily from the top layer, then search the bottom one with a beam of ``width`` nodes."""
        queries, entry_points = queries.astype(np.float32), np.zeros(
            (len(queries), 1), np.int32
        )
        for layer in self.layers[:0:-1]:
            entry_points = self._beam_search(layer, queries, entry_points, 1)
        return self._beam_search(self.layers[0], queries, entry_points, width)

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_candidates: int, count: int
    ) -> np.ndarray:
        """Select up to ``count`` neighbours per node, nearest first, using the HNSW diversity heuristic.

        Candidates closer to an already selected neighbour than to the node rank last, but still fill any free slots.
        Otherwise all near-duplicates of a vector would link only to it and, since it cannot link back to them all,
        they would be unreachable.
        """
        selected = np.full((len(nodes), count), _NO_NODE, np.int32)
        sizes = (candidates != _NO_NODE).sum(axis=1)
        candidates = np.sort(candidates, axis=1)
        size_order = np.argsort(sizes)
        # Batch nodes with similar candidate counts so that one hub does not inflate the padding for all the others.
        for start in range(0, len(nodes), _PRUNE_BATCH_SIZE):
            rows = size_order[start : start + _PRUNE_BATCH_SIZE]
            ranked = self._by_preference(
                nodes[rows], candidates[rows, -sizes[rows[-1]] :], max_candidates
            )[:, :count]
            selected[rows, : ranked.shape[1]] = ranked
        return selected

    def _by_preference(
        self, nodes: np.ndarray, candidates: np.ndarray, max_candidates: int
    ) -> np.ndarray:
        scores, candidates = _select_nearest(
            max_candidates, self._nearness(self.points[nodes], candidates), candidates
        )
        # is_compatible[n, i, j]: for node n, candidate j still passes the diversity check if candidate i is selected.
        is_compatible = np.empty((*candidates.shape, candidates.shape[1]), bool)
        batch_size = max(_VECTOR_BATCH_SIZE // candidates.shape[1], 1)
        for start in range(0, len(nodes), batch_size):
            rows = slice(start, start + batch_size)
            points = self.points.take(candidates[rows], axis=0)
            np.less_equal(
                points @ np.ascontiguousarray(points.mT),
                scores[rows, None],
                out=is_compatible[rows],
            )
        is_diverse = candidates != _NO_NODE
        for rank in range(candidates.shape[1] - 1):
            is_diverse[:, rank + 1 :] &= (
                is_compatible[:, rank, rank + 1 :] | ~is_diverse[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(~is_diverse, axis=1, kind="stable"), axis=1
        )

    def _link_back(self, layer: np.ndarray, nodes: np.ndarray) -> None:
        """Add the missing reverse links for the new nodes, pruning any neighbour list that overflows."""
        sources = np.repeat(nodes, layer.shape[1])
        targets = layer[nodes].reshape(-1)
        one_way_links = np.flatnonzero(
            (targets != _NO_NODE) & (layer[targets] != sources[:, None]).all(axis=1)
        )
        one_way_links = one_way_links[np.argsort(targets[one_way_links], kind="stable")]
        to_update, rows = np.unique(targets[one_way_links], return_inverse=True)
        reverse_links = _to_padded_matrix(
            rows, sources[one_way_links], len(to_update), _NO_NODE
        )
        merged = np.sort(np.hstack([layer[to_update], reverse_links]), axis=1)
        slots = layer.shape[1]
        overflows = merged[:, -slots - 1] != _NO_NODE
        layer[to_update] = merged[:, -slots:]
        layer[to_update[overflows]] = self._diverse(
            to_update[overflows], merged[overflows], merged.shape[1], slots
        )

    def insert(self, nodes: np.ndarray, width: int) -> None:
        """Insert a batch of nodes with the same top layer, linking them to their search results and to each other."""
        nearest = np.zeros((len(nodes), 1), np.int32)
        earlier_in_batch = np.where(nodes < nodes[:, None], nodes, _NO_NODE)
        for layer in reversed(self.layers):
            is_in_layer = nodes[0] < len(layer)
            nearest = self._beam_search(
                layer, self.points[nodes], nearest, width if is_in_layer else 1
            )
            if is_in_layer:
                links = layer.shape[1] // 2
                layer[nodes, :links] = self._diverse(
                    nodes, np.hstack([nearest, earlier_in_batch]), width, links
                )
                self._link_back(layer, nodes)


def _build_shard_graph(
    ids: np.ndarray, vectors: np.ndarray, links: int, width: int
) -> Arrays:
    """Build one shard's graph. Duplicate vectors share a node so they cannot fill each other's neighbour lists."""
    unique_vectors, row_to_node = np.unique(vectors, axis=0, return_inverse=True)
    order = np.random.default_rng(0).permutation(len(unique_vectors))
    ids_by_node = Ragged.of_sizes(
        ids[np.argsort(row_to_node, kind="stable")], np.bincount(row_to_node)
    ).take(order)
    layer_sizes = [len(unique_vectors)]
    while layer_sizes[-1] >= links:
        layer_sizes.append(layer_sizes[-1] // links)
    layer_sizes = np.array(layer_sizes, np.int32)
    neighbours = np.full(layer_sizes.sum() * 2 * links, _NO_NODE, np.int32)
    graph = HnswGraph(
        _normalize_vectors(unique_vectors[order]), layer_sizes, neighbours
    )
    n_inserted = 1
    while n_inserted < len(unique_vectors):
        end = min(
            2 * n_inserted,
            n_inserted + _INSERT_BATCH_SIZE,
            layer_sizes[layer_sizes > n_inserted].min(),
        )
        graph.insert(np.arange(n_inserted, end, dtype=np.int32), width)
        n_inserted = end
    return {
        "vec_ids": ids_by_node.values,
        "id_bounds": ids_by_node.bounds,
        "vectors": unique_vectors[order],
        "layer_sizes": layer_sizes,
        "neighbours": neighbours,
    }


def _load_shard_searcher(
    shard: Arrays, width: int
) -> Callable[[np.ndarray, int], Matches]:
    points = _normalize_vectors(shard["vectors"].reshape(-1, shard["dimensions"]))
    graph = HnswGraph(points, shard["layer_sizes"], shard["neighbours"])
    ids_by_node = Ragged(shard["vec_ids"], shard["id_bounds"])
    position_in_node = (
        np.arange(len(ids_by_node.values)) - ids_by_node.bounds[ids_by_node.owners]
    )

    def search_shard(queries: np.ndarray, count: int) -> Matches:
        unit_queries = _normalize_vectors(queries)
        beam = graph.search(unit_queries, max(width, count))
        scores = np.stack(
            [
                (points[nodes] * query).sum(axis=1)
                for query, nodes in zip(unit_queries, beam)
            ]
        )
        query_indices, slots = np.nonzero(beam != _NO_NODE)
        ids = ids_by_node.where(position_in_node < count).take(
            beam[query_indices, slots]
        )
        return (
            query_indices[ids.owners],
            ids.values,
            scores[query_indices, slots].clip(-1, 1)[ids.owners],
        )

    return search_shard


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_valid_vector = is_finite(F.col("embedding")) & F.exists(
        "embedding", lambda component: component != 0
    )
    return vectors.select(F.col("vec_id").cast("long"), "embedding").where(
        F.isnotnull("vec_id") & is_valid_vector
    )


def build_index(
    vectors: DataFrame, shard_rows: int = 16_384, links: int = 24, width: int = 96
) -> DataFrame:
    """Build an HNSW graph per shard of ``vec_id`` and ``embedding``, as rows that can be stored and reused.

    A new node gets up to ``links`` neighbours from the ``width`` nearest found; reverse links can double that number.
    Rows with a null id are dropped, as are vectors that are null, empty, zero or have a null or non-finite component.
    Duplicate rows count once, and other columns are ignored.
    """
    if links < 2:
        raise ValueError("A node needs at least 2 links.")
    vector_type = vectors.schema["embedding"].dataType.simpleString()
    schema = (
        f"vec_ids array<long>, id_bounds array<long>, vectors {vector_type}, "
        "layer_sizes array<int>, neighbours array<int>"
    )
    return build_shards(
        _filter_valid_vectors(vectors),
        partial(_build_shard_graph, links=links, width=width),
        schema,
        shard_rows,
    )


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    width: int = 160,
    block_rows: int = 65_536,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and the exact cosine ``score`` of the top ``k`` rows found per query.

    ``queries`` has the same columns as the indexed table and is filtered the same way. A query never matches its own id
    or a vector of a different dimension, and ties go to the smaller id. A wider beam improves recall but is slower.
    """
    return search_shards(
        index,
        _filter_valid_vectors(queries),
        partial(_load_shard_searcher, width=width),
        "double",
        k,
        block_rows,
    )
