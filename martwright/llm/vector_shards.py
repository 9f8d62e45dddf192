"""Shared vector search utilities: index sharding, query batching and top-k merging.

An index has one row of flat arrays per bounded-size shard and vector dimension. Each pair of query block and shard is
searched independently, so neither side is collected or broadcast. Vectors are hash-partitioned into shards by id, so
large numbers of identical vectors do not cause skew.
"""

import math
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

Arrays = Mapping[str, np.ndarray]
# Parallel arrays of query indices within the block, matched vector ids and scores.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]

# Limits the size of a shard or block, so each holds fewer rows when vectors are high-dimensional.
_MAX_COMPONENTS = 4 * 1024 * 1024
_QUERY_BATCH_SIZE = 256


def is_finite(vector: Column) -> Column:
    """Return false if the vector is null or has a null, infinite or NaN component."""
    return F.forall(
        vector, lambda component: F.abs(component.cast("double")) < math.inf
    ).eqNullSafe(True)


def _partition_vectors(
    vectors: DataFrame, target_rows: int, partition_col: str
) -> tuple[DataFrame, int]:
    """Return the vectors with their ``dimensions`` and hash partition id, along with the number of partitions."""
    num_rows, num_components = vectors.agg(
        F.count("*"), F.zeroifnull(F.sum(F.size("embedding")))
    ).first()
    num_partitions = max(
        1,
        math.ceil(num_rows / target_rows),
        math.ceil(num_components / _MAX_COMPONENTS),
    )
    partition = F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")
    return (
        vectors.select(
            partition.alias(partition_col),
            F.size("embedding").alias("dimensions"),
            "vec_id",
            "embedding",
        ),
        num_partitions,
    )


def _to_sorted_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    components = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), components.reshape(
        len(table), table["dimensions"][0].as_py()
    )


def build_shards(
    vectors: DataFrame,
    build_index: Callable[[np.ndarray, np.ndarray], Arrays],
    array_schema: str,
    shard_rows: int,
) -> DataFrame:
    """Return one row per ``shard`` and ``dimensions``, with the result of ``build_index`` on its ids and vectors."""

    def build_row(key: tuple, table: pa.Table) -> pa.Table:
        arrays = build_index(*_to_sorted_arrays(table)).items()
        list_columns = {
            name: pa.ListArray.from_arrays([0, array.size], array.reshape(-1))
            for name, array in arrays
        }
        return pa.table({"shard": [key[0]], "dimensions": [key[1]], **list_columns})

    partitioned, num_shards = _partition_vectors(vectors, shard_rows, "shard")
    by_shard = (
        partitioned.repartitionById(num_shards, "shard")
        .distinct()
        .groupBy("shard", "dimensions")
    )
    return by_shard.applyInArrow(
        build_row, f"shard int, dimensions int, {array_schema}"
    )


def _top_k_indices(matches: Matches, k: int) -> np.ndarray:
    """Return the indices of each query's ``k`` highest scores, breaking ties by ascending id."""
    queries, ids, scores = matches
    order = np.lexsort((ids, -scores, queries))
    return order[
        np.arange(len(order)) - np.searchsorted(queries[order], queries[order]) < k
    ]


def search_shards(
    index: DataFrame,
    queries: DataFrame,
    make_searcher: Callable[[Arrays], Callable[[np.ndarray, int], Matches]],
    score_type: str,
    k: int,
    block_rows: int,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k``, excluding self-matches.

    ``make_searcher`` loads a shard and returns a function that takes query vectors and a count, and finds at least
    that many top matches per query.
    """

    def search_pair(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return pa.table({})
        arrays = {name: shard[name][0].values.to_numpy() for name in array_cols}
        search = make_searcher({**arrays, "dimensions": shard["dimensions"][0].as_py()})
        query_ids, vectors = _to_sorted_arrays(block)
        batches = []
        for start in range(0, len(block), _QUERY_BATCH_SIZE):
            query_indices, ids, scores = search(
                vectors[start : start + _QUERY_BATCH_SIZE], k + 1
            )
            match_query_ids = query_ids[start + query_indices]
            matches = tuple(
                column[match_query_ids != ids]
                for column in (match_query_ids, ids, scores)
            )
            top_k = _top_k_indices(matches, k)
            batches.append(
                pa.record_batch(
                    [column[top_k] for column in matches],
                    ["query_id", "vec_id", "score"],
                )
            )
        return pa.Table.from_batches(batches)

    def replicate_and_group(
        df: DataFrame, replica_col: str, num_replicas: int
    ) -> GroupedData:
        replicated = df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        task_id = (
            F.col("shard").cast("long") * num_blocks + F.col("block")
        ) % num_tasks
        partitioned = replicated.withColumn(
            "task", task_id.cast("int")
        ).repartitionById(num_tasks, "task")
        return partitioned.groupBy("task", "shard", "block", "dimensions")

    array_cols = [name for name, dtype in index.dtypes if dtype.startswith("array")]
    num_shards = index.agg(F.zeroifnull(F.max("shard")) + 1).first()[0]
    queries, num_blocks = _partition_vectors(queries.distinct(), block_rows, "block")
    num_tasks = min(
        num_shards * num_blocks,
        max(
            num_shards, int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ),
    )
    candidates = (
        replicate_and_group(index, "block", num_blocks)
        .cogroup(replicate_and_group(queries, "shard", num_shards))
        .applyInArrow(search_pair, f"query_id long, vec_id long, score {score_type}")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )
