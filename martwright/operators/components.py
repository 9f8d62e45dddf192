"""Connected components of a graph given as an edge list.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): edges are redirected towards smaller
ids until every component is a star rooted at its smallest id. The number of iterations is logarithmic in the length
of the longest path, and no iteration increases the edge count.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright import scratch
from martwright.operators.joins import skew_join
from martwright.scratch import Scratch


def _to_star_edges(links: pa.Table) -> pa.Table:
    """Compute the components of ``links`` in memory, connecting each node directly to its component's smallest id."""
    ids = pc.unique(
        pa.chunked_array(links["node"].chunks + links["root"].chunks)
    ).sort()
    left, right = (
        pc.index_in(links[endpoint], ids).to_numpy() for endpoint in ("node", "root")
    )
    roots = np.arange(len(ids))
    while not np.array_equal(roots[left], roots[right]):
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(ids)))
    return pa.table({"node": ids.take(non_roots), "root": ids.take(roots[non_roots])})


def _contract_chunks(
    batches: Iterable[pa.RecordBatch], chunk_links: int
) -> Iterator[pa.RecordBatch]:
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= chunk_links:
            yield from _to_star_edges(pa.Table.from_batches(chunk)).to_batches()
            chunk = []
    if chunk:
        yield from _to_star_edges(pa.Table.from_batches(chunk)).to_batches()


def _contract_edges(links: DataFrame, chunk_links: int) -> DataFrame:
    """Contract each chunk of edges locally. This only saves iterations; small graphs converge in this step alone."""
    return links.hint("rebalance", "root").mapInArrow(
        partial(_contract_chunks, chunk_links=chunk_links), links.schema
    )


def _with_smallest_neighbour(links: DataFrame, endpoint: str) -> DataFrame:
    """Add the smallest neighbour of each edge's ``endpoint``, or null if it has no neighbour smaller than itself."""
    min_neighbours = (
        links.groupBy("node")
        .agg(F.min("root").alias("smallest"))
        .withColumnRenamed("node", endpoint)
    )
    return skew_join(links, min_neighbours, endpoint, "left")


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each edge from its smaller endpoint to that endpoint's smallest neighbour."""
    return _with_smallest_neighbour(links, "root").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Keep only each node's edge to its smallest neighbour, and connect its other smaller neighbours to that one."""
    node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        _with_smallest_neighbour(links, "node")
        .select(node, "smallest")
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller id has degree 1."""
    endpoints = links.unpivot([], ["node", "root"], "end", "id")
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("links"), F.max(F.col("end") == "node").alias("has_root")
    )
    return degrees.where(F.col("has_root") & (F.col("links") > 1)).isEmpty()


def connected_components(pairs: DataFrame, chunk_links: int = 1_000_000) -> DataFrame:
    """Return ``node`` and ``root`` for every non-root node, where ``root`` is the smallest id in its component.

    ``pairs`` has two id columns. A task holds about ``chunk_links`` edges at a time, regardless of component size.
    """
    id_cols = pairs.columns
    links = pairs.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("root")
    ).where("node != root")
    with Scratch(pairs.sparkSession) as staging:
        while True:
            links = staging.save(_contract_edges(links, chunk_links))
            if _is_star_forest(links):
                return scratch.save(links)
            links = _small_star(staging.save(_large_star(links)))
