"""Connected components for graphs with arbitrarily long paths and high-degree nodes.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which shorten paths geometrically. Before each iteration, tasks
contract the components within each batch of edges locally, which eliminates most iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from tillroll.operators.lookup import Lookup
from tillroll.sources.folders import materialize


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, its component's smallest node.

    Root nodes do not get a row of their own.
    """
    node_cols = edges_df.columns
    edges = edges_df.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    edges = edges.filter(col("node") != col("root"))
    while True:
        edges = materialize(_contract_edges_per_batch(edges).distinct())
        if _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def _build_min_neighbor_lookup(edges: DataFrame, key: str) -> Lookup:
    min_neighbors = edges.groupBy(col("node").alias(key)).agg(
        F.min("root").alias("lowest")
    )
    return Lookup(min_neighbors, [key])


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbor, if smaller."""
    joined = _build_min_neighbor_lookup(edges, "root").attach(edges, "left")
    return joined.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = _build_min_neighbor_lookup(edges, "node").attach(edges)
    return joined.select(node.alias("node"), col("lowest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    endpoints = edges.unpivot([], ["node", "root"], "end", "name")
    degrees = endpoints.groupBy("name").agg(
        count("*").alias("links"), F.max(col("end") == "node").alias("links_down")
    )
    return degrees.filter(col("links_down") & (col("links") > 1)).isEmpty()


def _contract_edges_per_batch(edges: DataFrame) -> DataFrame:
    """Contract each bounded Arrow batch of edges with vectorized hooking and pointer jumping."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = pa.concat_arrays(batch.columns).unique().sort()
            endpoints = np.array(
                [pc.index_in(column, nodes) for column in batch.columns], np.intp
            )
            parents = np.arange(len(nodes))
            while (parents[endpoints[0]] != parents[endpoints[1]]).any():
                low, high = np.sort(parents[endpoints], axis=0)
                np.minimum.at(parents, high, low)
                while (parents[parents] != parents).any():
                    parents = parents[parents]
            contracted = pa.record_batch({"node": nodes, "root": nodes.take(parents)})
            yield contracted.filter(parents != np.arange(len(nodes)))

    return edges.mapInArrow(contract, edges.schema.toNullable())
