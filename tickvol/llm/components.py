"""Connected components of a graph stored as an edge table."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvol.llm.tasks import Columns, map_groups, materialize, materialize_with_cleanup

EDGE_SCHEMA = "high bigint, low bigint"
EDGES_PER_TASK = 500_000


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, component_id`` for every non-root node. A component's root and id is its smallest node.

    ``links`` is an edge table with two columns of node ids. It is first split into bounded partitions, each reduced
    to stars within a task. These are merged by the large-star and small-star steps of Kiveris et al., "Connected
    components in MapReduce and beyond" (2014). Both steps use only aggregations and joins, so a node's adjacency
    list is never collected in one place.
    """
    return materialize_with_cleanup(
        links.sparkSession, lambda: _contract_graph(links, links_per_task), "components"
    )


def _contract_graph(links: DataFrame, links_per_task: int) -> DataFrame:
    endpoints = F.greatest(*links.columns).alias("high"), F.least(*links.columns).alias(
        "low"
    )
    links = materialize(links.select(*endpoints).where("high != low"), "links")
    partition_id = F.pmod(
        F.xxhash64("high", "low"), F.lit(math.ceil(links.count() / links_per_task) or 1)
    )
    links = materialize(
        map_groups(
            links.withColumn("part", partition_id),
            ["part"],
            _reduce_partition,
            EDGE_SCHEMA,
        ),
        "stars",
    )
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)), "stars")
    return links.toDF("node", "component_id")


def with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the ``component_id`` of each node in ``node_col``. An isolated node gets its own id."""
    joined = df.join(components.withColumnRenamed("node", node_col), node_col, "left")
    return joined.withColumn("component_id", F.coalesce("component_id", node_col))


def star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a star forest, with one edge from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    return nodes[non_roots], nodes[parent[non_roots]]


def _reduce_partition(links: pa.RecordBatch) -> Columns:
    return star_edges(links["high"].to_numpy(), links["low"].to_numpy())


def _min_neighbours(links: DataFrame, node_col: str) -> DataFrame:
    return materialize(
        links.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("least")),
        "least-neighbours",
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined = links.join(_min_neighbours(links, "low"), "low", "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(links, "high")
    reconnected = (
        links.join(min_neighbours, "high").where("low != least").select("low", "least")
    )
    return min_neighbours.union(reconnected).toDF("high", "low").distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = links.selectExpr(
        "inline(array(struct(high AS node, 1 AS down), struct(low AS node, 0 AS down)))"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("max(down) = 1 AND count(*) > 1 AS tangled"))
        .where("tangled")
        .isEmpty()
    )
