"""Connected components of large graphs.

A graph that is too large for one task is shrunk by randomised contraction (Bögeholz, Brand and
Todor, "In-database connected component analysis", ICDE 2020): every node is merged into the neighbour
with the lowest hash. Each iteration takes one aggregation and two joins, and is expected to remove a
constant fraction of the nodes regardless of topology, so long chains and hubs both converge quickly.
Once every contracted graph fits in a single task, its components are computed in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from streetdues.operators.joins import salted_join
from streetdues.sources.scratch import materialize, materialize_to_parquet
from streetdues.sources.shipping import distribute_package

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame,
    source_col: str,
    target_col: str,
    graph_keys: Sequence[str] = (),
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Label each node of an undirected graph with the smallest node in its connected component.

    Edges with different ``graph_keys`` belong to separate graphs. Keys and nodes must be non-null. A
    node with only a self-loop forms its own component. The result contains the graph keys,
    ``Node`` and ``Component``.
    """
    keys = list(graph_keys)
    current_edges = materialize(
        _canonicalize_edges(edges, keys, source_col, target_col)
    )
    contractions = []
    while _exceeds_edge_limit(current_edges, keys, edges_per_task):
        leaders = materialize_to_parquet(
            _choose_leaders(current_edges, keys, seed=len(contractions))
        )
        current_edges = materialize_to_parquet(
            _contract_edges(current_edges, leaders, keys)
        )
        contractions.append(leaders)

    labels = _label_small_graphs(current_edges, keys)
    for leaders in reversed(contractions):
        labels = materialize_to_parquet(_propagate_labels(leaders, labels, keys))
    return _relabel_by_smallest(labels, keys) if contractions else labels


def _canonicalize_edges(
    edges: DataFrame, keys: list[str], source_col: str, target_col: str
) -> DataFrame:
    return edges.select(
        *keys,
        least(source_col, target_col).alias("Low"),
        greatest(source_col, target_col).alias("High"),
    ).distinct()


def _exceeds_edge_limit(edges: DataFrame, keys: list[str], limit: int) -> bool:
    return not edges.groupBy(*keys).count().filter(col("count") > limit).isEmpty()


def _choose_leaders(edges: DataFrame, keys: list[str], seed: int) -> DataFrame:
    """Choose each node's leader: the node with the lowest hash among itself and its neighbours."""

    def build_sort_key(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("Draw"), col(endpoint).alias("Node")
        )

    min_endpoint = least(build_sort_key("Low"), build_sort_key("High")).alias("Winner")
    return (
        edges.select(*keys, min_endpoint, explode(array("Low", "High")).alias("Node"))
        .groupBy(*keys, "Node")
        .agg(F.min("Winner")["Node"].alias("Leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame, keys: list[str]) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    joined = edges
    for endpoint in ("Low", "High"):
        endpoint_leaders = leaders.withColumnsRenamed(
            {"Node": endpoint, "Leader": f"{endpoint}Leader"}
        )
        joined = salted_join(
            joined, endpoint_leaders, [*keys, endpoint], ["Low", "High"], census=edges
        )
    return _canonicalize_edges(
        joined.filter("LowLeader != HighLeader"), keys, "LowLeader", "HighLeader"
    )


def _propagate_labels(
    leaders: DataFrame, labels: DataFrame, keys: list[str]
) -> DataFrame:
    """Assign each node its leader's label. A leader with no remaining edges is its own label."""
    leader_labels = labels.withColumnRenamed("Node", "Leader")
    return salted_join(
        leaders, leader_labels, [*keys, "Leader"], ["Node"], "left"
    ).select(*keys, "Node", coalesce("Component", "Leader").alias("Component"))


def _relabel_by_smallest(labels: DataFrame, keys: list[str]) -> DataFrame:
    min_nodes = labels.groupBy(*keys, "Component").agg(F.min("Node").alias("Smallest"))
    return salted_join(labels, min_nodes, [*keys, "Component"], ["Node"]).select(
        *keys, "Node", col("Smallest").alias("Component")
    )


def label_components_in_memory(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label the components of zero-indexed nodes in memory, using min-root hooking and pointer jumping."""
    root = np.arange(n_nodes)
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    return root


def _label_small_graphs(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Label each graph's components in memory. The caller must check that each graph fits in one task."""

    def label_graph(graph):
        endpoints = pa.chunked_array(graph["Low"].chunks + graph["High"].chunks)
        nodes = pc.unique(endpoints).sort()
        root = label_components_in_memory(
            len(nodes), *np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
        )
        key_arrays = {key: pa.repeat(graph[key][0], len(nodes)) for key in keys}
        return pa.table({**key_arrays, "Node": nodes, "Component": nodes.take(root)})

    distribute_package(edges.sparkSession)
    schema = edges.selectExpr(*keys, "Low AS Node", "Low AS Component").schema
    return edges.groupBy(*keys).applyInArrow(label_graph, schema)
