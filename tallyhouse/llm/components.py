"""Connected components of graphs over documents or addresses."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, lit, struct, xxhash64

from tallyhouse.llm.tasks import Batches, map_partitions
from tallyhouse.sources.scratch import materialize, materialize_result

EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each non-isolated `node` with its `component`, the smallest node reachable via undirected edges `a`-`b`.

    The graph is contracted with joins: each node merges into the neighbour with the lowest seeded hash.
    This shrinks any graph, including chains and stars, by a constant factor per iteration without collecting
    adjacency lists. Once the edge count is at most `edges_per_task`, a single task finishes in memory.
    """
    return materialize_result(
        _label_components, edges.select("a", "b").filter("a <> b"), edges_per_task
    )


def _label_components(edges: DataFrame, edges_per_task: int) -> DataFrame:
    edges, root_mappings = materialize(edges), []
    while edges.count() > edges_per_task:
        root_mappings.append(
            materialize(_pick_representatives(edges, step=len(root_mappings)))
        )
        edges = materialize(_contract_edges(edges, root_mappings[-1]))

    node_type = edges.schema["a"].dataType.simpleString()
    roots = map_partitions(
        edges.coalesce(1), _local_components, f"node {node_type}, root {node_type}"
    )
    if not root_mappings:
        return roots.toDF("node", "component")
    for root_mapping in reversed(root_mappings):
        joined = root_mapping.join(roots.toDF("root", "final_root"), "root", "left")
        roots = materialize(
            joined.select("node", coalesce("final_root", "root").alias("root"))
        )
    component_ids = materialize(
        roots.groupBy("root").agg(F.min("node").alias("component"))
    )
    return roots.join(component_ids, "root").select("node", "component")


def _pick_representatives(edges: DataFrame, step: int) -> DataFrame:
    endpoints = explode(array("a", "b"))
    neighbours = edges.select(endpoints.alias("node"), "a", "b").select(
        "node", endpoints.alias("neighbour")
    )
    sort_key = struct(xxhash64(lit(step), "neighbour"), "neighbour")
    return neighbours.groupBy("node").agg(F.min(sort_key)["neighbour"].alias("root"))


def _contract_edges(edges: DataFrame, root_mapping: DataFrame) -> DataFrame:
    joined = edges.join(root_mapping.toDF("a", "root_a"), "a").join(
        root_mapping.toDF("b", "root_b"), "b"
    )
    return (
        joined.selectExpr("least(root_a, root_b) AS a", "greatest(root_a, root_b) AS b")
        .filter("a <> b")
        .distinct()
    )


def _local_components(batches: Batches) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Run union-find in memory: link each root to its smallest adjacent root and compress paths until convergence."""
    if not (batches := list(batches)):
        return
    edges = pa.concat_batches(batches)
    nodes = pa.concat_arrays(edges.columns).unique().sort()
    a, b = (pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns)
    roots = np.arange(len(nodes))
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    yield nodes, nodes.take(roots)
