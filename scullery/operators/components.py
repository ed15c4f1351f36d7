"""Compute connected components by iterative graph contraction.

In each iteration, tasks find the components within bounded chunks of edges and pick a leader for each.
A node with several leaders connects them, and those edges form the next, smaller graph. New random
priorities in each iteration shrink the graph geometrically, even along chains, and a high-degree node's
edges can span any number of tasks. The number of tasks scales with each iteration's edge count.
"""

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scullery.operators.joins import salted_join
from scullery.operators.structure import aggregate
from scullery.session import register_pickle_by_value
from scullery.sources.storage import materialize, release

register_pickle_by_value(__name__)

_BATCHES_PER_CHUNK = 50


def connected_components(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = 400_000
) -> DataFrame:
    """Annotate each row of ``nodes`` with its component's minimum node (``least_node``) and ``component_size``.

    ``nodes`` must have a unique, non-null string or integer column ``node``. Each row of ``edges``
    references two nodes in columns ``a`` and ``b``.
    """
    contractions = []
    edges = input_edges = materialize(edges.where("a != b").select("a", "b"), "edges")
    while num_partitions := math.ceil(edges.count() / edges_per_task):
        contractions.append(
            materialize(
                _contract_graph(edges, num_partitions, seed=len(contractions)),
                "contraction",
            )
        )
        edges = (
            contractions[-1]
            .where("parent != leader")
            .selectExpr("parent AS a", "leader AS b")
            .distinct()
        )

    roots = nodes.selectExpr("node", "node AS root").where("false")
    for contraction in reversed(contractions):
        assignments = (
            contraction.where("parent = leader")
            .selectExpr("node", "parent AS root")
            .distinct()
        )
        to_release = [contraction]
        if contraction is not contractions[-1]:
            joined_df = salted_join(
                assignments, roots.toDF("root", "final"), ["root"], ["node"], "left"
            )
            assignments = joined_df.selectExpr("node", "coalesce(final, root) AS root")
            to_release = [contraction, roots]
        roots = materialize(assignments, "roots")
        release(*to_release)
    release(input_edges)

    members = nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    components = aggregate(
        roots, ["root"], least_node=F.min("node"), component_size=F.count("*")
    )
    return salted_join(members, components, ["root"], ["node"], "left").selectExpr(
        *nodes.columns,
        "coalesce(least_node, node) AS least_node",
        "coalesce(component_size, 1) AS component_size",
    )


def _contract_graph(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Return each node with its ``leader`` in every chunk, and the minimum of those leaders as its ``parent``.

    Sorting co-locates adjacent edges and keeps chunk boundaries deterministic across task retries.
    Each window partition holds at most one row per chunk.
    """
    node_type = dict(edges.dtypes)["a"]
    partitioned_edges = (
        edges.repartitionByRange(num_partitions, "a", "b")
        if num_partitions > 1
        else edges.repartition(1)
    )
    local_leaders = (
        partitioned_edges.sortWithinPartitions("a", "b")
        .selectExpr(
            "a",
            "b",
            f"xxhash64({seed}, a) AS a_priority",
            f"xxhash64({seed}, b) AS b_priority",
        )
        .mapInPandas(_find_local_leaders, f"node {node_type}, leader {node_type}")
    )
    return local_leaders.withColumn(
        "parent", F.min("leader").over(Window.partitionBy("node"))
    )


def _find_local_leaders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for chunk in map(pd.concat, batched(batches, _BATCHES_PER_CHUNK)):
        endpoints = np.concatenate([chunk["a"], chunk["b"]])
        priority_order = np.argsort(
            np.concatenate([chunk["a_priority"], chunk["b_priority"]]), kind="stable"
        )
        nodes = pd.Index(endpoints[priority_order]).unique()
        src, dst = nodes.get_indexer(endpoints).reshape(2, -1)
        yield pd.DataFrame(
            {"node": nodes, "leader": nodes[min_reachable_nodes(src, dst, len(nodes))]}
        )


def min_reachable_nodes(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the minimum node id reachable from each node. Ids start at 0 and edges are undirected."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
