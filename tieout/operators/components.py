"""Connected components of a graph given as an edge list.

The graph is reduced by randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020), which takes a logarithmic number of iterations regardless of graph diameter. Once a count
shows that the remaining edges fit in a single task, union-find computes their components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.operators.sequential import walk_groups
from tieout.operators.skew import HotKeys, join_salted
from tieout.session import get_max_task_rows
from tieout.sources.scratch import materialize, stage


def connected_components(links: DataFrame) -> DataFrame:
    """Given a two-column edge list, label each `node` that has a neighbour with the lowest node in its `component`."""
    links = materialize(_deduplicate_edges(links.toDF("a", "b")))
    contractions = []
    # Stage each iteration, because a checkpoint would keep Spark's size estimates and every iteration multiplies them.
    while links.count() > get_max_task_rows(links.sparkSession):
        leaders = stage(_select_leaders(links, seed=len(contractions)))
        contractions.append(leaders)
        edges_with_leader_a = join_salted(
            links, leaders.toDF("a", "leader_a"), ["a"], "b"
        )
        edges_with_leaders = HotKeys.of(links, ["b"]).join(
            edges_with_leader_a, leaders.toDF("b", "leader_b"), "a"
        )
        links = stage(
            _deduplicate_edges(
                edges_with_leaders.selectExpr("leader_a AS a", "leader_b AS b")
            )
        )

    node_type = links.schema["a"].dataType.simpleString()
    remaining_edges = links.withColumn("_remainder", F.lit(0))
    labels = walk_groups(
        remaining_edges,
        ["_remainder"],
        [],
        _union_find,
        f"node {node_type}, component {node_type}",
    )
    labels = labels.drop("_remainder")
    if not contractions:
        return labels

    for leaders in reversed(contractions):
        propagated_labels = join_salted(
            leaders, labels.toDF("leader", "label"), ["leader"], "node", "left"
        )
        labels = stage(
            propagated_labels.selectExpr("node", "coalesce(label, leader) AS label")
        )
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return join_salted(labels, component_ids, ["label"], "node").select(
        "node", "component"
    )


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    return (
        links.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_leaders(links: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node with the lowest seeded hash among itself and its neighbours."""
    min_endpoint = F.least(
        *(
            F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("node"))
            for endpoint in "ab"
        )
    )
    candidates_df = links.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _union_find(links: Iterable) -> Iterator[tuple]:
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for link in links:
        lower_root, higher_root = sorted((find_root(link.a), find_root(link.b)))
        parents[higher_root] = lower_root
    return ((node, find_root(node)) for node in parents)
