"""Connected components of a graph stored as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import materialize, drop_step_tables, step_scope

_EDGES_PER_FILE = 2**21


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in the undirected edge list with columns ``a`` and ``b``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the node with
    the lowest hash among itself and its neighbours. Each iteration removes a constant fraction of the nodes on
    average, so even a long chain needs only a logarithmic number of iterations over a shrinking edge set.
    """
    with step_scope(edges.sparkSession) as keep_result:
        edges, leader_mappings = (
            materialize(edges.filter("a != b").select("a", "b")),
            [],
        )
        edge_count = edges.count()
        num_partitions = 1 + edge_count // _EDGES_PER_FILE
        while edge_count:
            leader_mappings.append(
                materialize(
                    _select_leaders(edges, seed=len(leader_mappings)).repartition(
                        num_partitions
                    )
                )
            )
            edges, previous_edges = (
                materialize(
                    _contract_edges(edges, leader_mappings[-1]).repartition(
                        num_partitions
                    )
                ),
                edges,
            )
            drop_step_tables(previous_edges)
            edge_count = edges.count()

        components = edges.selectExpr("a AS node", "b AS component").limit(0)
        for leaders in reversed(leader_mappings):
            leader_components = components.withColumnRenamed("node", "leader")
            components = leaders.join(leader_components, "leader", "left").selectExpr(
                "node", "coalesce(component, leader) AS component"
            )
        return keep_result(components)


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_node = F.expr(f"IF(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b)")
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(offer, xxhash64(offer, {seed})) AS leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("a", "leader_a"), "a")
        .join(leaders.toDF("b", "leader_b"), "b")
        .filter("leader_a != leader_b")
        .selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        .distinct()
    )
