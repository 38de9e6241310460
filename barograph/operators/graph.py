"""Graph traversal to arbitrary depth in O(log depth) iterations.

An edge table has the columns ``node`` and ``target``. Many nodes may share a target, so every hop uses a
salted join. Each iteration is materialized to shared storage, which truncates lineage and survives
executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, struct, when

from barograph.operators.joins import salted_join
from barograph.operators.reshape import union_all
from barograph.runtime import materialize_table


def _join_next_hop(df: DataFrame, edges: DataFrame, how: str) -> DataFrame:
    """Add an ``onward`` struct holding the outgoing edge of each row's ``target``."""
    next_hops = edges.select(col("node").alias("target"), struct("*").alias("onward"))
    return salted_join(df, next_hops, ["target"], ["node"], how)


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Resolve each node to its terminal node (one with no outgoing edge), given one target per node.

    Returns ``node`` and its terminal node as ``target``, which is null if the path enters a cycle.
    """
    state = materialize_table(
        edges.select("node", "target", lit(False).alias("has_ended"))
    )
    n_unresolved = None
    while True:
        advanced = _join_next_hop(
            state.where("NOT has_ended"), state, "left"
        ).selectExpr(
            "node",
            "coalesce(onward.target, target) AS target",
            "coalesce(onward.has_ended, true) AS has_ended",
        )
        state = materialize_table(union_all([state.where("has_ended"), advanced]))
        n_unresolved, n_previous = state.where("NOT has_ended").count(), n_unresolved
        # Every terminating path resolves at least one node per iteration, so no progress means only cycles remain.
        if n_unresolved in (0, n_previous):
            return state.select(
                "node", when(col("has_ended"), col("target")).alias("target")
            )


def leaf_ancestors(edges: DataFrame) -> DataFrame:
    """Find all ancestors of each leaf (a node with no incoming edge), given one target per node.

    Returns one row per leaf (``node``) and ancestor (``target``). Safe on graphs with cycles.
    """
    internal_nodes = (
        edges.select(col("target").alias("node"))
        .distinct()
        .withColumn("is_inner", lit(True))
    )
    initial = edges.join(internal_nodes, "node", "left").selectExpr(
        "node", "target", "is_inner IS NULL AS is_leaf"
    )
    # Pointer jumping: each node's longest known hop doubles per iteration. Leaves also keep all shorter hops.
    state = materialize_table(initial.withColumn("is_jump", lit(True)))
    n_found = None
    while True:
        advanced = _join_next_hop(state, state.where("is_jump"), "inner").selectExpr(
            "node", "onward.target AS target", "is_leaf", "is_jump"
        )
        known_ancestors = state.where("is_leaf").withColumn("is_jump", lit(False))
        merged = union_all([known_ancestors, advanced]).groupBy(
            "node", "target", "is_leaf"
        )
        state = materialize_table(merged.agg(bool_or("is_jump").alias("is_jump")))
        n_previous, (n_found, n_jumps) = (
            n_found,
            state.agg(count_if("is_leaf"), count_if("is_jump")).first(),
        )
        if n_jumps == 0 or n_found == n_previous:
            return state.where("is_leaf").select("node", "target")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each node of an undirected graph with the smallest node in its component, as ``target``.

    The smallest node itself has no row. Each iteration attaches every node to its smallest neighbour and
    contracts the resulting trees to their roots, which at least halves the graph every two iterations.
    """

    def canonicalize_edges(edges: DataFrame) -> DataFrame:
        oriented = edges.selectExpr(
            "greatest(node, target) AS node", "least(node, target) AS target"
        )
        return materialize_table(oriented.where("node <> target").distinct())

    def redirect_to_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
        return _join_next_hop(df, roots, "left").selectExpr(
            "node", "coalesce(onward.target, target) AS target"
        )

    edges = canonicalize_edges(input_edges)
    components = edges.limit(0)
    while not edges.isEmpty():
        roots = find_terminal_nodes(
            edges.groupBy("node").agg(F.min("target").alias("target"))
        )
        components = materialize_table(
            union_all([redirect_to_roots(components, roots), roots])
        )
        reversed_edges = redirect_to_roots(edges, roots).selectExpr(
            "target AS node", "node AS target"
        )
        edges = canonicalize_edges(redirect_to_roots(reversed_edges, roots))
    return components
