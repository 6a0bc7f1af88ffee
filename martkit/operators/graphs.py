"""Chain resolution and connected components in a logarithmic number of iterations.

Each iteration is materialized to shared storage to truncate lineage and survive executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from martkit.operators.joins import join_groups
from martkit.session import materialize


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each node to the end of its chain using pointer jumping.

    `edges` has one (node, target) row per node; a null target terminates a chain.

    Returns (node, end, hops, end_is_node): `end` is the first node without a target, or the first
    target that is not itself a node. All three are null for a node in, or leading into, a cycle.
    Each iteration doubles the distance covered. If an iteration resolves no nodes, no chain is
    that long and only cycles remain.
    """
    nodes = edges.select(
        col("node").alias("target"), isnotnull("target").alias("goes_on")
    )
    # Null until the chain is resolved, then whether it ends at a known node.
    end_is_node = (
        when(isnull("goes_on"), False).when(~col("goes_on"), True).alias("end_is_node")
    )
    first_hops = edges.filter(isnotnull("target")).join(nodes, "target", "left")
    one_hop = lit(1).cast("bigint").alias("hops")
    is_resolved = isnotnull("end_is_node")
    state = materialize(
        first_hops.select("node", "target", one_hop, end_is_node), "links"
    )
    terminals = edges.filter(isnull("target")).select("node", "node", lit(0), lit(True))
    resolved = state.filter(is_resolved).union(terminals)
    while _is_partially_resolved(state):
        unresolved = state.filter(~is_resolved)
        successors = resolved.union(unresolved).select(
            col("node").alias("target"),
            struct("target", "hops", "end_is_node").alias("ahead"),
        )
        hops = (col("hops") + col("ahead.hops")).alias("hops")
        next_state = unresolved.join(
            successors.filter("ahead.hops > 0"), "target"
        ).select("node", "ahead.target", hops, "ahead.end_is_node")
        state = materialize(next_state, "links")
        resolved = resolved.union(state.filter(is_resolved))
    return resolved.union(state.filter(~is_resolved)).select(
        "node",
        when(is_resolved, col("target")).alias("end"),
        when(is_resolved, col("hops")).alias("hops"),
        "end_is_node",
    )


def _is_partially_resolved(state: DataFrame) -> bool:
    resolved_count, total_count = state.agg(count("end_is_node"), count("*")).first()
    return 0 < resolved_count < total_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` label to each node in an undirected (node, neighbour) edge list.

    The label is an arbitrary node of the component. Uses randomised contraction (Bögeholz, Brand
    and Todor, 2020): each node merges into the lowest-hashing node among itself and its neighbours,
    so the graph shrinks by a constant fraction per iteration regardless of topology or id order.
    The first iteration compares ids instead of hashes, which immediately collapses any star
    centred on its smallest node.
    """
    reversed_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    symmetric_edges = edges.select(
        inline(array(struct("node", "neighbour"), reversed_edge))
    )
    graph = materialize(symmetric_edges, "graph")
    contractions = []
    while not contractions or not graph.isEmpty():
        representatives = _select_representatives(graph, seed=len(contractions))
        contractions.append(representatives)
        for endpoint in ("node", "neighbour"):
            graph = _relabel(graph, endpoint, representatives)
        graph = materialize(graph.filter("node != neighbour").distinct(), "graph")
    # Propagate labels in reverse so each join is only as large as the graph at that iteration.
    labels = contractions.pop()
    for representatives in reversed(contractions):
        labels = _relabel(representatives, "component", labels)
    return labels


def _select_representatives(graph: DataFrame, seed: int) -> DataFrame:
    if seed == 0:
        return graph.groupBy("node").agg(
            F.min(least("node", "neighbour")).alias("component")
        )
    candidates = [
        struct(xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("node"))
        for endpoint in ("node", "neighbour")
    ]
    lowest = least(*candidates)
    return graph.groupBy("node").agg(
        min_by(lowest["node"], lowest["hash"]).alias("component")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    label_lookup = labels.select(
        col("node").alias(column), col("component").alias("_label")
    )
    joined = join_groups(df, label_lookup, [column], "left")
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")
