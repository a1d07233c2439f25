"""Graph algorithms whose iteration count is logarithmic in the length of the longest path."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from ledgerhouse.functions.txns import has
from ledgerhouse.operators.joins import join_lookup
from ledgerhouse.scratch import checkpoint_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(node, other)``, label each ``node`` with its ``component`` (minimum node ID).

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): each node merges into the neighbour with the lowest hash, which roughly halves
    even a long path. Fully contracted components drop out, so later iterations are small. Edges of
    a high-degree node are only aggregated or joined, never collected into a list.
    """
    mappings: list[DataFrame] = []
    edges = checkpoint_to_parquet(_drop_self_loops(edges))
    while not edges.isEmpty():
        mapping = checkpoint_to_parquet(
            _choose_representatives(edges, seed=len(mappings))
        )
        mappings.append(mapping)
        for endpoint in ("node", "other"):
            edges = _relabel_nodes(edges, endpoint, mapping)
        edges = checkpoint_to_parquet(_drop_self_loops(edges))

    # Compose the mappings in reverse order, starting from the now-empty edge set.
    roots = edges.toDF("node", "leader")
    for mapping in reversed(mappings):
        roots = _relabel_nodes(mapping, "leader", roots)
    roots = checkpoint_to_parquet(roots)
    component_ids = roots.groupBy("leader").agg(F.min("node").alias("component"))
    return join_lookup(roots, component_ids, "leader").select("node", "component")


def link_by_shared_value(memberships: DataFrame) -> DataFrame:
    """Build edges connecting nodes that share a value, from rows ``(node, value)``.

    Each node links to the minimum node with its value, giving one edge per row instead of all pairs.
    """
    groups = memberships.groupBy("value").agg(
        F.min("node").alias("other"), count("*").alias("n")
    )
    return join_lookup(memberships, groups.filter("n > 1"), "value", "inner").select(
        "node", "other"
    )


def subtree_totals(tree: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Sum ``value_cols`` over each node and its descendants, given ``(node, parent, *value_cols)``.

    Uses pointer doubling: each node adds its partial sums to its ``parent``, then points to its
    grandparent. This keeps one row per node and never builds an ancestor list. Traversal stops at
    an unknown parent. Every node on a cycle gets the totals of all nodes that reach that cycle,
    each counted once.
    """
    sums = [F.sum(name).alias(name) for name in value_cols]
    initial_state = state = checkpoint_to_parquet(
        tree.withColumn("lowest", col("node"))
    )
    for _ in range(initial_state.count().bit_length()):
        contributions = state.select(col("parent").alias("node"), *value_cols)
        totals = (
            state.select("node", *value_cols)
            .union(contributions)
            .groupBy("node")
            .agg(*sums)
        )
        state = checkpoint_to_parquet(_double_pointers(state).join(totals, "node"))
        if state.filter(has("parent")).isEmpty():
            return state.select("node", *value_cols)

    # Pointers still set past the maximum depth point into a cycle, identified by its minimum node.
    pointers = state.select("node", col("parent").alias("end"))
    cycle_ids = state.select(col("node").alias("end"), col("lowest").alias("loop"))
    members = checkpoint_to_parquet(
        initial_state.join(pointers, "node").join(cycle_ids, "end")
    )
    cycle_nodes = members.select(col("end").alias("node"), "loop").distinct()
    cycle_totals = join_lookup(
        cycle_nodes, members.groupBy("loop").agg(*sums), "loop"
    ).select("node", *value_cols)
    return (
        state.join(cycle_nodes, "node", "left_anti")
        .select("node", *value_cols)
        .union(cycle_totals)
    )


def _double_pointers(state: DataFrame) -> DataFrame:
    """Point each node to its grandparent, tracking the minimum node on the path in ``lowest``."""
    parents = state.select("node", "parent", "lowest").toDF(
        "parent", "further", "lowest_above"
    )
    return state.join(parents, "parent", "left").select(
        "node",
        col("further").alias("parent"),
        least("lowest", "lowest_above").alias("lowest"),
    )


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return edges.filter(col("node") != col("other")).select(*endpoints).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Set each node's ``leader`` to the node with the lowest hash among itself and its neighbours."""
    endpoints = ("node", "other")
    hashed_nodes = [
        struct(xxhash64(lit(seed), c), col(c).alias("id")) for c in endpoints
    ]
    return (
        edges.select(
            explode(array(*endpoints)).alias("node"), least(*hashed_nodes).alias("best")
        )
        .groupBy("node")
        .agg(F.min("best")["id"].alias("leader"))
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative, leaving unmapped nodes unchanged."""
    renamed = mapping.select(col("node").alias(column), col("leader").alias("_leader"))
    joined = df.join(renamed, column, "left")
    return joined.withColumn(column, coalesce("_leader", column)).select(*df.columns)
