"""Connected components by randomised contraction.

In each iteration every node picks a representative: the node with the lowest hash among itself and
its neighbours. Edges are then rewritten to connect the representatives. A leaf node uses its
neighbour's choice instead, so a hub and all its leaves contract in one step. Each iteration removes
a constant fraction of the nodes, so a path of n edges takes O(log n) iterations over shrinking
data. Representatives are computed by aggregation and applied by joins, so a node's neighbours are
never collected in a single task.

See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.operators.frames import join_null_safe
from chargelake.sources.scratch import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` that has an edge (``a``, ``b``) to another node.

    A component is identified by one of its nodes, chosen deterministically for the given edges.
    """
    mappings: list[DataFrame] = []
    remaining_edges = stored(_deduplicate_edges(edges), "links")
    while True:
        labelled_edges = stored(
            _with_representatives(remaining_edges, seed=len(mappings)), "links"
        )
        mappings.append(_get_node_representatives(labelled_edges))
        contracted_edges = labelled_edges.filter("leader_a <> leader_b").select(
            "leader_a", "leader_b"
        )
        if contracted_edges.isEmpty():
            return _resolve_representatives(mappings)
        remaining_edges = _deduplicate_edges(contracted_edges.toDF("a", "b"))


def with_component(df: DataFrame, node_column: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each node in ``node_column``; an isolated node is its own component."""
    components = connected_components(edges).withColumnRenamed("node", node_column)
    joined = df.join(components, node_column, "left")
    return joined.withColumn("component", F.coalesce("component", node_column))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _with_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Add the representatives of each edge's endpoints as ``leader_a`` and ``leader_b``."""
    hashed_endpoints = (
        f"named_struct('hash', xxhash64({side}, {seed}), 'node', {side})"
        for side in "ab"
    )
    choices = (
        edges.selectExpr(
            "explode(array(a, b)) AS node",
            f"least({', '.join(hashed_endpoints)}) AS offer",
        )
        .groupBy("node")
        .agg(F.min("offer")["node"], F.count("*") == 1)
    )
    for side in "ab":
        edges = join_null_safe(
            edges, choices.toDF(side, f"choice_{side}", f"{side}_is_leaf"), [side]
        )
    return edges.selectExpr(
        "a",
        "b",
        "IF(a_is_leaf, choice_b, choice_a) AS leader_a",
        "IF(b_is_leaf, choice_a, choice_b) AS leader_b",
    )


def _get_node_representatives(labelled_edges: DataFrame) -> DataFrame:
    return labelled_edges.selectExpr(
        "stack(2, a, leader_a, b, leader_b) AS (node, leader)"
    ).distinct()


def _resolve_representatives(mappings: list[DataFrame]) -> DataFrame:
    """Resolve each node's final representative, last iteration first to keep early joins small."""
    components = mappings[-1].toDF("node", "component")
    for mapping in reversed(mappings[:-1]):
        joined = mapping.join(
            components.withColumnRenamed("node", "leader"), "leader", "left"
        )
        components = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components
