"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.corpus import checkpoint
from ticketlake.operators.joins import lookup_join
from ticketlake.scratch import delete_materialized


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` for the nodes of the graph whose edges are the ``(a, b)`` pairs.

    A component is labelled with its minimum id, and that root node is omitted from the result.

    Edges always point from the larger id to the smaller. Both steps preserve connectivity and never increase
    the edge count. They alternate until every component is a star centred on its root, which takes a
    logarithmic number of steps. Skew from high-degree nodes is handled by map-side aggregation and salted joins.
    """
    edges = checkpoint(
        pairs.filter("a != b")
        .selectExpr("greatest(a, b) AS id", "least(a, b) AS parent")
        .distinct()
    )
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            edges, previous_edges = checkpoint(step(edges)), edges
            delete_materialized(previous_edges)
    return edges.toDF("id", "component")


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add a ``component`` column by joining on ``id``. Unmatched rows default to their own id."""
    return df.join(components, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )


def update_components(components: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """Merge the edges in ``new_pairs`` into the existing components."""
    return connected_components(
        components.toDF("a", "b").union(new_pairs.select("a", "b"))
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("id").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges, _min_parents(edges).toDF("parent", "lowest"), ["parent"], ["id"]
    )
    return joined.selectExpr("id", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_parents(edges), ["id"], ["parent"])
    return joined.selectExpr(
        "IF(parent = lowest, id, parent) AS id", "lowest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, id, true, parent, false) AS (node, is_child)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(is_child) AND count(*) > 1 AS inner"))
        .filter("`inner`")
        .isEmpty()
    )
