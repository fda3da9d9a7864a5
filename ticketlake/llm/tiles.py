"""Partition buckets of any size into tiles: bounded units of work for linking bucket members.

Similar items share a bucket, and only the connected components are needed, not every similar pair. A task
therefore links the members of one *tile* at a time, in two passes:

1. :func:`assign_initial_tiles` maps a bucket within capacity to one tile, which fully resolves it. An oversized
   bucket is hash-partitioned into tiles twice, independently, which is enough to connect most of a large
   cluster of duplicates in linear time.
2. :func:`assign_final_tiles` co-locates every pair of bucket members that are still in different components,
   so that no link is missed.

Members have a ``bucket``, an ``id`` and a ``weight``. A tile's total weight is roughly bounded by ``capacity``
in the first pass, and by twice that in the second.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.corpus import checkpoint
from ticketlake.operators.joins import lookup_join


def assign_initial_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Return one row per member and assigned ``tile``, with a ``crowded`` flag for oversized buckets."""
    slice_counts = members.groupBy("bucket").agg(
        F.expr(f"ceil(sum(weight) / {capacity}) AS slices")
    )
    with_slices = lookup_join(
        members, checkpoint(slice_counts.filter("slices > 1")), ["bucket"], ["id"]
    )
    replicated = with_slices.withColumn(
        "deal", F.expr("explode(IF(slices IS NULL, array(0), array(0, 1)))")
    )
    tile = "xxhash64(bucket, deal, pmod(xxhash64(bucket, deal, id), slices))"
    return replicated.selectExpr(
        *members.columns, f"{tile} AS tile", "slices IS NOT NULL AS crowded"
    )


def assign_final_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Return one row per member and assigned ``tile``. ``members`` must also have a ``component`` column.

    A bucket's largest component by weight is sliced separately from its remaining members. Each slice of the
    remainder is paired with every other slice; slices of the largest component need no comparison with each other.
    """
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    slice_counts = component_weights.groupBy("bucket").agg(
        F.expr("max(struct(weight, component)).component AS heaviest"),
        F.expr(f"ceil(max(weight) / {capacity}) AS heavy_slices"),
        F.expr(f"ceil((sum(weight) - max(weight)) / {capacity}) AS other_slices"),
    )
    with_slices = lookup_join(
        members,
        checkpoint(slice_counts.filter("other_slices > 0")),
        ["bucket"],
        ["id"],
        "inner",
    )
    own_slice = "IF(component = heaviest, other_slices + pmod(xxhash64(id), heavy_slices), pmod(xxhash64(id), other_slices))"
    peer_slices = (
        "sequence(0, other_slices + IF(component = heaviest, 0, heavy_slices) - 1)"
    )
    paired = with_slices.selectExpr(
        "*", f"{own_slice} AS own", f"explode({peer_slices}) AS met"
    ).filter("own != met")
    return paired.selectExpr(
        *members.columns,
        "xxhash64(bucket, least(own, met), greatest(own, met)) AS tile",
    )
