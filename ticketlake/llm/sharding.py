"""Rendezvous hashing of records over weighted shards, in built-in expressions only."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.columns import quote
from ticketlake.llm.corpus import checkpoint
from ticketlake.operators.skew import get_salt_bucket_count


def rendezvous_shard(key: Column | str, weights: Mapping[int, float]) -> Column:
    """The shard that bids highest for a record's stable ``key``, of the shards that ``weights`` numbers.

    A bid is ``weight / -ln(u)`` with ``u`` uniform from the hash of key and shard, so a shard wins a share of
    the keys in proportion to its weight. No bid depends on the other shards: adding one moves records only
    into it, and removing one moves only its own. Null is a key like any other; a tie goes to the greater shard.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("there must be a shard, and every weight must be positive")
    listed = ", ".join(
        f"named_struct('id', {shard:d}, 'weight', {float(weights[shard])}D)"
        for shard in weights
    )

    def bid(shard: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key, shard["id"]), 12) + 0.5
        ) / float(1 << 52)
        return F.struct(
            (shard["weight"] / -F.log(uniform)).alias("bid"), shard["id"].alias("id")
        )

    return F.array_max(F.transform(F.expr(f"array({listed})"), bid))["id"]


def assign_shards(
    records: DataFrame, weights: Mapping[int, float], key: str = "doc_id"
) -> DataFrame:
    """``records`` with their :func:`rendezvous_shard` as ``shard``, and a ``slot`` in it, gapless from 0.

    No task numbers a whole shard. Shards are cut into lanes by the hash of the record, each lane is numbered on
    its own, and the lanes' sizes give their first slots. Slots follow that hash, so they are a reproducible
    shuffle that depends on neither the partitioning nor the number of lanes.

    Every row is placed, whatever is null, empty or long in it, and an empty table gives no rows. Rows with the
    same key share a shard, and repeated rows get consecutive slots. Columns called ``shard`` or ``slot`` are
    replaced, and all others kept.
    """
    lane_bits = get_salt_bucket_count(records.sparkSession).bit_length() + 2
    kept = [name for name in records.columns if name.lower() not in ("shard", "slot")]
    hashable = [F.col(quote(name)).cast("string") for name in kept]
    placed = records.select(
        F.struct(*map(quote, kept)).alias("record"),
        rendezvous_shard(quote(key), weights).alias("shard"),
        F.xxhash64(*hashable).alias("rank"),
    )
    placed = checkpoint(placed.withColumn("lane", F.shiftright("rank", 64 - lane_bits)))
    sizes = placed.groupBy("shard", "lane").count()
    earlier = F.sum("count").over(Window.partitionBy("shard").orderBy("lane")) - F.col(
        "count"
    )
    numbered = placed.withColumn(
        "number",
        F.row_number().over(Window.partitionBy("shard", "lane").orderBy("rank")),
    )
    slotted = numbered.join(
        sizes.select("shard", "lane", earlier.alias("earlier")), ["shard", "lane"]
    )
    return slotted.selectExpr("record.*", "shard", "earlier + number - 1 AS slot")


def write_shards(
    records: DataFrame,
    path: str,
    weights: Mapping[int, float],
    key: str = "doc_id",
    rows_per_file: int = 100_000,
) -> None:
    """Write :func:`assign_shards` as a new Parquet folder per shard, in files of consecutive slots."""
    placed = assign_shards(records, weights, key).repartition(
        "shard", F.expr(f"slot DIV {rows_per_file:d}")
    )
    writer = placed.sortWithinPartitions("shard", "slot").write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.partitionBy("shard").parquet(path)
