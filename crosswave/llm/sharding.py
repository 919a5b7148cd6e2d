"""Sharding by jump consistent hashing.

A key and the number of shards decide a row's shard, without a table of ring positions. When
one shard is appended, a row either stays or moves to the new shard, so about one row in
``shards + 1`` moves and no other. The random stream of a key comes from a seeded 64-bit hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosswave.llm.common import col, unused_names, without

BLOCKS = 256
RESULT = ("shard", "slot", "grown_shard")


def jump(key: Column, shards: int) -> Column:
    """(last, next): the key's shard of ``shards``, and the first larger shard number it would jump to.

    Each jump goes to a larger number, so ``shards`` steps always suffice.
    """
    def step(s: Column, i: Column) -> Column:
        chance = (F.shiftrightunsigned(F.xxhash64(key, i), 33) + 1) / F.lit(2.0 ** 31)
        there = F.floor((s["next"] + 1) / chance).cast("long")
        moved = F.struct(s["next"].alias("last"), there.alias("next"))
        return F.when(s["next"] < shards, moved).otherwise(s)

    start = F.struct(F.lit(-1).cast("long").alias("last"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, step)


def assign_shards(docs: DataFrame, shards: int, key_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard``, ``slot`` and ``grown_shard``; input columns of these names are replaced.

    ``slot`` numbers the rows of a shard from 0 without gaps. ``grown_shard`` is the shard if one
    more were appended. Null keys share one shard, equal keys always do. Rows of a shard are
    numbered in hashed blocks with an offset for each, so no task sorts a whole shard. The key
    column keeps its name, so it can't be called like a result column.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    j, block, before = unused_names(docs, "jump_state", "jump_block", "jump_before")
    rest = without(docs, *RESULT)
    placed = docs.withColumn(j, jump(col(key_col), shards)).select(
        *rest,
        F.col(j)["last"].cast("int").alias("shard"),
        F.when(F.col(j)["next"] == shards, shards).otherwise(F.col(j)["last"]).cast("int").alias("grown_shard"),
        F.pmod(F.xxhash64(F.lit("block"), col(key_col)), F.lit(BLOCKS)).cast("int").alias(block))
    earlier = Window.partitionBy("shard").orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", block).agg(F.count(F.lit(1)).alias("n")).select(
        "shard", block, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(before))
    within = Window.partitionBy("shard", block).orderBy(col(key_col))
    return (
        placed.withColumn("slot", (F.row_number().over(within) - 1).cast("long"))
        .join(offsets, ["shard", block])
        .select(*rest, "shard", (F.col("slot") + F.col(before)).alias("slot"), "grown_shard")
    )
