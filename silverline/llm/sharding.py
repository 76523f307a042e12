"""Deal rows to shards of near equal size, keeping groups together.

Longest-processing-time scheduling: the largest group goes first, always to
the least loaded shard. Groups too small to matter for the balance are
scheduled in bundles, so the heap never sees more than a fixed number of
items, whatever the number of groups.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bundles of small groups for each shard; a group over half a bundle's fair share is scheduled alone.
BUNDLES_PER_SHARD = 200

#: Rows numbered by one task.
NUMBERED_ROWS = 200_000


def schedule(items: list[tuple[int, object]], shards: int) -> dict[object, int]:
    """Shard of each (size, item): largest first to the least loaded shard, ties to the smaller number."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for size, item in sorted(items, key=lambda x: (-x[0], x[1])):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        placed[item] = shard
    return placed


def assign_shards(rows: DataFrame, group: str, size: str, shards: int) -> DataFrame:
    """Add ``shard`` to every row; rows with equal ``group`` (a long) share a shard.

    Null groups are one group. A group larger than a shard's fair share has a
    shard to itself as far as the others leave room. An empty table stays
    empty. ``rows`` is read three times; pass a stored table.
    """
    bundles = shards * BUNDLES_PER_SHARD
    groups = rows.groupBy(F.coalesce(F.col(group), F.lit(0)).alias("group")).agg(F.sum(size).alias("size"))
    total = rows.agg(F.sum(size)).first()[0] or 0
    alone = F.col("size") * 2 * bundles > total  # fewer than 2 * bundles groups
    bundle = F.pmod(F.xxhash64("group"), F.lit(bundles))
    items = groups.groupBy(alone.alias("alone"), F.when(alone, F.col("group")).otherwise(bundle).alias("item")).agg(F.sum("size").alias("size")).collect()
    placed = schedule([(i["size"], (i["alone"], i["item"])) for i in items], shards)
    spark = rows.sparkSession
    large = spark.createDataFrame([(item, shard) for (own, item), shard in placed.items() if own], "own_group long, own_shard int")
    small = spark.createDataFrame([(item, shard) for (own, item), shard in placed.items() if not own], "in_bundle long, bundle_shard int")
    group_of = F.coalesce(F.col(group), F.lit(0))
    return (
        rows.join(F.broadcast(large), group_of == F.col("own_group"), "left")
        .join(F.broadcast(small), F.pmod(F.xxhash64(group_of), F.lit(bundles)) == F.col("in_bundle"), "left")
        .withColumn("shard", F.coalesce("own_shard", "bundle_shard"))
        .drop("own_group", "own_shard", "in_bundle", "bundle_shard")
    )


def number_slots(rows: DataFrame, key: str) -> DataFrame:
    """Add ``slot``, the row's place in its shard: 0, 1, ... without gaps.

    Each shard is numbered in parts of bounded size: a part's rows follow
    those of the parts before it.
    """
    parts = max(1, rows.count() // NUMBERED_ROWS)
    rows = rows.withColumn("part", F.pmod(F.xxhash64(key), F.lit(parts)))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "part").count().select("shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy(key))
    return rows.withColumn("place", place).join(offsets, ["shard", "part"]).withColumn("slot", F.col("offset") + F.col("place") - 1).drop("part", "place", "offset")
