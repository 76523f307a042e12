"""Mix sources to target weights with thresholds on a hash, without sorting.

Sizes are summed by source and hash bucket. The bucket in which a source's
running sum reaches its budget is split again by the next bits of the hash,
and only that one, until a cell holds about one document. Documents below the
threshold are taken, so a larger budget takes all that a smaller one does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverline.session import cut_lineage

#: Hash bits of one histogram, and the number of refinements.
BITS, LEVELS = 12, 4

#: Sources up to which their few columns are broadcast; beyond it they are joined by shuffling.
BROADCAST_SOURCES = 100_000


def targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Each source's target: (source, source_size, target).

    Sources in code point order, null last, get ``weights`` in turn, repeating.
    Together they get ``share`` times all sizes. A target stops at ``most``
    times its source's size, and the others share the rest by weight. With
    ``share`` above ``most``, every source gets ``most`` times its size.
    """
    everywhere = Window.partitionBy()  # one row per source
    order = everywhere.orderBy(F.col("source").asc_nulls_last())
    by_ratio = everywhere.orderBy("ratio", F.col("source").asc_nulls_last())
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * F.lit(float(most)))
        .withColumn("ratio", F.col("most") / F.col("weight"))
    )
    # If the sources before this one are full, the rest get `level` for each unit of weight.
    before, after = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everywhere) * F.lit(float(share)) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (
        sources.withColumn("level", level)
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "level"))).over(everywhere)["level"])
        .select("source", "source_size", F.coalesce(F.least("most", F.col("level") * F.col("weight")), "most").alias("target"))
    )


def mix(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """How often to take each row of ``sizes``: adds source_size, target and ``copies``.

    ``sizes`` has doc_id, source and size; ``budgets`` comes from ``targets``.
    A target of n and a fraction times the source's size takes every document
    n times, and those below the threshold once more. The choice depends on
    the id alone: reruns agree, and rows with equal ids are taken alike.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = cut_lineage(budgets.withColumn("whole", whole.cast("int")).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))
    # Rows then stay where they are, also those of a source with a large part of all rows.
    small = F.broadcast if budgets.count() <= BROADCAST_SOURCES else lambda df: df
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - BITS * LEVELS)
    rows = sizes.withColumn("place", place)
    # `edge`: the bits of the boundary cell so far; `below`: the sizes under it.
    edges = budgets.select("source", "rest", F.lit(0).cast("long").alias("edge"), F.lit(0).cast("long").alias("below"))
    for level in range(1, LEVELS + 1):
        shift = BITS * (LEVELS - level)
        cell = F.shiftright("place", shift)
        inside = rows.alias("r").join(small(edges).alias("e"), F.col("r.source").eqNullSafe(F.col("e.source")) & (F.shiftright("place", shift + BITS) == F.col("edge")))
        histogram = inside.groupBy("e.source", "rest", "below", cell.alias("cell")).agg(F.sum("size").alias("size"))
        running = F.col("below") + F.sum("size").over(Window.partitionBy("source").orderBy("cell"))
        edges = (
            histogram.withColumn("upto", running)
            .where(F.col("upto") >= F.col("rest"))
            .groupBy("source", "rest")
            .agg(F.min(F.struct("cell", (F.col("upto") - F.col("size")).alias("below"), "upto")).alias("first"))
            .select("source", "rest", F.col("first.cell").alias("edge"), F.col("first.below").alias("below"), F.col("first.upto").alias("upto"))
        )
    # The last cell is taken if that comes nearer to the budget.
    threshold = F.col("edge") + (F.col("upto") - F.col("rest") < F.col("rest") - F.col("below")).cast("int")
    budgets = budgets.alias("b").join(edges.select(F.col("source").alias("s"), threshold.alias("threshold")), F.col("b.source").eqNullSafe(F.col("s")), "left")
    return (
        rows.alias("r")
        .join(small(budgets.select(F.col("b.source").alias("s"), "source_size", "target", "whole", "threshold")), F.col("r.source").eqNullSafe(F.col("s")))
        .withColumn("copies", F.col("whole") + F.coalesce(F.col("place") < F.col("threshold"), F.lit(False)).cast("int"))
        .drop("s", "place", "whole", "threshold")
    )
