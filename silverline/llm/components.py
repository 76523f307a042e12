"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.session import checkpoint_root, cut_lineage


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``links`` (columns a, b).

    Alternates two steps until nothing changes: every node's larger
    neighbours, then its smaller ones, are linked to its smallest neighbour.
    The number of links never grows and falls to one for each node. Nodes
    without links are absent. Returns (node, component).
    """
    checkpoint_root(links.sparkSession)
    links = cut_lineage(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("least"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.least("u", "least").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("least"))
        links = cut_lineage(
            large.join(least, "u")
            .select(F.explode(F.array(F.struct(F.col("u"), F.col("least").alias("v")), F.struct(F.col("v").alias("u"), F.col("least").alias("v")))).alias("link"))
            .select("link.*")
            .where("u != v")
            .distinct()
        )
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())
        if now == before:
            break
        before = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
