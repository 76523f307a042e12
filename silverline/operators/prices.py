"""Price history of articles across the uploads of price lists.

``lists/bucket=b`` holds every article's price in every version, and a row
without an article for the version itself; ``history/bucket=b`` the stretches
made of them. New versions change only the buckets of their files. The history
is written first: a run that stops in between finds the same versions new
again and repeats itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverline.session import cut_lineage
from silverline.sources import csv_text
from silverline.storage import path_exists

VERSION = ["object_key", "last_modified"]


def price_lists(parsed: DataFrame, article: str = "articulo", price: str = "precio") -> DataFrame:
    """object_key, last_modified, article, price of readable versions with both columns.

    An article's last record in a version counts. Each version also has one row
    without an article.
    """
    usable = parsed.where(F.col("readable") & F.array_contains("names", article) & F.array_contains("names", price))

    def cell(name: str) -> F.Column:
        return F.get("record", F.array_position("names", F.lit(name)).cast("int") - 1)

    listed = usable.select(*VERSION, "names", F.posexplode("records").alias("place", "record")).select(
        *VERSION, "place", cell(article).alias("article"), F.when(cell(price).rlike(csv_text.FLOAT_RE), cell(price).try_cast("double")).alias("price")
    )
    last = listed.where("article is not null").groupBy(*VERSION, "article").agg(F.max_by("price", "place").alias("price"))
    return last.unionByName(usable.select(*VERSION), allowMissingColumns=True)


def stretches(lists: DataFrame) -> DataFrame:
    """The longest runs of successive versions that list an article at one price."""
    versions = lists.where("article is null").select(*VERSION).distinct()
    in_time = Window.partitionBy("object_key").orderBy("last_modified")
    versions = versions.select(*VERSION, F.row_number().over(in_time).alias("n"), F.lead("last_modified").over(in_time).alias("next"))
    own = Window.partitionBy("object_key", "article").orderBy("n")
    before = F.lag(F.struct("n", "price")).over(own)
    begins = before.isNull() | (before["n"] != F.col("n") - 1) | ~before["price"].eqNullSafe(F.col("price"))
    runs = lists.where("article is not null").join(versions, VERSION).withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(own))
    return runs.groupBy("object_key", "article", "run").agg(
        F.first("price").alias("price"), F.min("last_modified").alias("valid_from"), F.max_by("next", "n").alias("valid_to"), F.count("*").alias("versions")
    ).drop("run")


def update_history(spark: SparkSession, payloads: DataFrame, root: str, buckets: int = 64) -> DataFrame:
    """Add new versions (one payload for each) to the history under ``root`` and return it whole.

    Versions may arrive in any order.
    """
    lists_path, history_path = f"{root.rstrip('/')}/lists", f"{root.rstrip('/')}/history"
    bucket = F.pmod(F.xxhash64("object_key"), F.lit(buckets)).cast("int")
    known = spark.read.parquet(lists_path) if path_exists(spark, f"{lists_path}/_SUCCESS") else None
    if known is not None:
        payloads = payloads.join(known.where("article is null").select(*VERSION), VERSION, "left_anti")
    new = cut_lineage(price_lists(csv_text.parse(payloads)).withColumn("bucket", bucket))
    touched = [r[0] for r in new.select("bucket").distinct().collect()]  # at most `buckets`
    if touched:
        whole = new if known is None else cut_lineage(new.unionByName(known.where(F.col("bucket").isin(touched))))
        for rows, path in ((stretches(whole).withColumn("bucket", bucket), history_path), (whole, lists_path)):
            rows.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)
    if not path_exists(spark, f"{history_path}/_SUCCESS"):
        return stretches(new.drop("bucket"))
    return spark.read.schema("object_key string, article string, price double, valid_from timestamp, valid_to timestamp, versions bigint, bucket int").parquet(history_path).drop("bucket")
