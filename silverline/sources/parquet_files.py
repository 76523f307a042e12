"""Reading many Parquet files whose schemas differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.sources.listing import relative_key


def read_merged(spark: SparkSession, root: str) -> DataFrame:
    """All Parquet files under ``root`` in one scan, columns merged by name.

    A column missing from a file reads as null; ``file_key`` is each row's
    file relative to ``root``.
    """
    df = spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true").parquet(root)
    key = relative_key(F.url_decode(F.col("_metadata.file_path")), root)
    return df.select(key.alias("file_key"), *[F.col(f"`{c}`") for c in df.columns])
