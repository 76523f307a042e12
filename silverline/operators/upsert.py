"""A table of sales keyed by transaction id, merged one batch of workbook
versions at a time (update matching ids, insert the rest).

Layout under ``root``:

- ``rows/bucket=<b>``: one row per lower-cased id, with the number of
  versions that held it; ``b`` is a hash bucket of the id, so a batch rewrites
  only the buckets its ids fall in;
- ``applied/batch_id=<n>``: the versions a batch applied, so other batches
  skip them, and the same batch, when repeated, doesn't count them again.

A merge stages the new content of the touched buckets outside ``rows``, in
``_staging/batch_id=<n>/<attempt>``, and swaps it in with dynamic partition
overwrite. The next merge first finishes a swap that was stopped, as buckets
may be missing from ``rows`` until then. Of an id's rows the newest version's
wins, ties by greatest values, whatever the batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.functions import sales as S
from silverline.storage import path_exists

VERSION = ["source_file", "received_at"]


class KeyedSales:
    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def _read(self, name: str) -> DataFrame | None:
        path = f"{self.root}/{name}"
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else None

    def _write(self, df: DataFrame, name: str, part: str) -> None:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(f"{self.root}/{name}")

    def applied(self) -> DataFrame | None:
        return self._read("applied")

    def bucket(self, id_col: F.Column) -> F.Column:
        return F.pmod(F.xxhash64(id_col), F.lit(self.buckets)).cast("int")

    def merge(self, sales: DataFrame, batch_id: int) -> int:
        """Apply the versions in ``sales`` that no other batch has applied; returns how many."""
        self._finish_stopped()
        rows = sales.withColumn("id_l", S.sale_id())
        done = self.applied()
        if done is None:
            rows = rows.withColumn("again", F.lit(False))
        else:
            same = F.lit(True)
            for c in VERSION:
                same = same & rows[c].eqNullSafe(done[c])
            rows = rows.join(done.select(*VERSION, F.col("batch_id").alias("by")), same, "left").select(rows["*"], "by")
            rows = rows.filter(F.col("by").isNull() | (F.col("by") == batch_id)).withColumn("again", F.col("by").isNotNull())
        versions = rows.select(*VERSION).distinct()
        n = versions.count()
        if n == 0:
            return 0
        versions = versions.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        if done is not None:
            versions = versions.unionByName(done.filter(F.col("batch_id") == batch_id)).distinct()
        # Per id, the greatest row wins: newest version, then greatest values in
        # column order. It is compared as a whole, so it is kept only once.
        row = F.struct("received_at", "source_file", *S.DATA_COLUMNS).alias("r")
        counted = F.when(~F.col("again"), F.struct(*VERSION)).alias("version")
        found = rows.select("id_l", row, counted, F.lit(0).cast("bigint").alias("earlier"))
        # Only the touched buckets are read, by folder (at most ``buckets``).
        touched = sorted(r[0] for r in rows.select(self.bucket(F.col("id_l"))).distinct().collect())
        old_folders = [f for f in (f"{self.root}/rows/bucket={b}" for b in touched) if path_exists(self.spark, f)]
        if old_folders:
            old = self.spark.read.option("basePath", f"{self.root}/rows").parquet(*old_folders)
            found = found.unionByName(old.select("id_l", row, F.col("versions").alias("earlier")), allowMissingColumns=True)
        # One shuffle serves the merge and the files: an id's part lies within its bucket.
        parts = max(1, int(self.spark.conf.get("spark.sql.shuffle.partitions")) // self.buckets)
        part = F.pmod(F.xxhash64("id_l", F.lit("part")), F.lit(parts))
        placed = found.withColumn("bucket", self.bucket(F.col("id_l"))).withColumn("part", part).repartition("bucket", "part")
        best = placed.groupBy("bucket", "part", "id_l").agg(
            F.max("r").alias("r"), (F.sum("earlier") + F.size(F.collect_set("version"))).alias("versions")
        )
        staging = f"{self.root}/_staging/batch_id={batch_id}/{uuid.uuid4().hex}"
        versions.coalesce(1).write.parquet(f"{staging}/versions")
        best.select("bucket", "id_l", *[F.col(f"r.{c}") for c in S.COLUMNS], "versions").write.partitionBy("bucket").parquet(f"{staging}/rows")
        self._swap_in(staging)
        return n

    def _swap_in(self, staging: str) -> None:
        """Replace the staged buckets, and only then mark the versions applied."""
        self._write(self.spark.read.parquet(f"{staging}/rows"), "rows", "bucket")
        self._write(self.spark.read.parquet(f"{staging}/versions").coalesce(1), "applied", "batch_id")
        self.spark.range(0).write.mode("overwrite").parquet(f"{staging}/swapped")

    def _finish_stopped(self) -> None:
        """Swap in what an earlier merge staged completely but did not finish swapping."""
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_staging/*/*/rows/_SUCCESS")
        fs = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        for staged in fs.globStatus(pattern) or []:
            staging = staged.getPath().getParent().getParent().toString()
            if not path_exists(self.spark, f"{staging}/swapped/_SUCCESS"):
                self._swap_in(staging)

    def table(self) -> DataFrame:
        d = self.spark.read.parquet(f"{self.root}/rows")
        return d.select(F.col("id_l").alias("id_transaccion"), *[F.col(c) for c in S.COLUMNS[1:]], "versions")
