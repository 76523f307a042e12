"""Dataset layout: minute folders for ingest, compact UTC-hour partitions.

Hourly datasets keep partition values as zero-padded text
(``year=2024/month=03/day=05/hour=07``). Reading them back with type
inference would turn ``month=03`` into the integer 3 and a later write
would create ``month=3`` beside it, so every read here passes an explicit
string schema for the partition columns.

Replacing partitions is two Spark jobs: the new content of every touched
partition is first written completely to a staging folder outside the
dataset, then copied in with dynamic partition overwrite, which replaces
only the partitions present in the staged content. A failure before the
copy leaves the dataset untouched; a failure during it is repaired by
repeating the copy from the staged folder.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from silverline.functions import time as tparts
from silverline.session import cut_lineage
from silverline.storage import path_exists, write_parts

HOUR_COLUMNS = ("year", "month", "day", "hour")
MINUTE_COLUMNS = ("year", "month", "day", "hour", "minute")


def _folder_of(file_path: F.Column, columns) -> F.Column:
    pattern = "".join(f"{c}=[^/]*/" for c in columns)
    return F.regexp_extract(file_path, f"({pattern})[^/]*$", 1)


def write_minute_dataset(stamped: DataFrame, root: str) -> DataFrame:
    """Append stamped rows under ``year=YYYY/.../minute=mm/`` folders.

    Returns one row per folder holding rows: path (relative), rows, files.
    Existing folders are never rewritten (append mode); Parquet is written
    with Spark's default Snappy compression.
    """
    stamped.withColumns(_minute_text()).write.mode("append").partitionBy(*MINUTE_COLUMNS).parquet(root)
    spark = stamped.sparkSession
    back = spark.read.parquet(root).select(F.col("_metadata.file_path").alias("f"))
    return back.groupBy(_folder_of(F.col("f"), MINUTE_COLUMNS).alias("path")).agg(
        F.count("*").alias("rows"), F.countDistinct("f").alias("files")
    )


def _minute_text() -> dict[str, F.Column]:
    return {"year": F.lpad(F.col("year").cast("string"), 4, "0"), **{c: F.lpad(F.col(c).cast("string"), 2, "0") for c in MINUTE_COLUMNS[1:]}}


def write_minute_copy(stamped: DataFrame, root: str, batch: str, batch_id: int, again: bool, *above: str) -> None:
    """Store one batch of stamped rows under ``year=YYYY/.../minute=mm/<batch>=n/`` folders.

    Writing a batch ``again`` replaces it. Each task that holds rows of a minute
    writes a file there, so the caller deals them out. Columns ``above`` give
    folders over those of the years.
    """
    rows = stamped.withColumns(_minute_text()).withColumn(batch, F.lit(batch_id))
    write_parts(rows, root, [*above, *MINUTE_COLUMNS, batch], again)


def hour_schema(data_schema: T.StructType) -> T.StructType:
    """Data columns plus the four partition columns as text."""
    fields = [f for f in data_schema.fields if f.name not in HOUR_COLUMNS]
    return T.StructType(fields + [T.StructField(c, T.StringType()) for c in HOUR_COLUMNS])


def read_hourly(spark: SparkSession, root: str, data_schema: T.StructType | None = None) -> DataFrame:
    """Read an hourly dataset with text partition values."""
    if data_schema is None:
        data_schema = spark.read.option("mergeSchema", "true").parquet(root).schema
    return spark.read.schema(hour_schema(data_schema)).option("mergeSchema", "true").parquet(root)


def partition_stats(spark: SparkSession, root: str) -> DataFrame:
    """Files and rows per partition of an hourly dataset (year as int)."""
    d = read_hourly(spark, root).select(*HOUR_COLUMNS, F.col("_metadata.file_path").alias("_f"))
    return d.groupBy(*HOUR_COLUMNS).agg(F.countDistinct("_f").alias("files"), F.count("*").alias("rows")).withColumn(
        "year", F.col("year").cast("int")
    )


def files_per_partition_salt(n: int) -> F.Column:
    """Spread one partition's rows over at most ``n`` writers.

    The salt hashes each row's file and position, so it is stable under
    retries and needs no data column (map columns cannot be hashed).
    """
    n = max(1, int(n))
    if n == 1:
        return F.lit(0)
    return F.pmod(F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index")), F.lit(n))


def compact(rows: DataFrame, files_per_partition: int = 1) -> DataFrame:
    """Shuffle rows so each hour partition is written as at most ``n`` files.

    One shuffle handles every touched partition in parallel; each
    (partition, salt) group lands in exactly one task, so the writer makes
    one file per group.
    """
    return rows.repartition(*HOUR_COLUMNS, "_salt").drop("_salt")


def replace_partitions(staged_root: str, dataset_root: str, spark: SparkSession, data_schema: T.StructType) -> None:
    """Copy the staged partitions into the dataset, replacing only those.

    Rows move by staged file, so a partition keeps at most as many files as
    were staged for it and a large one is copied by several tasks.
    """
    staged = read_hourly(spark, staged_root, data_schema).withColumn("_staged", F.col("_metadata.file_path"))
    (
        staged.repartition(*HOUR_COLUMNS, "_staged")
        .drop("_staged")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*HOUR_COLUMNS)
        .parquet(dataset_root)
    )


def organize(
    spark: SparkSession,
    loose_paths: list[str],
    dataset_root: str,
    staging_root: str,
    files_per_partition: int = 1,
    existing: bool = True,
) -> DataFrame:
    """File loose Parquet into UTC-hour partitions and compact the touched ones.

    ``loose_paths`` are the selected files (bounded by the caller's cap).
    Each file goes to the hour of its modification time. The rows of the
    touched partitions already in the dataset are read back and written
    with the new rows, so every touched partition ends as at most
    ``files_per_partition`` files holding all its rows. Schemas are merged
    by column name; a type conflict fails here, before anything is written.
    Returns the touched partitions with the files moved into each.
    """
    if not loose_paths:
        return spark.createDataFrame([], "year int, month string, day string, hour string, moved bigint")
    if path_exists(spark, staging_root.rstrip("/") + "/_SUCCESS"):
        # A staged result of the same batch is complete: only the swap is
        # repeated, so a retried batch never adds its rows twice.
        staged = spark.read.option("mergeSchema", "true").parquet(staging_root)
        data_schema = T.StructType([f for f in staged.schema.fields if f.name not in HOUR_COLUMNS])
        replace_partitions(staging_root, dataset_root, spark, data_schema)
        return read_hourly(spark, staging_root, data_schema).groupBy(*HOUR_COLUMNS).agg(
            F.lit(None).cast("bigint").alias("moved")
        ).withColumn("year", F.col("year").cast("int"))
    loose = spark.read.option("mergeSchema", "true").parquet(*loose_paths)
    loose = loose.drop(*[c for c in loose.columns if c.lower() in HOUR_COLUMNS])
    placed = loose.withColumns(tparts.hour_partition(F.col("_metadata.file_modification_time"))).withColumn(
        "year", F.col("year").cast("string")
    ).withColumn("_salt", files_per_partition_salt(files_per_partition))
    touched = placed.groupBy(*HOUR_COLUMNS).agg(F.countDistinct(F.col("_metadata.file_path")).alias("moved"))
    touched = cut_lineage(touched)
    data_schema = T.StructType([f for f in placed.schema.fields if f.name not in HOUR_COLUMNS + ("_salt",)])
    all_rows = placed
    # Only the touched partitions of the dataset are read, by explicit
    # folder: their number is bounded by the files of one run, while the
    # dataset itself grows without bound.
    folders = [
        f"{dataset_root.rstrip('/')}/year={r['year']}/month={r['month']}/day={r['day']}/hour={r['hour']}"
        for r in touched.select(*HOUR_COLUMNS).collect()
    ] if existing else []
    folders = [f for f in folders if path_exists(spark, f)]
    if folders:
        old_schema = spark.read.option("mergeSchema", "true").option("basePath", dataset_root).parquet(*folders).schema
        merged = _merge_schemas(data_schema, old_schema)
        old = (
            spark.read.schema(hour_schema(merged)).option("mergeSchema", "true").option("basePath", dataset_root)
            .parquet(*folders)
            .withColumn("_salt", files_per_partition_salt(files_per_partition))
        )
        all_rows = placed.unionByName(old, allowMissingColumns=True)
        data_schema = merged
    # What an attempt stopped during staging left there is incomplete and replaced.
    compact(all_rows, files_per_partition).write.mode("overwrite").partitionBy(*HOUR_COLUMNS).parquet(staging_root)
    replace_partitions(staging_root, dataset_root, spark, data_schema)
    return touched.withColumn("year", F.col("year").cast("int"))


def _merge_schemas(a: T.StructType, b: T.StructType) -> T.StructType:
    """Union of two schemas by column name; conflicting types raise."""
    out = {f.name: f for f in a.fields}
    for f in b.fields:
        if f.name in HOUR_COLUMNS:
            continue
        if f.name in out and out[f.name].dataType != f.dataType:
            raise ValueError(f"column {f.name!r} has types {out[f.name].dataType} and {f.dataType}")
        out.setdefault(f.name, f)
    return T.StructType(list(out.values()))


def stored_file_sizes(spark: SparkSession, dataset_root: str) -> DataFrame:
    """Files, rows, row groups and bytes of every partition, from the Parquet footers.

    Tasks read the footers themselves, through the file systems that pyarrow
    knows, so no data page is read. ``rows`` counts what the files hold.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(dataset_root)

    def footers(batches):
        for batch in batches:
            found = []
            for path in batch.column("path").to_pylist():
                store, name = FileSystem.from_uri(path) if "://" in path else (LocalFileSystem(), path.removeprefix("file:"))
                with store.open_input_file(name) as file:
                    footer = pq.read_metadata(file)
                found.append((footer.num_row_groups, footer.num_rows))
            groups, rows = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(groups, pa.int64()), pa.array(rows, pa.int64())], [*batch.schema.names, "row_groups", "rows"])

    measured = files.select("path", "length").mapInArrow(footers, "path string, length bigint, row_groups bigint, rows bigint")
    parts = {c: F.regexp_extract("path", f"/{c}=([^/]*)/", 1).alias(c) for c in HOUR_COLUMNS}
    return measured.select("*", parts["year"].cast("int").alias("year"), *[parts[c] for c in HOUR_COLUMNS[1:]]).groupBy(*HOUR_COLUMNS).agg(
        F.count("*").alias("files"), F.sum("rows").alias("rows"), F.sum("row_groups").alias("row_groups"),
        F.sum("length").alias("bytes"), F.min("length").alias("min_file_bytes"), F.max("length").alias("max_file_bytes"),
    )


def compact_dataset(spark: SparkSession, dataset_root: str, staging_root: str, files_per_partition: int = 1) -> DataFrame:
    """Rewrite every partition of an hourly dataset into at most n files."""
    data_schema = spark.read.option("mergeSchema", "true").parquet(dataset_root).schema
    data_schema = T.StructType([f for f in data_schema.fields if f.name not in HOUR_COLUMNS])
    rows = read_hourly(spark, dataset_root, data_schema).withColumn("_salt", files_per_partition_salt(files_per_partition))
    compact(rows, files_per_partition).write.mode("errorifexists").partitionBy(*HOUR_COLUMNS).parquet(staging_root)
    replace_partitions(staging_root, dataset_root, spark, data_schema)
    return partition_stats(spark, dataset_root)


def replace_with(spark: SparkSession, rows: DataFrame, dataset_root: str, staging_root: str) -> None:
    """Replace the partitions present in ``rows`` (with text hour columns).

    The new content is staged completely outside the dataset first; every
    other partition keeps its files.
    """
    data_schema = T.StructType([f for f in rows.schema.fields if f.name not in HOUR_COLUMNS])
    rows.repartition(*HOUR_COLUMNS).write.mode("errorifexists").partitionBy(*HOUR_COLUMNS).parquet(staging_root)
    replace_partitions(staging_root, dataset_root, spark, data_schema)
