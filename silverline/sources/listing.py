"""File inventory: object listings as DataFrames.

A listing holds one row per object version seen by a poll:
``object_key string, last_modified timestamp, size_bytes bigint,
etag string, first_listed_at timestamp`` (extra columns are ignored).
Polls overlap, so the same version can be listed many times; every
operator here first collapses those repeats.

``listing_from_path`` builds the same shape from a Hadoop file system with
Spark's ``binaryFile`` source, so the operators run unchanged on a bucket.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.functions import paths
from silverline.storage import modified_micros


def listing_from_path(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """List every file under ``root`` recursively, as a listing frame.

    Keys are relative to ``root``. The content column is pruned, so only
    file metadata is read. ``binaryFile`` skips names starting with ``_`` or
    ``.`` and empty files.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(root).select("path", "modificationTime", "length")
    return files.select(
        relative_key(F.col("path"), root).alias("object_key"),
        F.col("modificationTime").alias("last_modified"),
        F.col("length").alias("size_bytes"),
        F.lit(None).cast("string").alias("etag"),
        F.col("modificationTime").alias("first_listed_at"),
    )


def _quote(text: str) -> str:
    return r"\Q" + text + r"\E"


def under(listing: DataFrame, prefix: str | None) -> DataFrame:
    """Rows whose key starts with ``prefix`` byte for byte (all when empty)."""
    if not prefix:
        return listing
    return listing.filter(F.col("object_key").startswith(prefix))


def without_markers(listing: DataFrame) -> DataFrame:
    """Drop folder markers (keys ending in ``/``)."""
    return listing.filter(~F.col("object_key").endswith("/"))


def versions(listing: DataFrame, prefix: str | None = None, markers: bool = False) -> DataFrame:
    """One row per distinct ``(object_key, last_modified)``.

    ``first_listed_at`` is the earliest sighting; a version listed with
    several sizes takes the largest, with its etag.
    """
    rows = under(listing, prefix)
    if not markers:
        rows = without_markers(rows)
    return rows.groupBy("object_key", "last_modified").agg(
        F.min("first_listed_at").alias("first_listed_at"),
        F.max("size_bytes").alias("size_bytes"),
        F.max_by("etag", F.struct("size_bytes", "etag")).alias("etag"),
    )


def latest_objects(listing: DataFrame, prefix: str | None = None, markers: bool = False) -> DataFrame:
    """One row per key at its latest version, with the number of versions."""
    v = versions(listing, prefix, markers)
    return v.groupBy("object_key").agg(
        F.max("last_modified").alias("last_modified"),
        F.max_by(F.struct("size_bytes", "etag", "first_listed_at"), "last_modified").alias("latest"),
        F.count("*").alias("versions"),
        F.min("first_listed_at").alias("first_listed_at"),
    ).select(
        "object_key",
        "last_modified",
        F.col("latest.size_bytes").alias("size_bytes"),
        F.col("latest.etag").alias("etag"),
        "versions",
        "first_listed_at",
    )


def ingest_versions(listing: DataFrame, prefix: str = "ingest/") -> DataFrame:
    """Distinct file versions under the ingest zone (folder markers dropped)."""
    return versions(listing, prefix)


def loose_parquet(listing: DataFrame, prefix: str = "landing/parquet/") -> DataFrame:
    """Loose Parquet files waiting in the landing zone, at their latest version.

    A key counts when its lower-cased form ends in ``.parquet``, so
    ``.PARQUET`` counts and ``.parquet.crc`` or ``_SUCCESS`` do not.
    """
    return latest_objects(under(listing, prefix).filter(paths.is_parquet("object_key")))


def relative_key(path: F.Column, root: str) -> F.Column:
    """A file path relative to ``root`` (scheme and authority ignored)."""
    tail = root.rstrip("/").split("://")[-1].lstrip("/")
    return F.regexp_extract(path, r"^.*?" + _quote(tail) + r"/(.*)$", 1)


#: CSV files above this size are read by many tasks instead of as one payload:
#: all cells of a payload are in one task's memory at once, at many times their size.
LARGE_CSV_BYTES = 8_000_000


def ingest_inputs(spark: SparkSession, root: str, large_csv_bytes: int = LARGE_CSV_BYTES) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What the ingest needs of a folder: all versions, payloads, and the paths of large CSV files."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    large = files.where((F.col("length") > large_csv_bytes) & F.lower("path").endswith(".csv")).select(
        relative_key(F.col("path"), root).alias("object_key"), F.col("modificationTime").alias("last_modified"), "path"
    )
    payloads = payloads_from_path(spark, root, large_csv_bytes)
    return payloads.select("object_key", "last_modified").unionByName(large.drop("path")), payloads, large


def payloads_from_path(spark: SparkSession, root: str, large_csv_bytes: int | None = None) -> DataFrame:
    """Every file under ``root`` as ``object_key, last_modified, content``.

    The shape the ingest reads; keys are relative to ``root``. CSV files above
    ``large_csv_bytes``, if given, are left out. Spark's reader
    passes over empty files, so these few are added from the folder's listing.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files = reader.load(root)
    read = files
    if large_csv_bytes is not None:
        # Filters on the length alone keep the content of other files from being read.
        books = reader.option("pathGlobFilter", "*.[xX][lL][sS]*").load(root)
        read = files.where(F.col("length") <= large_csv_bytes).unionByName(books.where(F.col("length") > large_csv_bytes))
    found = read.select(relative_key(F.col("path"), root).alias("object_key"), F.col("modificationTime").alias("last_modified"), "content")
    listed = spark.createDataFrame([(unquote(p),) for p in files.inputFiles()], "path string").select(relative_key(F.col("path"), root).alias("object_key"))
    empty = [r[0] for r in listed.join(files.select(relative_key(F.col("path"), root).alias("object_key")), "object_key", "left_anti").collect()]
    if not empty:
        return found
    rows = [(key, modified_micros(spark, f"{root.rstrip('/')}/{key}")) for key in empty]
    return found.unionByName(
        spark.createDataFrame(rows, "object_key string, micros long").select("object_key", F.timestamp_micros("micros").alias("last_modified"), F.lit(b"").alias("content"))
    )
