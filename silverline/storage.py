"""Small files and folders of any store that Spark reads: existence, listing, atomic replacement, removal."""

from __future__ import annotations

import uuid
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession


@lru_cache(maxsize=1)
def _path_class(jvm):
    """The JVM's class of paths; looking it up takes far longer than most calls that use it."""
    return jvm.org.apache.hadoop.fs.Path


def _open(spark: SparkSession, path: str):
    found = _path_class(spark.sparkContext._jvm)(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    files, found = _open(spark, path)
    return bool(files.exists(found))


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names directly inside a folder, in order; none if it is missing."""
    files, found = _open(spark, folder)
    return sorted(status.getPath().getName() for status in files.listStatus(found)) if files.exists(found) else []


def read_text(spark: SparkSession, path: str) -> str | None:
    """The whole of a small text file, or None if it is missing."""
    files, found = _open(spark, path)
    if not files.exists(found):
        return None
    stream = files.open(found)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file in one step: readers see the old text or the new one, never a part."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    folder, name = path.rsplit("/", 1)
    files, written = _open(spark, f"{folder}/.{name}.{uuid.uuid4().hex[:8]}")
    stream = files.create(written, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    target = jvm.org.apache.hadoop.fs.Path(path)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(files.makeQualified(written), files.makeQualified(target), options)


def remove_made(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller made in this run, under a name of its own."""
    files, found = _open(spark, folder)
    files.delete(found, True)


def modified_micros(spark: SparkSession, path: str) -> int:
    """A file's modification time, in microseconds since 1970."""
    files, found = _open(spark, path)
    return files.getFileStatus(found).getModificationTime() * 1000


def write_parts(rows: DataFrame, root: str, folders: list[str], again: bool) -> None:
    """Write rows into folders by the values of ``folders``, the last of which names a load.

    A load that was stopped is written ``again``, in place of what it left. For a
    new one there is nothing to replace, and new trees of folders move into place
    whole instead of folder by folder.
    """
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") if again else rows.write.mode("append")
    writer.partitionBy(*folders).parquet(root)
