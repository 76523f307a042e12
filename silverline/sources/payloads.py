"""Both payload readers behind one record shape, plus type inference.

``parse_payloads`` gives one row per file version:
``object_key, last_modified, format, n_bytes, delimiter, raw_names, names,
readable, reason, records`` where ``records`` holds the data rows as
arrays of cells ``struct<text, number, moment, is_date>`` aligned with
``names``. CSV cells carry only text.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.functions import paths
from silverline.sources import csv_lines, csv_text, workbook

#: Headers of large files read at once.
_HEADERS_AT_ONCE = 8

CELL = "struct<text:string,number:double,moment:timestamp_ntz,is_date:boolean>"


def _csv_cell(v: Column) -> Column:
    return F.struct(
        v.alias("text"),
        F.lit(None).cast("double").alias("number"),
        F.lit(None).cast("timestamp_ntz").alias("moment"),
        F.lit(False).alias("is_date"),
    )


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse every CSV and workbook version of ``payloads``."""
    fmt = paths.file_format("object_key")
    typed = payloads.withColumn("format", fmt)
    csv = csv_text.parse(typed.filter(F.col("format") == "csv")).withColumn("format", F.lit("csv")).withColumn(
        "records", F.transform("records", lambda r: F.transform(r, _csv_cell))
    )
    xlsx = workbook.parse(typed.filter(F.col("format") == "xlsx")).withColumn("format", F.lit("xlsx")).withColumn(
        "delimiter", F.lit(None).cast("string")
    )
    cols = ["object_key", "last_modified", "format", "n_bytes", "delimiter", "raw_names", "names", "readable", "reason", "records"]
    return csv.select(*cols).unionByName(xlsx.select(*cols))


def cells(parsed: DataFrame) -> DataFrame:
    """Long format: one row per data row and header column."""
    return cells_of(parsed.filter("readable").select("object_key", "last_modified", "format", "names", F.posexplode("records").alias("place", "rec")))


def cells_of(records: DataFrame) -> DataFrame:
    """Cells of data records (``names``, ``place`` from 0, ``rec``)."""
    return records.select(
        "object_key",
        "last_modified",
        "format",
        (F.col("place") + 1).cast("bigint").alias("row_no"),
        F.posexplode(F.arrays_zip(F.col("names").alias("n"), F.col("rec").alias("c"))).alias("pos", "z"),
    ).select(
        "object_key", "last_modified", "format", "row_no", "pos", F.col("z.n").alias("column_name"), F.col("z.c").alias("cell")
    )


def read_large_csvs(spark: SparkSession, files: list, folder: str) -> tuple[list[tuple], DataFrame | None]:
    """Large CSV versions (``path, object_key, last_modified``), each read by many tasks.

    Their records are parsed once and stored in ``folder``. Returns what
    ``parse_payloads`` tells of each version (object_key, last_modified,
    readable, reason, names, number of data rows), and all records
    (object_key, last_modified, format, place, rec), or None if no file has a
    header.
    """
    with ThreadPoolExecutor(_HEADERS_AT_ONCE) as pool:
        headers = list(pool.map(lambda f: csv_lines.read_header(spark, f["path"]), files))
    read = [(f, h) for f, h in zip(files, headers) if h is not None]
    if not read:
        return [(f["object_key"], f["last_modified"], False, "no_header", None, None) for f in files], None
    found = None
    for delimiter in sorted({h["delimiter"] for _, h in read}):
        mine = [(f["path"], h) for f, h in read if h["delimiter"] == delimiter]
        records = csv_lines.read_files(spark, [p for p, _ in mine], delimiter, {h["file"]: len(h["names"]) for _, h in mine})
        found = records if found is None else found.unionByName(records)
    versions = spark.createDataFrame([(h["file"], f["object_key"], f["last_modified"]) for f, h in read], "file long, object_key string, last_modified timestamp")
    found.join(F.broadcast(versions), "file").drop("file").write.parquet(folder)
    stored = spark.read.parquet(folder)
    counts = {(r[0], r[1]): (r[2], r[3]) for r in stored.groupBy("object_key", "last_modified").agg(F.count("*"), F.bool_and("fits")).collect()}
    told = []
    for f, h in zip(files, headers):
        key = (f["object_key"], f["last_modified"])
        rows, fits = counts.get(key, (0, True))
        if h is None:
            told.append((*key, False, "no_header", None, None))
        elif not fits:
            told.append((*key, False, "record_longer_than_header", None, None))
        else:
            told.append((*key, True, None, h["names"], rows))
    return told, stored.select("object_key", "last_modified", F.lit("csv").alias("format"), "place", F.transform("fields", _csv_cell).alias("rec"))


def column_types(parsed: DataFrame) -> DataFrame:
    """``types_of`` the cells of parsed versions."""
    return types_of(cells(parsed))


def types_of(c: DataFrame) -> DataFrame:
    """One type per (version, column) from its non-null cells.

    CSV text: ``bigint`` / ``double`` / ``boolean`` / ``string``, a column
    without values is ``double``. Workbook cells: ``timestamp_ntz`` when
    every non-blank cell is date-formatted, ``bigint`` when all are whole
    numbers, ``double`` when all are numeric (or there are none), else
    ``string``.
    """
    text = F.col("cell.text")
    num = F.col("cell.number")
    flags = csv_text.value_kind_flags(text)
    nonblank = text.isNotNull() | num.isNotNull() | F.col("cell.moment").isNotNull()
    agg = c.groupBy("object_key", "last_modified", "format", "pos", "column_name").agg(
        F.count(F.when(~nonblank, 1)).alias("nulls"),
        F.count(F.when(nonblank, 1)).alias("n_values"),
        F.coalesce(F.bool_and(F.when(text.isNotNull(), flags["is_int"])), F.lit(True)).alias("all_int"),
        F.coalesce(F.bool_and(F.when(text.isNotNull(), flags["is_float"])), F.lit(True)).alias("all_float"),
        F.coalesce(F.bool_and(F.when(text.isNotNull(), flags["is_bool"])), F.lit(True)).alias("all_bool"),
        F.count(F.when(F.col("cell.is_date"), 1)).alias("n_dates"),
        F.count(F.when(num.isNotNull(), 1)).alias("n_numbers"),
        F.count(F.when(num.isNotNull() & (num == F.floor(num)) & (F.abs(num) < 9.2e18), 1)).alias("n_whole"),
    )
    csv_type = csv_text.type_from_flags(F.col("n_values"), F.col("all_int"), F.col("all_float"), F.col("all_bool"))
    nv = F.col("n_values")
    xl_type = (
        F.when(nv == 0, F.lit("double"))
        .when(F.col("n_dates") == nv, F.lit("timestamp_ntz"))
        .when(F.col("n_whole") == nv, F.lit("bigint"))
        .when(F.col("n_numbers") == nv, F.lit("double"))
        .otherwise(F.lit("string"))
    )
    return agg.select(
        "object_key", "last_modified", "pos", "column_name",
        F.when(F.col("format") == "csv", csv_type).otherwise(xl_type).alias("type"),
        "nulls",
    )


def typed_value(cell: Column, dtype: str) -> Column:
    """A cell converted to a column type; null if it does not fit.

    A ``bigint`` column takes decimal numbers that are whole, ``double`` any
    decimal number, ``boolean`` the spellings of ``BOOL_VALUES``.
    """
    text, num, moment = cell["text"], cell["number"], cell["moment"]
    if dtype == "bigint":
        exact = text.try_cast("decimal(38,18)")
        whole = F.when(num == F.floor(num), num.try_cast("bigint"))
        written = F.when(text.rlike(csv_text.INT_RE), text.try_cast("bigint")).when(text.rlike(csv_text.FLOAT_RE) & (exact == F.floor(exact)), exact.try_cast("bigint"))
        return F.coalesce(whole, written)
    if dtype == "double":
        return F.coalesce(num, F.when(text.rlike(csv_text.FLOAT_RE), text.try_cast("double")))
    if dtype == "boolean":
        return F.when(text.isin(*csv_text.BOOL_VALUES), F.lower(text) == "true")
    if dtype == "timestamp_ntz":
        return F.coalesce(moment, text.try_cast("timestamp_ntz"))
    rendered = F.when(num == F.floor(num), num.try_cast("bigint").cast("string")).otherwise(num.cast("string"))
    return F.coalesce(text, rendered, moment.cast("string"))
