"""Seeded, distributed table builders for sample loads.

Every value is drawn from ``md5(seed:row:column)``, so output is the same
under any partitioning and on any engine that implements md5; rows are
built from ``spark.range`` on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.functions.sales import PAYMENT_METHODS, REGIONS


def draw(seed, row: Column, column: str) -> Column:
    """Uniform whole number in [0, 2^32) from the first 8 hex digits of md5."""
    key = F.concat_ws(":", F.lit(str(seed)), row.cast("string"), F.lit(column))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")


def uniform_int(seed, row: Column, column: str, lo: int, hi: int) -> Column:
    return F.lit(lo) + F.pmod(draw(seed, row, column), F.lit(hi - lo + 1))


def uuid4(seed, row: Column, column: str = "uuid") -> Column:
    """A version-4 UUID text from md5 digits (version and variant set)."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), row.cast("string"), F.lit(column)))
    variant = F.substring(F.lit("89ab"), (F.pmod(draw(seed, row, column + ":v"), F.lit(4)) + 1).cast("int"), 1)
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-4"), F.substring(h, 14, 3), F.lit("-"),
        variant, F.substring(h, 18, 3), F.lit("-"), F.substring(h, 21, 12),
    )


def uniform_instant(seed, row: Column, column: str, start: str, end: str) -> Column:
    """Whole-second ``timestamp_ntz`` uniform between two wall-clock times."""
    lo = F.unix_seconds(F.lit(start).cast("timestamp"))
    span = F.unix_seconds(F.lit(end).cast("timestamp")) - lo
    secs = lo + F.pmod(draw(seed, row, column), span + 1)
    return F.timestamp_seconds(secs).cast("timestamp_ntz")


def generate_transactions(
    spark: SparkSession, n: int, seed=0, first_row: int = 1,
    start: str = "2024-01-01 00:00:00", end: str = "2025-10-01 00:00:00",
) -> DataFrame:
    """``n`` sales rows in the ten workbook columns, rows ``first_row`` on."""
    r = F.col("id")
    return spark.range(first_row, first_row + n).select(
        uuid4(seed, r).alias("id_transaccion"),
        uniform_int(seed, r, "id_producto", 1000, 2000).alias("id_producto"),
        uniform_int(seed, r, "id_cliente", 1, 500).alias("id_cliente"),
        uniform_instant(seed, r, "fecha_evento", start, end).alias("fecha_evento"),
        uniform_int(seed, r, "cantidad", 1, 10).alias("cantidad"),
        (uniform_int(seed, r, "precio_unitario", 500, 50000) / 100).alias("precio_unitario"),
        (uniform_int(seed, r, "descuento", 0, 25) / 100).alias("descuento"),
        (uniform_int(seed, r, "coste_envio", 200, 2000) / 100).alias("coste_envio"),
        F.element_at(F.array(*[F.lit(x) for x in REGIONS]), (uniform_int(seed, r, "region", 1, len(REGIONS))).cast("int")).alias("region"),
        F.element_at(F.array(*[F.lit(x) for x in PAYMENT_METHODS]), (uniform_int(seed, r, "metodo_pago", 1, len(PAYMENT_METHODS))).cast("int")).alias("metodo_pago"),
        r.alias("_row"),
    )


def generate_batches(
    spark: SparkSession, num_files: int, rows: int, seed=0, start: str = "2024-01-01", end: str = "2025-10-01"
) -> DataFrame:
    """``num_files × rows`` rows: contiguous ``id``, date text ``fecha``,
    2-decimal ``valor`` in 0–1000, and the 1-based ``batch`` of each row."""
    r = F.col("id")
    lo = F.lit(start).cast("date")
    days = F.datediff(F.lit(end).cast("date"), lo)
    return spark.range(1, num_files * rows + 1).select(
        r.alias("id"),
        F.date_format(F.date_add(lo, F.pmod(draw(seed, r, "fecha"), days + 1).cast("int")), "yyyy-MM-dd").alias("fecha"),
        (uniform_int(seed, r, "valor", 0, 100000) / 100).alias("valor"),
        (F.floor((r - 1) / rows) + 1).cast("int").alias("batch"),
    )
