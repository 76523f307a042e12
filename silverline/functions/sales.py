"""Column rules for the shops' sales rows (the ``registros`` layout)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sales columns in table order.
COLUMNS = (
    "id_transaccion", "id_producto", "id_cliente", "fecha_evento", "cantidad",
    "precio_unitario", "descuento", "coste_envio", "region", "metodo_pago",
    "source_file", "received_at",
)
DATA_COLUMNS = COLUMNS[:10]

# Canonical spellings the producer writes.
REGIONS = ("Norte", "Sur", "Este", "Oeste", "Centro")
PAYMENT_METHODS = ("Tarjeta", "PayPal", "Transferencia")


def _canonical(c: Column, values) -> Column:
    cleaned = F.lower(F.regexp_replace(c, r"^[\s\pZ]+|[\s\pZ]+$", ""))
    lookup = F.create_map(*[x for v in values for x in (F.lit(v.lower()), F.lit(v))])
    return F.element_at(lookup, cleaned)


def region(c="region") -> Column:
    """Region trimmed of outer white space (no-break spaces too) and matched ignoring case; else null."""
    return _canonical(F.col(c) if isinstance(c, str) else c, REGIONS)


def payment_method(c="metodo_pago") -> Column:
    """Payment method trimmed and matched ignoring case; else null."""
    return _canonical(F.col(c) if isinstance(c, str) else c, PAYMENT_METHODS)


def amount() -> Column:
    """Net amount ``cantidad × precio_unitario × (1 − descuento)``."""
    return F.col("cantidad") * F.col("precio_unitario") * (F.lit(1.0) - F.col("descuento"))


def sale_id() -> Column:
    """Transaction ids compare case-insensitively."""
    return F.lower(F.col("id_transaccion"))


def first_copy_order() -> Column:
    """Which copy of a sale to keep: earliest arrival, then smallest source
    file, then smallest values in table column order (nulls first)."""
    return F.struct("received_at", "source_file", *DATA_COLUMNS)
