"""One clean sales table from files of any dialect, column order and number of uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.functions import sales
from silverline.sources.payloads import typed_value

#: Types of the columns that hold no text.
TYPES = {
    "id_producto": "bigint", "id_cliente": "bigint", "fecha_evento": "timestamp_ntz", "cantidad": "bigint",
    "precio_unitario": "double", "descuento": "double", "coste_envio": "double",
}
MOMENT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def consolidate(parsed: DataFrame) -> DataFrame:
    """The latest row of every sale in parsed file versions (``parse_payloads``).

    A version counts if its header names, lower-cased and with ``_`` for
    spaces, include all sales columns; of columns with one name the first
    counts. Cells that don't fit their column are null, and rows without an id
    are left out. Ids compare without regard to case. Of several rows of a sale
    the one with the latest ``last_modified`` stays, then with the greatest
    ``object_key``, then the last one in its file; ``copies`` counts them all.
    """
    keys = F.transform("names", lambda n: F.replace(F.lower(n), F.lit(" "), F.lit("_")))
    wanted = F.array(*[F.lit(c) for c in sales.DATA_COLUMNS])
    usable = parsed.where("readable").withColumn("keys", keys).where(F.size(F.array_except(wanted, "keys")) == 0)
    rows = usable.select(
        "object_key", "last_modified", *[F.array_position("keys", F.lit(c)).cast("int").alias(f"at_{c}") for c in sales.DATA_COLUMNS],
        F.posexplode("records").alias("row_no", "record"),
    )

    def value(name: str) -> F.Column:
        cell = F.get("record", F.col(f"at_{name}") - 1)
        if name == "fecha_evento":
            return F.coalesce(cell["moment"], F.when(cell["text"].rlike(MOMENT), cell["text"].try_cast("timestamp_ntz")))
        return typed_value(cell, TYPES.get(name, "string"))

    cleaned = {"id_transaccion": F.lower, "region": sales.region, "metodo_pago": sales.payment_method}
    rows = rows.select("object_key", "last_modified", "row_no", *[cleaned.get(c, lambda v: v)(value(c)).alias(c) for c in sales.DATA_COLUMNS])
    kept = F.struct(*sales.DATA_COLUMNS[1:], "object_key", "last_modified")
    return (
        rows.where("id_transaccion != ''")
        .groupBy("id_transaccion")
        .agg(F.max_by(kept, F.struct("last_modified", "object_key", "row_no")).alias("kept"), F.count("*").alias("copies"))
        .select("id_transaccion", "kept.*", "copies")
    )
