"""Sales-table operators: deduplication, upserts, validation and reports.

Sales rows are re-read from growing workbooks, so the same transaction
appears under several workbook versions. Every report that counts sales
first collapses them to one row per case-insensitive transaction id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverline.functions import sales as S
from silverline.functions import time as tparts
from silverline.operators.ordering import sorted_lag


def dedupe(sales: DataFrame) -> DataFrame:
    """One row per lower-cased id: the first copy, plus how many copies exist.

    A hash aggregation with map-side partial aggregation, so a hot id or
    customer never reaches a single task in full.
    """
    keep = F.min_by(F.struct(*S.COLUMNS), S.first_copy_order())
    return (
        sales.groupBy(S.sale_id().alias("_id"))
        .agg(keep.alias("k"), F.count("*").alias("copies"))
        .select(
            F.col("_id").alias("id_transaccion"),
            *[F.col(f"k.{c}").alias(c) for c in S.COLUMNS[1:]],
            "copies",
        )
    )


def distinct_sales(sales: DataFrame) -> DataFrame:
    """Deduplicated sales with canonical region and method and the amount."""
    return dedupe(sales).withColumns(
        {"region_c": S.region(), "method_c": S.payment_method(), "amount": S.amount()}
    )


def revenue_by_region_month(sales: DataFrame) -> DataFrame:
    d = distinct_sales(sales).filter(F.col("fecha_evento").isNotNull())
    return d.groupBy(
        F.col("region_c").alias("region"),
        F.year("fecha_evento").alias("year"),
        F.month("fecha_evento").alias("month"),
    ).agg(
        F.count("*").alias("sales"),
        F.sum("cantidad").alias("units"),
        F.sum("amount").cast("double").alias("revenue"),
    )


def top_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest net revenue (a top-k report)."""
    d = distinct_sales(sales).filter(F.col("id_producto").isNotNull())
    per = d.groupBy("id_producto").agg(F.sum("amount").alias("revenue"), F.count("*").alias("sales"))
    top = per.filter(F.col("revenue").isNotNull()).orderBy(F.desc("revenue"), "id_producto").limit(k)
    w = Window.orderBy(F.desc("revenue"), "id_producto")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id_producto", "revenue", "sales")


def customer_spend(sales: DataFrame) -> DataFrame:
    d = distinct_sales(sales).filter(F.col("id_cliente").isNotNull())
    return d.groupBy("id_cliente").agg(
        F.count("*").alias("sales"),
        F.sum("amount").alias("spend"),
        F.avg("amount").alias("avg_amount"),
        F.min("fecha_evento").alias("first_at"),
        F.max("fecha_evento").alias("last_at"),
    )


def payment_share(sales: DataFrame) -> DataFrame:
    d = distinct_sales(sales)
    per = d.groupBy(F.col("method_c").alias("metodo_pago")).agg(
        F.count("*").alias("sales"), F.sum("amount").alias("revenue")
    )
    totals = per.agg(F.sum("sales").alias("all_sales"), F.sum("revenue").alias("all_revenue"))
    return per.crossJoin(F.broadcast(totals)).select(
        "metodo_pago",
        "sales",
        (F.col("sales") / F.col("all_sales")).alias("sale_share"),
        "revenue",
        (F.col("revenue") / F.col("all_revenue")).alias("revenue_share"),
    )


def daily_revenue_rolling(sales: DataFrame, days: int = 7) -> DataFrame:
    """Revenue per sale date and over the ``days`` calendar days ending there.

    The window runs over one row per calendar date, so its size is bounded
    by the calendar, not by the number of sales.
    """
    d = distinct_sales(sales).filter(F.col("fecha_evento").isNotNull())
    per = d.groupBy(F.to_date("fecha_evento").alias("day")).agg(
        F.count("*").alias("sales"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue")
    )
    dn = F.datediff("day", F.lit("1970-01-01").cast("date"))
    w = Window.orderBy(dn).rangeBetween(-(days - 1), 0)
    return per.withColumn("rolling_7d", F.sum("revenue").over(w))


def purchase_gaps(sales: DataFrame) -> DataFrame:
    """Time since the same customer's previous purchase, per purchase."""
    d = dedupe(sales).filter(F.col("id_cliente").isNotNull() & F.col("fecha_evento").isNotNull())
    d = d.select("id_transaccion", "id_cliente", "fecha_evento")
    out = sorted_lag(d, ["id_cliente", "fecha_evento", "id_transaccion"], "id_cliente", "fecha_evento", "prev_at")
    gap = F.unix_seconds(F.col("fecha_evento").cast("timestamp")) - F.unix_seconds(F.col("prev_at").cast("timestamp"))
    return out.select("id_transaccion", "id_cliente", "fecha_evento", "prev_at", gap.cast("bigint").alias("gap_s"))


def cohort_retention(sales: DataFrame, since: str = "2024-01-01 00:00:00", until: str = "2025-10-01 00:00:00") -> DataFrame:
    """Of the customers who first bought in a month, how many bought in each later month, and for how much.

    Sales dated outside ``since`` to ``until`` (both included) are slips and
    left out. Sales are added up per customer and month first, so the window
    over a customer holds at most one row a month.
    """
    dated = F.col("fecha_evento").between(F.lit(since).cast("timestamp_ntz"), F.lit(until).cast("timestamp_ntz"))
    d = dedupe(sales).filter(F.col("id_cliente").isNotNull() & dated)
    per = d.groupBy("id_cliente", F.trunc("fecha_evento", "month").alias("month")).agg(F.sum(S.amount()).alias("amount"))
    per = per.withColumn("cohort", F.min("month").over(Window.partitionBy("id_cliente")))
    months = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    active = per.groupBy("cohort", "month").agg(F.count("*").alias("active"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"))
    # Everyone in a cohort bought in its first month.
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("active"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).select(
        "cohort", "month", months.cast("int").alias("months_since"), "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("share"), "revenue"
    )


def arrivals_by_madrid_day(sales: DataFrame) -> DataFrame:
    day = F.to_date(tparts.wall_clock("received_at"))
    rows = sales.groupBy(day.alias("day")).agg(F.count("*").alias("rows"))
    first = distinct_sales(sales).groupBy(F.to_date(tparts.wall_clock("received_at")).alias("day")).agg(
        F.count("*").alias("new_sales"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("new_revenue")
    )
    return rows.join(first, "day", "left").select(
        "day",
        "rows",
        F.coalesce("new_sales", F.lit(0)).alias("new_sales"),
        F.coalesce("new_revenue", F.lit(0.0)).alias("new_revenue"),
    )


def text_spellings(sales: DataFrame) -> DataFrame:
    """Every raw region and payment spelling with its canonical value."""
    reg = sales.groupBy(F.col("region").alias("raw_value")).agg(F.count("*").alias("rows")).select(
        F.lit("region").alias("column_name"), "raw_value", S.region("raw_value").alias("clean_value"), "rows"
    )
    pay = sales.groupBy(F.col("metodo_pago").alias("raw_value")).agg(F.count("*").alias("rows")).select(
        F.lit("metodo_pago").alias("column_name"), "raw_value", S.payment_method("raw_value").alias("clean_value"), "rows"
    )
    return reg.unionByName(pay)


def clean_text(sales: DataFrame) -> DataFrame:
    """The sales rows with canonical region and payment method."""
    return sales.withColumns({"region": S.region(), "metodo_pago": S.payment_method()})


UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


def failed_checks(sales: DataFrame) -> F.Column:
    """Sorted names of the columns that are null or outside the producer's domain."""
    c = F.col

    def between(name, lo, hi):
        return c(name).isNull() | (c(name) < lo) | (c(name) > hi)

    checks = {
        "id_transaccion": c("id_transaccion").isNull() | ~c("id_transaccion").rlike(UUID_PATTERN),
        "id_producto": between("id_producto", 1000, 2000),
        "id_cliente": c("id_cliente").isNull() | (c("id_cliente") < 1),
        "fecha_evento": c("fecha_evento").isNull()
        | (c("fecha_evento") < F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
        | (c("fecha_evento") > F.lit("2025-10-01 00:00:00").cast("timestamp_ntz")),
        "cantidad": between("cantidad", 1, 10),
        "precio_unitario": between("precio_unitario", 5, 500),
        "descuento": between("descuento", 0, 0.25),
        "coste_envio": between("coste_envio", 2, 20),
        "region": S.region().isNull(),
        "metodo_pago": S.payment_method().isNull(),
    }
    names = [F.when(cond, F.lit(name)) for name, cond in sorted(checks.items())]
    return F.array_compact(F.array(*names))


def split_valid(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, failing rows with ``reasons``)."""
    checked = sales.withColumn("reasons", failed_checks(sales))
    bad = F.size("reasons") > 0
    return checked.filter(~bad).drop("reasons"), checked.filter(bad)


def column_profile(sales: DataFrame) -> DataFrame:
    """Rows, nulls and exact distinct non-null values of every column.

    The columns are unpivoted into (column, value text) pairs so one
    two-level aggregation counts distinct values of all columns at once.
    Doubles are normalised (``-0.0`` to ``0.0``) so they compare by value.
    """
    cols = sales.columns
    types = dict(sales.dtypes)

    def as_text(name):
        col = F.col(f"`{name}`")
        if types[name] in ("double", "float"):
            col = col + F.lit(0.0)
        return col.cast("string")

    pairs = sales.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), as_text(n).alias("v")) for n in cols])).alias("p")
    ).select("p.*")
    per_value = pairs.groupBy("column_name", "v").agg(F.count("*").alias("n"))
    prof = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count(F.when(F.col("v").isNotNull(), 1)).alias("distinct_values"),
    )
    return prof.select("column_name", F.col("rows").cast("bigint"), F.col("nulls").cast("bigint"), "distinct_values")


LATENESS_BUCKETS = ("unknown", "negative", "<1h", "1h-1d", "1d-7d", "7d-30d", ">=30d")


def lateness_profile(sales: DataFrame) -> DataFrame:
    local = tparts.wall_clock("received_at")
    delay = F.unix_seconds(local.cast("timestamp")) - F.unix_seconds(F.col("fecha_evento").cast("timestamp"))
    bucket = (
        F.when(F.col("fecha_evento").isNull(), "unknown")
        .when(delay < 0, "negative")
        .when(delay < 3600, "<1h")
        .when(delay < 86400, "1h-1d")
        .when(delay < 7 * 86400, "1d-7d")
        .when(delay < 30 * 86400, "7d-30d")
        .otherwise(">=30d")
    )
    per = sales.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("rows"))
    total = sales.agg(F.count("*").alias("_all"))
    return per.crossJoin(F.broadcast(total)).select("bucket", "rows", (F.col("rows") / F.col("_all")).alias("share"))


def approx_customers_by_region(sales: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct customers per region from a mergeable HLL sketch.

    Sketches stay exact while small (list mode) and have about 1% relative
    error at ``lg_k = 14``; partial sketches merge map-side.
    """
    return sales.groupBy(S.region().alias("region")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id_cliente", lg_k)).cast("double").alias("customers_est")
    )


def approx_price_quantiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = sales.filter(F.col("precio_unitario").isNotNull()).groupBy(S.region().alias("region")).agg(
        F.count("*").alias("n"),
        F.percentile_approx("precio_unitario", [0.5, 0.9, 0.99], accuracy).alias("p"),
    )
    return q.select("region", "n", *[F.col("p")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_daily_customers(sales: DataFrame, lg_k: int = 14) -> DataFrame:
    s = sales.filter(F.col("fecha_evento").isNotNull() & F.col("id_cliente").isNotNull())
    return s.groupBy(F.to_date("fecha_evento").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id_cliente", lg_k)).cast("double").alias("customers_est")
    )
