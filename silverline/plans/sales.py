"""Jobs over the shops' sales table (``registros``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.functions import time as tparts
from silverline.functions.sales import COLUMNS
from silverline.operators import sales as ops
from silverline.session import cut_lineage, new_work_dir, prepare, read_table_file


def _sales(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table_file(spark, root, "registros")


def _save(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def dedupe_transactions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Collapse repeated sales to one row per id and store them as a table."""
    path = out or new_work_dir(spark, "dedupe") + "/sales_distinct"
    return _save(ops.dedupe(_sales(spark, root)), path)


def revenue_by_region_month(spark: SparkSession, root: str) -> DataFrame:
    return ops.revenue_by_region_month(_sales(spark, root))


def top_products_by_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return ops.top_products(_sales(spark, root), k)


def customer_spend_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.customer_spend(_sales(spark, root))


def payment_method_share(spark: SparkSession, root: str) -> DataFrame:
    return ops.payment_share(_sales(spark, root))


def daily_revenue_rolling_7d(spark: SparkSession, root: str) -> DataFrame:
    return ops.daily_revenue_rolling(_sales(spark, root), 7)


def customer_purchase_gaps(spark: SparkSession, root: str) -> DataFrame:
    return ops.purchase_gaps(_sales(spark, root))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return ops.cohort_retention(_sales(spark, root))


def sales_by_arrival_day_madrid(spark: SparkSession, root: str) -> DataFrame:
    return ops.arrivals_by_madrid_day(_sales(spark, root))


def normalize_sales_text(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Report every raw spelling and write the sales with canonical text."""
    sales = _sales(spark, root)
    path = out or new_work_dir(spark, "clean-text") + "/sales_clean"
    ops.clean_text(sales).write.mode("errorifexists").parquet(path)
    return ops.text_spellings(sales)


def validate_transactions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write valid rows to a clean table and failing rows to a quarantine."""
    base = out or new_work_dir(spark, "validate")
    valid, bad = ops.split_valid(_sales(spark, root))
    valid.write.mode("errorifexists").parquet(f"{base}/sales_valid")
    bad.write.mode("errorifexists").parquet(f"{base}/sales_quarantine")
    return spark.read.parquet(f"{base}/sales_quarantine").select(
        "id_transaccion", "source_file", "received_at", "reasons"
    )


def transaction_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return ops.column_profile(_sales(spark, root))


def event_lateness_profile(spark: SparkSession, root: str) -> DataFrame:
    return ops.lateness_profile(_sales(spark, root))


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_customers_by_region(_sales(spark, root))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_price_quantiles(_sales(spark, root))


def approx_daily_active_customers(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_daily_customers(_sales(spark, root))


def stamp_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Every sales row with the Madrid calendar parts of its arrival."""
    stamped = tparts.stamp_arrival(_sales(spark, root), "received_at")
    return stamped.select("id_transaccion", "source_file", "received_at", *tparts.PARTS)


def write_minute_partitions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write stamped sales under minute folders of Madrid arrival time."""
    from silverline.operators.layout import write_minute_dataset

    path = out or new_work_dir(spark, "minutes") + "/registros"
    stamped = tparts.stamp_arrival(_sales(spark, root), "received_at")
    return write_minute_dataset(stamped, path)




# Distinct sales: one row per lower-cased id, the earliest copy kept.
_DISTINCT_SALES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY lower(id_transaccion)
      ORDER BY received_at, source_file, id_transaccion NULLS FIRST, id_producto NULLS FIRST, id_cliente NULLS FIRST,
               fecha_evento NULLS FIRST, cantidad NULLS FIRST, precio_unitario NULLS FIRST, descuento NULLS FIRST,
               coste_envio NULLS FIRST, region NULLS FIRST, metodo_pago NULLS FIRST) AS rn
  FROM registros) WHERE rn = 1
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH s AS (SELECT id_cliente, date_trunc('month', fecha_evento)::date AS month, cantidad * precio_unitario * (1 - descuento) AS a
           FROM ({_DISTINCT_SALES_SQL}) WHERE id_cliente IS NOT NULL
             AND fecha_evento BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2025-10-01 00:00:00'),
c AS (SELECT id_cliente, min(month) AS cohort FROM s GROUP BY id_cliente),
n AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT cohort, month, date_diff('month', cohort, month)::int AS months_since, any_value(cohort_size) AS cohort_size,
       count(DISTINCT id_cliente) AS active, count(DISTINCT id_cliente) / any_value(cohort_size) AS share,
       coalesce(sum(a), 0)::double AS revenue
FROM s JOIN c USING (id_cliente) JOIN n USING (cohort) GROUP BY cohort, month
"""

CUSTOMER_SPEND_SUMMARY_SQL = f"""
SELECT id_cliente, count(*) AS sales, sum(a) AS spend, avg(a) AS avg_amount,
       min(fecha_evento) AS first_at, max(fecha_evento) AS last_at
FROM (SELECT *, cantidad * precio_unitario * (1 - descuento) AS a FROM ({_DISTINCT_SALES_SQL}))
WHERE id_cliente IS NOT NULL GROUP BY id_cliente
"""

EVENT_LATENESS_PROFILE_SQL = """
WITH b AS (
  SELECT CASE WHEN fecha_evento IS NULL THEN 'unknown'
              WHEN d < 0 THEN 'negative' WHEN d < 3600 THEN '<1h' WHEN d < 86400 THEN '1h-1d'
              WHEN d < 604800 THEN '1d-7d' WHEN d < 2592000 THEN '7d-30d' ELSE '>=30d' END AS bucket
  FROM (SELECT fecha_evento,
          epoch(timezone('Europe/Madrid', received_at)::timestamp) - epoch(fecha_evento) AS d FROM registros))
SELECT bucket, count(*) AS rows, count(*) / (SELECT count(*) FROM registros) AS share FROM b GROUP BY bucket
"""


def upsert_transactions_by_id(spark: SparkSession, root: str, batches: int = 3, out: str | None = None) -> DataFrame:
    """Merge workbook versions into a table keyed by id, in arrival order.

    The versions are applied in ``batches`` groups by arrival; the middle
    group is applied a second time to show that a repeat changes nothing.
    """
    from silverline.operators.ordering import global_row_number
    from silverline.operators.upsert import KeyedSales

    sales = _sales(spark, root)
    table = KeyedSales(spark, out or new_work_dir(spark, "upsert"), buckets=16)
    versions = global_row_number(sales.select("source_file", "received_at").distinct(), [F.col("received_at"), F.col("source_file")], "_n")
    versions = cut_lineage(versions)
    total = versions.count()
    tagged = sales.join(versions, ["source_file", "received_at"]).withColumn(
        "_b", F.floor((F.col("_n") - 1) * batches / F.lit(max(total, 1))).cast("int")
    )
    order = list(range(batches)) + ([1] if batches > 2 else [])
    for b in order:
        table.merge(tagged.filter(F.col("_b") == b).drop("_n", "_b"), b + 1)
    return table.table()

_SALES_SQL = f"""
SELECT *, cantidad * precio_unitario * (1 - descuento) AS amount,
  CASE lower(regexp_replace(region, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) WHEN 'norte' THEN 'Norte' WHEN 'sur' THEN 'Sur'
       WHEN 'este' THEN 'Este' WHEN 'oeste' THEN 'Oeste' WHEN 'centro' THEN 'Centro' END AS region_c,
  CASE lower(regexp_replace(metodo_pago, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) WHEN 'tarjeta' THEN 'Tarjeta' WHEN 'paypal' THEN 'PayPal'
       WHEN 'transferencia' THEN 'Transferencia' END AS method_c
FROM ({_DISTINCT_SALES_SQL})
"""

REVENUE_BY_REGION_MONTH_SQL = f"""
SELECT region_c AS region, year(fecha_evento)::int AS year, month(fecha_evento)::int AS month,
       count(*) AS sales, sum(cantidad) AS units, sum(amount)::double AS revenue
FROM ({_SALES_SQL}) WHERE fecha_evento IS NOT NULL GROUP BY ALL
"""

PAYMENT_METHOD_SHARE_SQL = f"""
WITH p AS (SELECT method_c AS metodo_pago, count(*) AS sales, sum(amount) AS revenue FROM ({_SALES_SQL}) GROUP BY ALL)
SELECT metodo_pago, sales, sales / sum(sales) OVER () AS sale_share, revenue, revenue / sum(revenue) OVER () AS revenue_share FROM p
"""

DAILY_REVENUE_ROLLING_7D_SQL = f"""
WITH d AS (SELECT fecha_evento::date AS day, count(*) AS sales, coalesce(sum(amount), 0)::double AS revenue
           FROM ({_SALES_SQL}) WHERE fecha_evento IS NOT NULL GROUP BY ALL)
SELECT day, sales, revenue,
       sum(revenue) OVER (ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS rolling_7d
FROM d
"""

CUSTOMER_PURCHASE_GAPS_SQL = f"""
SELECT lower(id_transaccion) AS id_transaccion, id_cliente, fecha_evento, prev_at,
       (epoch(fecha_evento) - epoch(prev_at))::bigint AS gap_s
FROM (SELECT *, lag(fecha_evento) OVER (PARTITION BY id_cliente ORDER BY fecha_evento, lower(id_transaccion)) AS prev_at
      FROM ({_DISTINCT_SALES_SQL}) WHERE id_cliente IS NOT NULL AND fecha_evento IS NOT NULL)
"""

SALES_BY_ARRIVAL_DAY_MADRID_SQL = f"""
WITH r AS (SELECT timezone('Europe/Madrid', received_at)::date AS day, count(*) AS rows FROM registros GROUP BY ALL),
n AS (SELECT timezone('Europe/Madrid', received_at)::date AS day, count(*) AS new_sales,
             coalesce(sum(amount), 0)::double AS new_revenue FROM ({_SALES_SQL}) GROUP BY ALL)
SELECT r.day, r.rows, coalesce(n.new_sales, 0) AS new_sales, coalesce(n.new_revenue, 0)::double AS new_revenue
FROM r LEFT JOIN n ON r.day = n.day
"""

NORMALIZE_SALES_TEXT_SQL = """
SELECT 'region' AS column_name, region AS raw_value,
  CASE lower(regexp_replace(region, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) WHEN 'norte' THEN 'Norte' WHEN 'sur' THEN 'Sur'
       WHEN 'este' THEN 'Este' WHEN 'oeste' THEN 'Oeste' WHEN 'centro' THEN 'Centro' END AS clean_value, count(*) AS rows
FROM registros GROUP BY ALL
UNION ALL
SELECT 'metodo_pago', metodo_pago,
  CASE lower(regexp_replace(metodo_pago, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) WHEN 'tarjeta' THEN 'Tarjeta' WHEN 'paypal' THEN 'PayPal'
       WHEN 'transferencia' THEN 'Transferencia' END, count(*)
FROM registros GROUP BY ALL
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT (row_number() OVER (ORDER BY revenue DESC, id_producto))::int AS rank, id_producto, revenue, sales
FROM (SELECT id_producto, sum(amount) AS revenue, count(*) AS sales FROM ({_SALES_SQL})
      WHERE id_producto IS NOT NULL GROUP BY id_producto HAVING sum(amount) IS NOT NULL)
ORDER BY rank LIMIT 10
"""

STAMP_ARRIVAL_SQL = """
SELECT id_transaccion, source_file, received_at, year(m) AS year, month(m) AS month, day(m) AS day, hour(m) AS hour, minute(m) AS minute
FROM (SELECT *, timezone('Europe/Madrid', received_at) AS m FROM registros)
"""

TRANSACTION_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values FROM registros"
    for c in COLUMNS
)

VALIDATE_TRANSACTIONS_SQL = """
SELECT id_transaccion, source_file, received_at, reasons FROM (
  SELECT *, [x FOR x IN [
    CASE WHEN cantidad BETWEEN 1 AND 10 THEN NULL ELSE 'cantidad' END,
    CASE WHEN coste_envio BETWEEN 2 AND 20 THEN NULL ELSE 'coste_envio' END,
    CASE WHEN descuento BETWEEN 0 AND 0.25 THEN NULL ELSE 'descuento' END,
    CASE WHEN fecha_evento BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2025-10-01 00:00:00' THEN NULL ELSE 'fecha_evento' END,
    CASE WHEN id_cliente >= 1 THEN NULL ELSE 'id_cliente' END,
    CASE WHEN id_producto BETWEEN 1000 AND 2000 THEN NULL ELSE 'id_producto' END,
    CASE WHEN regexp_full_match(lower(id_transaccion), '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}') THEN NULL ELSE 'id_transaccion' END,
    CASE WHEN lower(regexp_replace(metodo_pago, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) IN ('tarjeta', 'paypal', 'transferencia') THEN NULL ELSE 'metodo_pago' END,
    CASE WHEN precio_unitario BETWEEN 5 AND 500 THEN NULL ELSE 'precio_unitario' END,
    CASE WHEN lower(regexp_replace(region, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) IN ('norte', 'sur', 'este', 'oeste', 'centro') THEN NULL ELSE 'region' END
  ] IF x IS NOT NULL] AS reasons FROM registros) WHERE len(reasons) > 0
"""
