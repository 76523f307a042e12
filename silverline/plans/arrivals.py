"""Arrival-time stamping end to end: rows → stamped table → SQL answer.

The event table's ``ts`` is taken as each row's UTC arrival instant. Rows
are stamped with Madrid calendar parts, appended to ``silver.events`` and
the daily totals are answered in SQL over that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.functions import time as tparts
from silverline.operators.tables import Warehouse
from silverline.session import new_work_dir, prepare, read_table_file

# Rows and exact 2-decimal value totals per Madrid arrival day.
DAILY_ARRIVALS_SQL = """
SELECT year, month, day,
       count(*) AS n_rows,
       CAST(sum(CAST(value AS DECIMAL(18, 2))) AS DOUBLE) AS total_value
FROM {table}
GROUP BY year, month, day
"""


def load_stamped(spark: SparkSession, rows: DataFrame, warehouse: Warehouse, table: str, arrival: str, batch_id: int = 1) -> None:
    """Stamp ``rows`` by ``arrival`` (Madrid) and append them to ``table``."""
    stamped = tparts.stamp_arrival(rows.filter(F.col(arrival).isNotNull()), arrival)
    warehouse.create(table, stamped.schema)
    warehouse.write_batch(table, stamped, batch_id)


def daily_arrivals_madrid(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    prepare(spark)
    wh = Warehouse(spark, warehouse_root or new_work_dir(spark, "arrivals"))
    load_stamped(spark, read_table_file(spark, root, "events"), wh, "events", "ts")
    return spark.sql(DAILY_ARRIVALS_SQL.format(table=wh.ident("events")))

# The same answer straight from the events table, for checking.
DAILY_ARRIVALS_ORACLE_SQL = """
SELECT year(l) AS year, month(l) AS month, day(l) AS day,
       count(*) AS n_rows, sum(value::decimal(18,2))::double AS total_value
FROM (SELECT *, timezone('Europe/Madrid', timezone('UTC', ts)) AS l FROM events WHERE ts IS NOT NULL)
GROUP BY ALL
"""


# A sample user query: units and revenue per Madrid arrival month, with a
# named parameter.
SAMPLE_USER_SQL = """
SELECT year, month, count(*) AS rows, sum(cantidad) AS units,
       sum(cantidad * precio_unitario * (1 - descuento)) AS gross_revenue
FROM silver.registros
WHERE cantidad >= :min_units
GROUP BY year, month
"""


def run_sql(spark: SparkSession, root: str, sql: str = SAMPLE_USER_SQL, args: dict | None = None,
            warehouse_root: str | None = None) -> DataFrame:
    """Load the sales rows as ``silver.registros`` and run user SQL on them."""
    from silverline.operators.tables import run_sql as run

    prepare(spark)
    wh = Warehouse(spark, warehouse_root or new_work_dir(spark, "sql"))
    load_stamped(spark, read_table_file(spark, root, "registros"), wh, "registros", "received_at")
    return run(spark, sql, {"min_units": 1} if args is None and ":min_units" in sql else args)
