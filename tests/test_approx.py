"""Approximate distinct counts and quantiles against exact answers."""

import os

from pyspark.sql import functions as F

from silverline.functions import sales as S
from silverline.plans import landing, sales


def _check(est, exact):
    if exact < 100:
        assert est == exact
    else:
        assert abs(est - exact) <= 0.05 * exact


def test_distinct_customers_per_region(spark, data_dir):
    for sf in ("sf0.01", "sf0.1", "odd"):
        root = os.path.join(data_dir, sf)
        got = {r[0]: r[1] for r in sales.approx_distinct_customers(spark, root).collect()}
        raw = spark.read.parquet(os.path.join(root, "registros.parquet"))
        exact = raw.groupBy(S.region().alias("r")).agg(F.countDistinct("id_cliente")).collect()
        for region, n in exact:
            _check(got[region], n)


def test_daily_customers_and_producer_events(spark, sf01):
    raw = spark.read.parquet(os.path.join(sf01, "registros.parquet")).filter("fecha_evento is not null and id_cliente is not null")
    exact = {r[0]: r[1] for r in raw.groupBy(F.to_date("fecha_evento")).agg(F.countDistinct("id_cliente")).collect()}
    for day, est in sales.approx_daily_active_customers(spark, sf01).collect():
        _check(est, exact[day])
    rows = spark.read.parquet(os.path.join(sf01, "parquet_rows.parquet"))
    exact = {r[0]: r[1] for r in rows.groupBy("producer").agg(F.countDistinct("event_id")).collect()}
    for producer, n, est in landing.approx_distinct_events_per_producer(spark, sf01).collect():
        _check(est, exact[producer])


def test_price_quantiles_are_close_in_rank(spark, sf01):
    raw = spark.read.parquet(os.path.join(sf01, "registros.parquet")).filter("precio_unitario is not null")
    by_region = {}
    for region, price in raw.select(S.region(), "precio_unitario").collect():
        by_region.setdefault(region, []).append(price)
    for r in sales.approx_price_quantiles(spark, sf01).collect():
        values = sorted(by_region[r["region"]])
        n = len(values)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = sum(v < r[col] for v in values) + 1
            hi = sum(v <= r[col] for v in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
