"""Jobs over the rows held in landing Parquet files (``parquet_rows``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverline.session import prepare, read_table_file


def _rows(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table_file(spark, root, "parquet_rows")


def hourly_readings(rows: DataFrame) -> DataFrame:
    valid = F.when(~F.isnan("reading"), F.col("reading"))
    return (
        rows.filter(F.col("emitted_at").isNotNull())
        .groupBy("producer", "metric", F.date_trunc("hour", "emitted_at").alias("hour"))
        .agg(
            F.count("*").alias("rows"),
            F.count(valid).alias("readings"),
            F.avg(valid).alias("avg_reading"),
            F.min(valid).alias("min_reading"),
            F.max(valid).alias("max_reading"),
        )
    )


def producer_hourly_readings(spark: SparkSession, root: str) -> DataFrame:
    return hourly_readings(_rows(spark, root))


def resent_events(rows: DataFrame) -> DataFrame:
    """Event ids found in two or more rows, with where and when they occur.

    Resends are a small share of all rows, so the ids seen twice are found
    first with one hash aggregation, and the distinct counts (which need an
    expanded aggregation) run only on those ids' rows.
    """
    ids = rows.filter(F.col("event_id").isNotNull())
    repeated = ids.groupBy("event_id").agg(F.count("*").alias("rows")).filter(F.col("rows") >= 2)
    dup_rows = ids.join(repeated.select("event_id"), "event_id", "left_semi")
    detail = dup_rows.groupBy("event_id").agg(
        F.countDistinct("file_key").alias("files"),
        F.countDistinct("producer").alias("producers"),
        F.min("emitted_at").alias("first_emitted"),
        F.max("emitted_at").alias("last_emitted"),
    )
    return repeated.join(detail, "event_id").select("event_id", "rows", "files", "producers", "first_emitted", "last_emitted")


def landing_duplicate_events(spark: SparkSession, root: str) -> DataFrame:
    return resent_events(_rows(spark, root))


def approx_events_per_producer(rows: DataFrame, lg_k: int = 14) -> DataFrame:
    return rows.groupBy("producer").agg(
        F.count("*").alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("event_id", lg_k)).cast("double").alias("events_est"),
    )


def approx_distinct_events_per_producer(spark: SparkSession, root: str) -> DataFrame:
    return approx_events_per_producer(_rows(spark, root))


def silent_hours(rows: DataFrame) -> DataFrame:
    """Longest stretches of whole UTC hours without a row, between two hours in which the producer sent some.

    The window runs over distinct hours, so its size follows the calendar and
    not the rows of a busy producer.
    """
    hours = rows.filter(F.col("emitted_at").isNotNull()).select("producer", F.date_trunc("hour", "emitted_at").alias("hour")).distinct()
    before = F.lag("hour").over(Window.partitionBy("producer").orderBy("hour"))
    gaps = hours.withColumn("silent_from", before + F.expr("INTERVAL 1 HOUR")).filter(F.col("silent_from") < F.col("hour"))
    length = (F.unix_timestamp("hour") - F.unix_timestamp("silent_from")) / 3600
    return gaps.select("producer", "silent_from", F.col("hour").alias("silent_until"), length.cast("bigint").alias("hours"))


def producer_silent_hours(spark: SparkSession, root: str) -> DataFrame:
    return silent_hours(_rows(spark, root))


PRODUCER_SILENT_HOURS_SQL = """
WITH h AS (SELECT DISTINCT producer, date_trunc('hour', emitted_at) AS hour FROM parquet_rows WHERE emitted_at IS NOT NULL),
g AS (SELECT producer, hour, lead(hour) OVER (PARTITION BY producer ORDER BY hour) AS until FROM h)
SELECT producer, hour + INTERVAL 1 HOUR AS silent_from, until AS silent_until, date_diff('hour', hour, until) - 1 AS hours
FROM g WHERE date_diff('hour', hour, until) > 1
"""

PRODUCER_HOURLY_READINGS_SQL = """
SELECT producer, metric, date_trunc('hour', emitted_at) AS hour, count(*) AS rows,
       count(r) AS readings, avg(r) AS avg_reading, min(r) AS min_reading, max(r) AS max_reading
FROM (SELECT *, CASE WHEN isnan(reading) THEN NULL ELSE reading END AS r
      FROM parquet_rows WHERE emitted_at IS NOT NULL)
GROUP BY ALL
"""

LANDING_DUPLICATE_EVENTS_SQL = """
SELECT event_id, count(*) AS rows, count(DISTINCT file_key) AS files, count(DISTINCT producer) AS producers,
       min(emitted_at) AS first_emitted, max(emitted_at) AS last_emitted
FROM parquet_rows WHERE event_id IS NOT NULL
GROUP BY event_id HAVING count(*) >= 2
"""
