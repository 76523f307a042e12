"""Jobs over the run history (``sensor_runs``) and the ingest listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.functions import time as tparts
from silverline.operators import ledger as led
from silverline.session import prepare, read_table_file
from silverline.sources import listing as L


def _runs(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table_file(spark, root, "sensor_runs")


def iso_timestamp(spark: SparkSession, root: str) -> DataFrame:
    runs = _runs(spark, root)
    parsed = tparts.parse_iso("s3_last_modified")
    return runs.select("run_id", parsed.alias("parsed")).withColumn(
        "canonical", F.when(F.col("parsed").isNotNull(), tparts.iso_utc("parsed"))
    )


def unseen_versions(spark: SparkSession, root: str) -> DataFrame:
    runs = _runs(spark, root)
    listed = L.ingest_versions(read_table_file(spark, root, "bucket_objects"))
    return led.unseen(listed, runs)


def run_status_summary(spark: SparkSession, root: str) -> DataFrame:
    return led.status_summary(_runs(spark, root))


def failed_versions_to_retry(spark: SparkSession, root: str) -> DataFrame:
    runs = _runs(spark, root)
    listed = L.versions(read_table_file(spark, root, "bucket_objects"), markers=True)
    return led.to_retry(runs, listed)


def ledger_reconcile(spark: SparkSession, root: str) -> DataFrame:
    runs = _runs(spark, root)
    listed = L.ingest_versions(read_table_file(spark, root, "bucket_objects"))
    return led.reconcile(listed, runs)


RUN_STATUS_SUMMARY_SQL = """
SELECT status, count(*) AS runs, count(DISTINCT run_key) AS run_keys,
       sum(rows_appended) AS rows_appended,
       avg(CASE WHEN ended_at IS NOT NULL THEN (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 END)::double AS avg_s,
       max(CASE WHEN ended_at IS NOT NULL THEN (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 END)::double AS max_s
FROM sensor_runs GROUP BY status
"""

# Recorded version times parsed as instants ('T' or space, 'Z' or +00:00).
_RUN_VERSIONS_SQL = """
SELECT *, CASE WHEN regexp_matches(s3_last_modified, '^\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?(Z|[+-]\\d{2}:\\d{2})$')
               THEN replace(regexp_replace(s3_last_modified, 'Z$', '+00:00'), ' ', 'T')::timestamptz END AS lm
FROM sensor_runs
"""

LEDGER_RECONCILE_SQL = f"""
WITH listed AS (SELECT DISTINCT object_key, last_modified AS lm FROM bucket_objects
                WHERE starts_with(object_key, 'ingest/') AND NOT ends_with(object_key, '/')),
runs AS (SELECT object_key, lm, count(*) AS attempts, count(*) FILTER (WHERE status = 'SUCCESS') AS ok
         FROM ({_RUN_VERSIONS_SQL}) GROUP BY ALL),
j AS (SELECT l.object_key IS NOT NULL AS listed, r.attempts, coalesce(r.ok, 0) AS ok
      FROM listed l FULL OUTER JOIN runs r ON l.object_key = r.object_key AND l.lm = r.lm),
c AS (SELECT count(*) FILTER (WHERE listed AND ok > 0) AS done,
             count(*) FILTER (WHERE listed AND attempts IS NOT NULL AND ok = 0) AS retry,
             count(*) FILTER (WHERE listed AND attempts IS NULL) AS pending,
             count(*) FILTER (WHERE NOT listed AND attempts IS NOT NULL) AS orphan,
             count(*) FILTER (WHERE ok >= 2) AS double_success FROM j)
SELECT 'done' AS category, done AS versions FROM c UNION ALL SELECT 'retry', retry FROM c
UNION ALL SELECT 'pending', pending FROM c UNION ALL SELECT 'orphan', orphan FROM c
UNION ALL SELECT 'double_success', double_success FROM c
"""

UNSEEN_VERSIONS_SQL = f"""
WITH listed AS (SELECT DISTINCT object_key, last_modified FROM bucket_objects
                WHERE starts_with(object_key, 'ingest/') AND NOT ends_with(object_key, '/')),
runs AS (SELECT object_key, lm, count(*) AS attempts, count(*) FILTER (WHERE status = 'SUCCESS') AS ok
         FROM ({_RUN_VERSIONS_SQL}) GROUP BY ALL)
SELECT l.object_key, l.last_modified, r.attempts IS NOT NULL AS retry
FROM listed l LEFT JOIN runs r ON l.object_key = r.object_key AND l.last_modified = r.lm
WHERE coalesce(r.ok, 0) = 0
"""

FAILED_VERSIONS_TO_RETRY_SQL = f"""
SELECT object_key, lm AS last_modified, count(*) AS attempts, arg_max(status, (started_at, run_id)) AS last_status, max(started_at) AS last_started
FROM ({_RUN_VERSIONS_SQL}) r
WHERE EXISTS (FROM bucket_objects b WHERE b.object_key = r.object_key AND b.last_modified = r.lm)
GROUP BY object_key, lm HAVING count(*) FILTER (WHERE status = 'SUCCESS') = 0
"""
