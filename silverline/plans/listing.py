"""Jobs over the object-store listing: inventory, sensor cursor, zones, layout.

Each job takes a Spark session and the folder holding the Parquet tables,
reads ``bucket_objects`` (the polled listing) and returns a DataFrame.
The operator functions they call take DataFrames and can be fed a live
listing built by ``silverline.sources.listing.listing_from_path``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverline.functions import paths, time as tparts
from silverline.operators.ordering import global_row_number, prior_max
from silverline.session import prepare, read_table_file
from silverline.sources import listing as L

DEFAULT_CURSOR = "2025-01-01T00:00:00+00:00"
INGEST_PREFIX = "ingest/"
LANDING_PREFIX = "landing/parquet/"
HOURLY_PREFIX = "silver/parquet_by_hour/"
LATE_AFTER_S = 60
SMALL_FILE_BYTES = 1_048_576


def _listing(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table_file(spark, root, "bucket_objects")


def _ts(value) -> F.Column:
    """An instant parameter (ISO text or datetime) as a timestamp literal."""
    if value is None:
        return F.lit(None).cast("timestamp")
    if isinstance(value, _dt.datetime):
        return F.lit(value).cast("timestamp")
    return tparts.parse_iso(F.lit(value))


# ---------- inventory ----------

def list_objects(listing: DataFrame, prefix: str = "") -> DataFrame:
    """Every object under ``prefix`` as it now stands, folder markers skipped."""
    return L.latest_objects(listing, prefix).select("object_key", "last_modified", "size_bytes", "etag", "versions")


def list_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    return list_objects(_listing(spark, root), prefix)


def classify_versions(versions: DataFrame) -> DataFrame:
    """Format from the key suffix alone; accepted for ``xlsx`` and ``csv``."""
    fmt = paths.file_format("object_key")
    return versions.select(
        "object_key",
        "last_modified",
        fmt.alias("format"),
        F.coalesce(fmt.isin("xlsx", "csv"), F.lit(False)).alias("accepted"),
        F.when(fmt.isNull(), F.lit("unknown_format")).when(fmt == "xls", F.lit("no_decoder")).alias("reason"),
    )


def classify_format(spark: SparkSession, root: str) -> DataFrame:
    return classify_versions(L.ingest_versions(_listing(spark, root)))


def after_cursor(versions: DataFrame, cursor) -> DataFrame:
    """Versions modified strictly after ``cursor`` (all when it is None)."""
    if cursor is None:
        return versions
    return versions.filter(F.col("last_modified") > _ts(cursor))


def files_after_cursor(spark: SparkSession, root: str, cursor=DEFAULT_CURSOR) -> DataFrame:
    v = after_cursor(L.ingest_versions(_listing(spark, root)), cursor)
    lag = F.unix_micros("first_listed_at") - F.unix_micros("last_modified")
    return v.select(
        "object_key", "last_modified", "first_listed_at", (lag > LATE_AFTER_S * 1_000_000).alias("late")
    )


def advance_cursor(new_versions: DataFrame, cursor, now) -> DataFrame:
    """One row: how many versions are new, and the cursor after the poll.

    The cursor becomes the newest modification time emitted; with nothing
    new it stays, or becomes the poll time on the first poll.
    """
    fallback = _ts(cursor) if cursor is not None else (_ts(now) if now is not None else F.current_timestamp())
    return new_versions.agg(
        F.count("*").alias("n_new"),
        F.coalesce(F.max("last_modified"), fallback).alias("next_cursor"),
    )


def next_cursor(spark: SparkSession, root: str, cursor=DEFAULT_CURSOR, now=None) -> DataFrame:
    v = after_cursor(L.ingest_versions(_listing(spark, root)), cursor)
    return advance_cursor(v, cursor, now)


def arrival_order(versions: DataFrame, name: str = "seq") -> DataFrame:
    """Launch order: oldest first, ties by key in byte order."""
    return global_row_number(versions, [F.col("last_modified"), F.col("object_key")], name)


def order_by_arrival(spark: SparkSession, root: str) -> DataFrame:
    v = L.ingest_versions(_listing(spark, root)).select("object_key", "last_modified")
    return arrival_order(v).select("object_key", "last_modified", "seq")


def run_key(key="object_key", ts="last_modified") -> F.Column:
    """Identifier of a file version: ISO time, a vertical bar, then the key."""
    return F.concat_ws("|", tparts.iso_utc(ts), F.col(key) if isinstance(key, str) else key)


def version_key(spark: SparkSession, root: str) -> DataFrame:
    v = L.ingest_versions(_listing(spark, root))
    return v.select("object_key", "last_modified", run_key().alias("run_key"))


def poll_new_versions(spark: SparkSession, root: str, cursor=DEFAULT_CURSOR, now=None) -> DataFrame:
    """One sensor tick: run requests for every version after the cursor.

    Every request row carries the new cursor; a caller stores it only
    after the requests themselves are recorded.
    """
    cand = after_cursor(L.ingest_versions(_listing(spark, root)), cursor).select("object_key", "last_modified")
    ranked = arrival_order(cand)
    newest = cand.agg(F.max("last_modified").alias("next_cursor"))
    return ranked.crossJoin(F.broadcast(newest)).select(
        "object_key",
        "last_modified",
        tparts.iso_utc("last_modified").alias("lm_iso"),
        run_key().alias("run_key"),
        F.col("seq").cast("int").alias("seq"),
        "next_cursor",
    )


def replay_cursor(versions: DataFrame) -> DataFrame:
    """Replay the strict-cursor sensor over versions as polls first saw them.

    Polls happen at each distinct ``first_listed_at``. Since the cursor is
    the running maximum of emitted modification times and never falls, a
    version is emitted at the poll that first lists it exactly when its
    time is after every version listed at earlier polls; otherwise it is
    lost for good.
    """
    v = versions.select("object_key", "last_modified", "first_listed_at")
    polls = v.select("first_listed_at").distinct()
    polls = global_row_number(polls, [F.col("first_listed_at")], "poll")
    with_prev = prior_max(v, "first_listed_at", "last_modified", "cursor_before")
    out = with_prev.join(polls, "first_listed_at")
    emitted = F.col("cursor_before").isNull() | (F.col("last_modified") > F.col("cursor_before"))
    return out.select(
        "object_key",
        "last_modified",
        F.when(emitted, F.col("poll")).alias("poll"),
        (~emitted).alias("lost"),
    )


def replay_sensor_cursor(spark: SparkSession, root: str) -> DataFrame:
    return replay_cursor(L.ingest_versions(_listing(spark, root)))


# ---------- names and time parts ----------

def key_parts(keys: DataFrame) -> DataFrame:
    return keys.select(
        "object_key",
        paths.base_name("object_key").alias("base_name"),
        paths.stem("object_key").alias("stem"),
        paths.extension("object_key").alias("extension"),
    )


def path_parts(spark: SparkSession, root: str) -> DataFrame:
    return key_parts(_listing(spark, root).select("object_key").distinct())


def table_name(spark: SparkSession, root: str) -> DataFrame:
    keys = L.without_markers(L.under(_listing(spark, root), INGEST_PREFIX)).select("object_key").distinct()
    return keys.select("object_key", paths.table_name("object_key").alias("table_name"))


def instant_parts(instants: DataFrame) -> DataFrame:
    m = tparts.time_parts("last_modified", cast="int")
    u = tparts.time_parts("last_modified", "UTC", parts=tparts.PARTS[:4], cast="int")
    return instants.select(
        "last_modified",
        *[m[p].alias(f"m_{p}") for p in tparts.PARTS],
        *[u[p].alias(f"u_{p}") for p in tparts.PARTS[:4]],
    )


def local_time_parts(spark: SparkSession, root: str) -> DataFrame:
    return instant_parts(_listing(spark, root).select("last_modified").distinct())


def partition_path(spark: SparkSession, root: str) -> DataFrame:
    inst = _listing(spark, root).select("last_modified").distinct()
    return inst.select(
        "last_modified",
        tparts.ingest_folder("last_modified").alias("ingest_path"),
        tparts.hourly_folder("last_modified").alias("hourly_path"),
    )


# ---------- zone and arrival reports ----------

def late_versions_by_zone(versions: DataFrame, threshold_s: int = LATE_AFTER_S) -> DataFrame:
    lag_s = (F.unix_micros("first_listed_at") - F.unix_micros("last_modified")) / 1e6
    return (
        versions.withColumn("zone", paths.zone("object_key"))
        .withColumn("lag_s", lag_s)
        .groupBy("zone")
        .agg(
            F.count("*").alias("versions"),
            F.count(F.when(F.col("lag_s") > threshold_s, 1)).alias("late"),
            F.max("lag_s").cast("double").alias("max_lag_s"),
        )
    )


def late_file_audit(spark: SparkSession, root: str, threshold_s: int = LATE_AFTER_S) -> DataFrame:
    return late_versions_by_zone(L.versions(_listing(spark, root)), threshold_s)


def version_history(versions: DataFrame) -> DataFrame:
    """Keys overwritten at least once: count, span, fastest rewrite, growth."""
    w = Window.partitionBy("object_key").orderBy("last_modified")
    steps = versions.select(
        "object_key",
        "last_modified",
        "size_bytes",
        ((F.unix_micros("last_modified") - F.unix_micros(F.lag("last_modified").over(w))) / 1e6).alias("gap_s"),
        (F.col("size_bytes") >= F.coalesce(F.lag("size_bytes").over(w), F.col("size_bytes"))).alias("ge_prev"),
    )
    return (
        steps.groupBy("object_key")
        .agg(
            F.count("*").alias("versions"),
            F.min("last_modified").alias("first_at"),
            F.max("last_modified").alias("last_at"),
            F.min("gap_s").cast("double").alias("min_gap_s"),
            F.min_by("size_bytes", "last_modified").alias("size_first"),
            F.max_by("size_bytes", "last_modified").alias("size_last"),
            F.bool_and("ge_prev").alias("grew"),
        )
        .filter(F.col("versions") >= 2)
    )


def object_version_history(spark: SparkSession, root: str) -> DataFrame:
    return version_history(L.versions(_listing(spark, root)))


def waiting_files_by_hour(loose: DataFrame, small_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    part = tparts.hour_partition("last_modified")
    return (
        loose.withColumns(part)
        .groupBy("year", "month", "day", "hour")
        .agg(
            F.count("*").alias("files"),
            F.sum("size_bytes").alias("bytes"),
            F.count(F.when(F.col("size_bytes") < small_bytes, 1)).alias("small"),
        )
        .withColumn("avg_bytes", (F.col("bytes") / F.col("files")).cast("double"))
    )


def small_file_report(spark: SparkSession, root: str) -> DataFrame:
    return waiting_files_by_hour(L.loose_parquet(_listing(spark, root), LANDING_PREFIX))


def zone_extension(key) -> F.Column:
    k = F.col(key)
    return F.when(k.endswith("/"), F.lit("/")).otherwise(F.lower(paths.extension(k)))


def storage_summary(listing: DataFrame) -> DataFrame:
    latest = L.latest_objects(listing, markers=True)
    return (
        latest.withColumn("zone", paths.zone("object_key"))
        .withColumn("extension", zone_extension("object_key"))
        .groupBy("zone", "extension")
        .agg(F.count("*").alias("objects"), F.sum("versions").alias("versions"), F.sum("size_bytes").alias("bytes"))
    )


def storage_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return storage_summary(_listing(spark, root))


def arrivals_by_zone_hour(versions: DataFrame) -> DataFrame:
    return (
        versions.withColumn("zone", paths.zone("object_key"))
        .withColumn("hour", F.date_trunc("hour", "last_modified"))
        .groupBy("zone", "hour")
        .agg(
            F.count("*").alias("versions"),
            F.sum("size_bytes").alias("bytes"),
            F.countDistinct("object_key").alias("keys"),
        )
    )


def arrivals_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return arrivals_by_zone_hour(L.versions(_listing(spark, root)))


def daily_trend(versions: DataFrame, origin: str = "2024-01-01") -> DataFrame:
    """Least-squares line through daily arrival counts, zero-filled days included.

    The fit needs only six sums, so it is one aggregation over the per-day
    counts; the calendar of days is generated by Spark from the data's
    first and last dates.
    """
    per_day = versions.groupBy(F.to_date("last_modified").alias("d")).agg(F.count("*").alias("y"))
    bounds = per_day.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("d"))
    series = days.join(per_day, "d", "left").select(
        F.datediff("d", F.lit(origin).cast("date")).cast("double").alias("x"),
        F.coalesce("y", F.lit(0)).cast("double").alias("y"),
    )
    s = series.agg(
        F.count("*").alias("n"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
        F.max("x").alias("xmax"),
    )
    n, sx, sy, sxx, sxy, syy = (F.col(c) for c in ("n", "sx", "sy", "sxx", "sxy", "syy"))
    dxx = sxx - sx * sx / n
    dxy = sxy - sx * sy / n
    dyy = syy - sy * sy / n
    slope = F.when(dxx > 0, dxy / dxx).otherwise(F.lit(0.0))
    intercept = sy / n - slope * sx / n
    r2 = F.when(dyy > 1e-12 * F.greatest(syy, F.lit(1.0)), F.when(dxx > 0, dxy * dxy / (dxx * dyy)).otherwise(F.lit(0.0)))
    return s.filter(n > 0).select(
        n.alias("days"),
        slope.alias("slope"),
        intercept.alias("intercept"),
        r2.alias("r2"),
        (intercept + slope * (F.col("xmax") + 1)).alias("forecast_next"),
    )


def arrival_trend_fit(spark: SparkSession, root: str) -> DataFrame:
    return daily_trend(L.versions(_listing(spark, root)))


# ---------- routing ----------

def route_versions(versions: DataFrame) -> DataFrame:
    accepted = versions.withColumn("format", paths.file_format("object_key")).filter(
        F.col("format").isin("csv", "xlsx")
    )
    return (
        accepted.withColumn("table_name", paths.table_name("object_key"))
        .groupBy("table_name")
        .agg(
            F.count("*").alias("versions"),
            F.countDistinct("object_key").alias("keys"),
            F.array_sort(F.collect_set("format")).alias("formats"),
            F.min("last_modified").alias("first_at"),
        )
    )


def route_to_tables(spark: SparkSession, root: str) -> DataFrame:
    return route_versions(L.ingest_versions(_listing(spark, root)))


def stem_collisions(keys: DataFrame) -> DataFrame:
    k = keys.filter(paths.file_format("object_key").isNotNull()).select(
        "object_key", paths.table_name("object_key").alias("table_name"), paths.folder("object_key").alias("folder")
    )
    # Most tables have one key: count first, collect keys only where shared.
    shared = k.groupBy("table_name").agg(F.count("*").alias("n_keys")).filter(F.col("n_keys") >= 2)
    return (
        k.join(shared.select("table_name"), "table_name", "left_semi")
        .groupBy("table_name")
        .agg(
            F.array_sort(F.collect_list("object_key")).alias("keys"),
            F.count("*").alias("n_keys"),
            F.countDistinct("folder").alias("folders"),
        )
    )


def table_stem_collisions(spark: SparkSession, root: str) -> DataFrame:
    keys = L.without_markers(L.under(_listing(spark, root), INGEST_PREFIX)).select("object_key").distinct()
    return stem_collisions(keys)


# ---------- loose Parquet selection ----------

def select_parquet_files(spark: SparkSession, root: str) -> DataFrame:
    return L.loose_parquet(_listing(spark, root), LANDING_PREFIX).select("object_key", "last_modified", "size_bytes")


def first_files(loose: DataFrame, max_files: int) -> DataFrame:
    """The first ``max_files`` keys in byte order, ranked from 1.

    The cap bounds one organize run, so it is the feature here: Spark plans
    it as a top-k (each task keeps at most ``max_files`` rows).
    """
    if max_files is None or int(max_files) < 1:
        raise ValueError("max_files must be at least 1")
    top = loose.orderBy("object_key").limit(int(max_files))
    return top.withColumn("rank", F.row_number().over(Window.orderBy("object_key")))


def cap_files(spark: SparkSession, root: str, max_files: int = 500) -> DataFrame:
    loose = L.loose_parquet(_listing(spark, root), LANDING_PREFIX)
    return first_files(loose, max_files).select("object_key", "last_modified", F.col("rank").cast("int"))


def hour_destinations(files: DataFrame, hourly_prefix: str = HOURLY_PREFIX) -> DataFrame:
    """UTC-hour partition of each file's modification time and its new key."""
    return files.withColumns(tparts.hour_partition("last_modified")).withColumn(
        "dest_key",
        F.concat(
            F.lit(hourly_prefix),
            F.format_string("year=%d/month=%s/day=%s/hour=%s/", "year", "month", "day", "hour"),
            paths.base_name("object_key"),
        ),
    )


def organize_by_hour(spark: SparkSession, root: str, max_files: int = 500) -> DataFrame:
    loose = L.loose_parquet(_listing(spark, root), LANDING_PREFIX)
    return hour_destinations(first_files(loose, max_files)).select(
        "object_key", "last_modified", "year", "month", "day", "hour", "dest_key"
    )


def group_touched(dest: DataFrame) -> DataFrame:
    return dest.groupBy("year", "month", "day", "hour").agg(
        F.array_sort(F.collect_list("object_key")).alias("keys"), F.count("*").alias("files")
    )


def touched_partitions(spark: SparkSession, root: str, max_files: int = 500) -> DataFrame:
    loose = L.loose_parquet(_listing(spark, root), LANDING_PREFIX)
    return group_touched(hour_destinations(first_files(loose, max_files)))


# Check SQL (DuckDB over the tables as views) giving the same answers as the
# reports above, used to check them.
# ---------- changes of watched folders ----------

def poll_changes(polls: DataFrame) -> DataFrame:
    """Objects that appeared, were overwritten or disappeared from one poll of a prefix to the next.

    ``polls`` lists every object at every poll. Each object is noted at its own
    poll and at the following one, so one aggregation compares all neighbouring
    polls without a join of the listings. Folder markers (keys ending in '/')
    are no objects, but show that an otherwise empty folder was polled.
    """
    w = Window.partitionBy("prefix").orderBy("polled_at")
    times = polls.select("prefix", "polled_at").distinct().withColumn("next_at", F.lead("polled_at").over(w))
    objects = polls.filter(~F.endswith("object_key", F.lit("/"))).join(times, ["prefix", "polled_at"])
    none = F.lit(None).cast("timestamp")
    here = F.struct(F.col("polled_at").alias("at"), F.col("last_modified").alias("now"), none.alias("before"))
    following = F.struct(F.col("next_at").alias("at"), none.alias("now"), F.col("last_modified").alias("before"))
    noted = objects.select("prefix", "object_key", F.inline(F.array(here, following))).filter(F.col("at").isNotNull())
    compared = noted.groupBy("prefix", F.col("at").alias("polled_at"), "object_key").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    change = (
        F.when(F.col("before").isNull(), "added").when(F.col("now").isNull(), "removed").when(F.col("now") != F.col("before"), "overwritten")
    )
    return compared.select(
        "prefix", "polled_at", "object_key", change.alias("change"), F.coalesce("now", "before").alias("last_modified")
    ).filter(F.col("change").isNotNull())


def changes_between_polls(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return poll_changes(read_table_file(spark, root, "listing_polls"))


CHANGES_BETWEEN_POLLS_SQL = """
WITH t AS (SELECT prefix, polled_at, row_number() OVER (PARTITION BY prefix ORDER BY polled_at) AS n
           FROM (SELECT DISTINCT prefix, polled_at FROM listing_polls)),
o AS (SELECT prefix, n, object_key, max(last_modified) AS lm FROM listing_polls JOIN t USING (prefix, polled_at)
      WHERE NOT ends_with(object_key, '/') GROUP BY ALL),
c AS (SELECT coalesce(a.prefix, b.prefix) AS prefix, coalesce(a.n, b.n + 1) AS n, coalesce(a.object_key, b.object_key) AS object_key,
             a.lm AS now, b.lm AS before
      FROM o a FULL OUTER JOIN o b ON a.prefix = b.prefix AND a.object_key = b.object_key AND a.n = b.n + 1)
SELECT prefix, polled_at, object_key,
       CASE WHEN before IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'overwritten' END AS change,
       coalesce(now, before) AS last_modified
FROM c JOIN t USING (prefix, n) WHERE now IS DISTINCT FROM before
"""

LIST_FILES_SQL = """
SELECT object_key, max(last_modified) AS last_modified,
       max_by(size_bytes, last_modified) AS size_bytes,
       max_by(etag, last_modified) AS etag,
       count(DISTINCT last_modified) AS versions
FROM bucket_objects WHERE NOT ends_with(object_key, '/')
GROUP BY object_key
"""

CLASSIFY_FORMAT_SQL = """
SELECT object_key, last_modified, fmt AS format,
       coalesce(fmt IN ('xlsx', 'csv'), false) AS accepted,
       CASE WHEN fmt IS NULL THEN 'unknown_format' WHEN fmt = 'xls' THEN 'no_decoder' END AS reason
FROM (SELECT DISTINCT object_key, last_modified,
        CASE WHEN ends_with(lower(object_key), '.xlsx') THEN 'xlsx'
             WHEN ends_with(lower(object_key), '.xls') THEN 'xls'
             WHEN ends_with(lower(object_key), '.csv') THEN 'csv' END AS fmt
      FROM bucket_objects
      WHERE starts_with(object_key, 'ingest/') AND NOT ends_with(object_key, '/'))
"""

LATE_FILE_AUDIT_SQL = """
WITH v AS (
  SELECT object_key, last_modified, min(first_listed_at) AS fla
  FROM bucket_objects WHERE NOT ends_with(object_key, '/')
  GROUP BY object_key, last_modified)
SELECT CASE WHEN strpos(object_key, '/') > 0 THEN split_part(object_key, '/', 1) || '/' ELSE object_key END AS zone,
       count(*) AS versions,
       count(*) FILTER (WHERE epoch_us(fla) - epoch_us(last_modified) > 60000000) AS late,
       max((epoch_us(fla) - epoch_us(last_modified)) / 1e6)::double AS max_lag_s
FROM v GROUP BY 1
"""


PATH_PARTS_SQL = """
SELECT object_key, b AS base_name, left(b, length(b) - length(e)) AS stem, e AS extension
FROM (SELECT object_key, b, coalesce(regexp_extract(b, '^\\.*[^.].*(\\.[^.]*)$', 1), '') AS e
      FROM (SELECT DISTINCT object_key, regexp_extract(object_key, '([^/]*)$', 1) AS b FROM bucket_objects))
"""

TABLE_NAME_SQL = """
SELECT object_key, lower(regexp_replace(left(b, length(b) - length(e)), '[^\\p{L}\\p{N}]', '_', 'g')) AS table_name
FROM (SELECT object_key, b, coalesce(regexp_extract(b, '^\\.*[^.].*(\\.[^.]*)$', 1), '') AS e
      FROM (SELECT DISTINCT object_key, regexp_extract(object_key, '([^/]*)$', 1) AS b FROM bucket_objects
            WHERE starts_with(object_key, 'ingest/') AND NOT ends_with(object_key, '/')))
"""

VERSION_KEY_SQL = """
SELECT DISTINCT object_key, last_modified,
       CASE WHEN epoch_us(last_modified) % 1000000 = 0 THEN strftime(last_modified AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(last_modified AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') END || '+00:00|' || object_key AS run_key
FROM bucket_objects WHERE starts_with(object_key, 'ingest/') AND NOT ends_with(object_key, '/')
"""

STORAGE_BY_ZONE_SQL = """
WITH v AS (SELECT object_key, last_modified, max(size_bytes) AS size_bytes FROM bucket_objects GROUP BY ALL),
latest AS (SELECT object_key, max_by(size_bytes, last_modified) AS size_bytes, count(*) AS versions FROM v GROUP BY object_key)
SELECT CASE WHEN strpos(object_key, '/') > 0 THEN split_part(object_key, '/', 1) || '/' ELSE object_key END AS zone,
       CASE WHEN ends_with(object_key, '/') THEN '/'
            ELSE lower(coalesce(regexp_extract(regexp_extract(object_key, '([^/]*)$', 1), '^\\.*[^.].*(\\.[^.]*)$', 1), '')) END AS extension,
       count(*) AS objects, sum(versions) AS versions, sum(size_bytes) AS bytes
FROM latest GROUP BY ALL
"""

SMALL_FILE_REPORT_SQL = """
WITH v AS (SELECT object_key, last_modified, max(size_bytes) AS size_bytes FROM bucket_objects
           WHERE starts_with(object_key, 'landing/parquet/') AND ends_with(lower(object_key), '.parquet') GROUP BY ALL),
latest AS (SELECT object_key, max(last_modified) AS lm, max_by(size_bytes, last_modified) AS size_bytes FROM v GROUP BY object_key)
SELECT year(lm AT TIME ZONE 'UTC')::int AS year, lpad(month(lm AT TIME ZONE 'UTC')::varchar, 2, '0') AS month,
       lpad(day(lm AT TIME ZONE 'UTC')::varchar, 2, '0') AS day, lpad(hour(lm AT TIME ZONE 'UTC')::varchar, 2, '0') AS hour,
       count(*) AS files, sum(size_bytes) AS bytes, count(*) FILTER (WHERE size_bytes < 1048576) AS small,
       (sum(size_bytes) / count(*))::double AS avg_bytes
FROM latest GROUP BY ALL
"""

LOCAL_TIME_PARTS_SQL = """
SELECT last_modified, year(m)::int AS m_year, month(m)::int AS m_month, day(m)::int AS m_day, hour(m)::int AS m_hour, minute(m)::int AS m_minute,
       year(u)::int AS u_year, month(u)::int AS u_month, day(u)::int AS u_day, hour(u)::int AS u_hour
FROM (SELECT DISTINCT last_modified, timezone('Europe/Madrid', last_modified) AS m, timezone('UTC', last_modified) AS u FROM bucket_objects)
"""

PARTITION_PATH_SQL = """
SELECT DISTINCT last_modified,
       strftime(timezone('Europe/Madrid', last_modified), 'year=%Y/month=%m/day=%d/hour=%H/minute=%M/') AS ingest_path,
       strftime(timezone('UTC', last_modified), 'year=%Y/month=%m/day=%d/hour=%H/') AS hourly_path
FROM bucket_objects
"""

_VERSIONS_SQL = """
SELECT object_key, last_modified, max(size_bytes) AS size_bytes FROM bucket_objects WHERE NOT ends_with(object_key, '/') GROUP BY ALL
"""

ARRIVALS_PER_HOUR_SQL = f"""
SELECT regexp_extract(object_key, '^([^/]*/?)', 1) AS zone, date_trunc('hour', last_modified) AS hour, count(*) AS versions,
       sum(size_bytes)::bigint AS bytes, count(DISTINCT object_key) AS keys
FROM ({_VERSIONS_SQL}) GROUP BY ALL
"""

OBJECT_VERSION_HISTORY_SQL = f"""
SELECT object_key, count(*) AS versions, min(last_modified) AS first_at, max(last_modified) AS last_at,
       min((epoch_us(last_modified) - epoch_us(before)) / 1e6)::double AS min_gap_s,
       min_by(size_bytes, last_modified) AS size_first, max_by(size_bytes, last_modified) AS size_last,
       bool_and(smaller IS NULL OR size_bytes >= smaller) AS grew
FROM (SELECT *, lag(last_modified) OVER w AS before, lag(size_bytes) OVER w AS smaller FROM ({_VERSIONS_SQL})
      WINDOW w AS (PARTITION BY object_key ORDER BY last_modified))
GROUP BY object_key HAVING count(*) >= 2
"""

ROUTE_TO_TABLES_SQL = f"""
SELECT table_name, count(*) AS versions, count(DISTINCT object_key) AS keys,
       list_sort(list(DISTINCT regexp_extract(lower(object_key), '([a-z]+)$', 1))) AS formats, min(last_modified) AS first_at
FROM (SELECT DISTINCT object_key, last_modified FROM bucket_objects WHERE regexp_matches(lower(object_key), '\\.(csv|xlsx)$'))
JOIN ({TABLE_NAME_SQL}) USING (object_key) GROUP BY table_name
"""

CAP_FILES_SQL = """
SELECT object_key, max(last_modified) AS last_modified, (row_number() OVER (ORDER BY object_key))::int AS rank
FROM bucket_objects WHERE starts_with(object_key, 'landing/parquet/') AND ends_with(lower(object_key), '.parquet')
GROUP BY object_key ORDER BY object_key LIMIT 500
"""

ORGANIZE_BY_HOUR_SQL = f"""
SELECT object_key, last_modified, year(u)::int AS year, strftime(u, '%m') AS month, strftime(u, '%d') AS day, strftime(u, '%H') AS hour,
       strftime(u, 'silver/parquet_by_hour/year=%Y/month=%m/day=%d/hour=%H/') || regexp_extract(object_key, '([^/]*)$', 1) AS dest_key
FROM (SELECT *, timezone('UTC', last_modified) AS u FROM ({CAP_FILES_SQL}))
"""

TOUCHED_PARTITIONS_SQL = f"""
SELECT year, month, day, hour, list(object_key ORDER BY object_key) AS keys, count(*) AS files FROM ({ORGANIZE_BY_HOUR_SQL}) GROUP BY ALL
"""
