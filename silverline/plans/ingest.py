"""The ingest pipeline: dropped CSV and Excel files → typed catalog tables.

One call handles every new file version:

1. versions of the ingest zone minus those already done (earlier
   successful runs and this warehouse's own ledger), anti-joined in Spark;
2. a batch that a stopped run left unfinished is finished first, with just
   the versions its manifest lists; the others get a new batch, whose
   version list is recorded in a manifest before any write;
3. CSV and workbook payloads are parsed on executors and stored once;
4. per table (the stem of the file name) the first readable version fixes
   the columns and types; versions whose column names differ as a set are
   rejected, like unreadable or unsupported files;
5. each table's rows are stamped with the Madrid calendar parts of their
   file's modification time and written into the table's partition for
   this batch (a retry replaces it), by one job for all tables whose columns
   agree, and,
   if asked for, into a copy with a folder for each arrival minute; cells
   that do not fit their column's type load as null and are recorded;
6. only then are the handled versions committed to the ledger, and
   rejected ones to the quarantine list;
7. views are refreshed and each table's row count is reported.

Only per-table metadata reaches the driver; versions stay in Spark.
"""

from __future__ import annotations

import logging
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from silverline.functions import paths
from silverline.functions import time as tparts
from silverline.functions.paths import physical_table_name
from silverline.operators.layout import write_minute_copy
from silverline.operators.tables import BATCH_COLUMN, SHARED, TABLE_COLUMN, Warehouse, refresh_views
from silverline.session import MADRID, cut_lineage
from silverline.sources.listing import LARGE_CSV_BYTES, ingest_inputs
from silverline.sources.payloads import cells, cells_of, parse_payloads, read_large_csvs, typed_value, types_of
from silverline.storage import child_names, path_exists, remove_made

LEDGER_SCHEMA = (
    "object_key string, last_modified timestamp, format string, table_name string, "
    "status string, reason string, rows bigint, batch_id bigint"
)

MISFIT_SCHEMA = (
    "table_name string, object_key string, last_modified timestamp, row_no bigint, "
    "column_name string, type string, value string, batch_id bigint"
)

# Recorded for a version that disappeared before its batch was finished; it is new again if it comes back.
GONE = "disappeared"

#: Rows of one table that are written by one task, about.
_ROWS_TOGETHER = 500_000

log = logging.getLogger(__name__)


@contextmanager
def _phase(name: str):
    start = time.time()
    yield
    log.info("ingest %s: %.2f s", name, time.time() - start)


class IngestStopped(RuntimeError):
    """Raised by a stop hook to end a run early (used to test restarts)."""


@dataclass
class IngestResult:
    report: DataFrame
    tables: dict[str, int] = field(default_factory=dict)
    views: list = field(default_factory=list)
    batch_id: int | None = None
    new_versions: int = 0


class Ledger:
    """Ingest bookkeeping under ``<warehouse>/_ingest``.

    ``manifest/batch_id=n`` lists a batch's versions before any write;
    ``ledger/batch_id=n`` records every handled version after the writes;
    ``quarantine/batch_id=n`` keeps the rejected ones with their reason, and
    ``misfits/batch_id=n`` every cell that did not fit its column. A batch
    with a manifest and no ledger entry is unfinished.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/") + "/_ingest"

    def _read(self, name: str, schema: str) -> DataFrame | None:
        path = f"{self.root}/{name}"
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.schema(schema).parquet(path)

    def handled(self) -> DataFrame | None:
        ledger = self._read("ledger", LEDGER_SCHEMA)
        return ledger.filter(~F.col("reason").eqNullSafe(GONE)) if ledger is not None else None

    def manifest(self, batch_id: int) -> DataFrame:
        """The versions that a batch was recorded with."""
        listed = self._read("manifest", "object_key string, last_modified timestamp, batch_id bigint")
        return listed.filter(F.col("batch_id") == batch_id).drop("batch_id")

    def batches(self) -> tuple[set[int], set[int]]:
        """(batch ids with a manifest, batch ids committed)."""
        out = []
        for name in ("manifest", "ledger"):
            df = self._read(name, "batch_id bigint")
            out.append({r[0] for r in df.select("batch_id").distinct().collect()} if df is not None else set())
        return out[0], out[1]

    def misfits(self) -> DataFrame:
        """Cells that loaded as null because they did not fit their column's type."""
        found = self._read("misfits", MISFIT_SCHEMA)
        return (self.spark.createDataFrame([], MISFIT_SCHEMA) if found is None else found).drop("batch_id")

    def record_misfits(self, cells: DataFrame, batch_id: int) -> None:
        self._write("misfits", cells, batch_id, in_one_file=False)

    def _write(self, name: str, df: DataFrame, batch_id: int, in_one_file: bool = True) -> None:
        df = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        (
            (df.coalesce(1) if in_one_file else df.hint("rebalance"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{self.root}/{name}")
        )

    def record_manifest(self, versions: DataFrame, batch_id: int) -> None:
        self._write("manifest", versions.select("object_key", "last_modified"), batch_id)

    def commit(self, outcomes: DataFrame, batch_id: int) -> None:
        self._write("quarantine", outcomes.filter(F.col("status") == "rejected"), batch_id)
        self._write("ledger", outcomes, batch_id)


def ingest(
    spark: SparkSession,
    versions: DataFrame,
    payloads: DataFrame,
    warehouse_root: str,
    namespace: str = "silver",
    done: DataFrame | None = None,
    view_specs: list | None = None,
    tz: str = MADRID,
    stop_hook=None,
    order_cols: tuple[str, ...] = ("last_modified", "object_key"),
    parallel_tables: int = 8,
    minute_copy: bool = False,
    list_again=None,
    large_files: DataFrame | None = None,
    position: str | None = None,
) -> IngestResult:
    """Load every new file version into its table and report the outcomes.

    ``versions``: ``object_key, last_modified`` of the ingest zone.
    ``payloads``: ``object_key, last_modified, content`` for those versions.
    ``done``: versions already ingested elsewhere (skipped, no report row).
    ``stop_hook(stage, table, rows, warehouse, batch_id)`` may raise
    ``IngestStopped`` to stop the run at a table write.
    ``order_cols``: the order in which versions are handled (it decides
    which version of a new table defines its columns); extra columns named
    here must be present in ``versions``.
    ``parallel_tables``: how many table writes run at once.
    ``minute_copy``: also keep each table's rows as Parquet files in folders
    of their arrival minute (see ``minute_copy_root``).
    ``list_again()`` returns the versions there are now. A version that was
    overwritten before its content was read is then left to the next run.
    ``large_files``: ``object_key, last_modified, path`` of CSV versions too
    large for one task; they are read from their paths, not from ``payloads``.
    ``position``: name of a further column in new tables for each row's place
    in its file, from 1.
    """
    ledger = Ledger(spark, warehouse_root)
    extra = [c for c in order_cols if c not in ("object_key", "last_modified")]
    v = versions.select("object_key", "last_modified", *extra).dropDuplicates(["object_key", "last_modified"])
    skip = [d.select("object_key", "last_modified") for d in (done, ledger.handled()) if d is not None]
    for s in skip:
        v = v.join(s, ["object_key", "last_modified"], "left_anti")
    with _phase("new versions"):
        v = cut_lineage(v)
        n_new = v.count()
    manifests, committed = ledger.batches()
    options = (payloads, warehouse_root, namespace, tz, stop_hook, order_cols, parallel_tables, minute_copy, list_again, large_files, position)
    batches, tables = [], {}
    for batch_id in sorted(manifests - committed):
        recorded = ledger.manifest(batch_id)
        batches.append(batch_id)
        tables |= _ingest_batch(spark, ledger, v.join(recorded, ["object_key", "last_modified"], "left_semi"), batch_id, True, *options)
        v = v.join(recorded, ["object_key", "last_modified"], "left_anti")
    if not v.isEmpty():
        batches.append(max(manifests | committed | {0}) + 1)
        ledger.record_manifest(v, batches[-1])
        tables |= _ingest_batch(spark, ledger, v, batches[-1], False, *options)
    with _phase("views"):
        views = refresh_views(spark, view_specs) if view_specs else []
        if view_specs:
            created = {name for name, _, status, _ in views if status == "created"}
            Warehouse(spark, warehouse_root, namespace).store_views([v for v in view_specs if v[0] in created])
    if not batches:
        return IngestResult(spark.createDataFrame([], LEDGER_SCHEMA).drop("batch_id", "reason"), {}, views, None, 0)
    report = spark.read.schema(LEDGER_SCHEMA).parquet(f"{ledger.root}/ledger")
    report = report.filter(F.col("batch_id").isin(batches) & ~F.col("reason").eqNullSafe(GONE))
    return IngestResult(report.drop("batch_id", "reason"), tables, views, batches[-1], n_new)


def _ingest_batch(
    spark: SparkSession, ledger: Ledger, v: DataFrame, batch_id: int, again: bool, payloads: DataFrame, warehouse_root: str,
    namespace: str, tz: str, stop_hook, order_cols: tuple[str, ...], parallel_tables: int, minute_copy: bool, list_again,
    large_files: DataFrame | None, position: str | None,
) -> dict[str, int]:
    """Load the versions ``v`` of one recorded batch, ``again`` if it was stopped; returns the row counts of its tables."""
    wh = Warehouse(spark, warehouse_root, namespace)
    recorded = ledger.manifest(batch_id)
    small, told, large, made = v, [], None, []
    if large_files is not None:
        found = large_files.join(v, ["object_key", "last_modified"], "left_semi")
        small = v.join(found, ["object_key", "last_modified"], "left_anti")
        files = found.collect()
        if files:
            made.append(f"{ledger.root}/staging/large-batch_id={batch_id}-{uuid.uuid4().hex[:8]}")
            with _phase("parse large files"):
                told, large = read_large_csvs(spark, files, made[0])
    content = payloads.select("object_key", "last_modified", "content").join(small, ["object_key", "last_modified"], "left_semi")
    # Many files are few bytes, but much work: all tasks take part.
    content = content.repartition(_tasks(spark), "object_key", "last_modified")
    with _phase("parse"):
        parsed = cut_lineage(parse_payloads(content))
        if list_again:
            v = cut_lineage(v.join(list_again().select("object_key", "last_modified"), ["object_key", "last_modified"], "left_semi"))
    found = parsed.select("object_key", "last_modified", "readable", "reason", "names", F.size("records").alias("n_rows"))
    if told:
        found = found.unionByName(spark.createDataFrame(told, "object_key string, last_modified timestamp, readable boolean, reason string, names array<string>, n_rows bigint"))
    meta = (
        v.withColumn("format", paths.file_format("object_key"))
        .withColumn("table_name", paths.table_name("object_key"))
        .join(found, ["object_key", "last_modified"], "left")
    )
    with _phase("decide"):
        decided = _decide(meta, wh, list(order_cols), position)
        decided = cut_lineage(decided)

    # Only the version that creates a table fixes its column types, so types
    # are inferred from those versions' cells alone.
    with _phase("types"):
        defining = decided.filter(F.col("defines")).select("object_key", "last_modified", "table_name", "names")
        sample = cells(parsed.join(defining.select("object_key", "last_modified"), ["object_key", "last_modified"], "left_semi"))
        if large is not None:
            sample = sample.unionByName(cells_of(large.join(F.broadcast(defining.select("object_key", "last_modified", "names")), ["object_key", "last_modified"])))
        types = types_of(sample).groupBy("object_key", "last_modified").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("pos", "type"))), lambda x: x["type"]).alias("types")
        )
        schemas = (
            defining.join(types, ["object_key", "last_modified"], "left")
            .withColumn("types", F.coalesce("types", F.transform("names", lambda x: F.lit("double"))))
            .select("table_name", "names", "types")
            .collect()
        )
    new, kinds = {}, {t: T._parse_datatype_string(t) for t in {t for r in schemas for t in r["types"]}}
    for r in schemas:
        fields = [T.StructField(n, kinds[t]) for n, t in zip(r["names"], r["types"])]
        fields = [f for f in fields if f.name.lower() not in (*tparts.PARTS, position)] + ([T.StructField(position, T.LongType())] if position else [])
        new[r["table_name"]] = T.StructType(fields + [T.StructField(p, T.LongType()) for p in tparts.PARTS])
    with _phase("create tables"):
        wh.create_all(new)
    # A stopped attempt may have written rows of files that have disappeared since.
    gone = recorded.join(v, ["object_key", "last_modified"], "left_anti").withColumn("table_name", paths.table_name("object_key"))
    for name in [r[0] for r in gone.select("table_name").distinct().collect()]:
        if wh.exists(name):
            wh.write_batch(name, spark.createDataFrame([], wh.read(name).schema), batch_id)

    # All cells of a CSV version fit the types that were inferred from them.
    own_types = (F.col("defines") & (F.col("format") == "csv")).alias("_own_types")
    loaded = decided.filter(F.col("status") == "loaded").select("object_key", "last_modified", "table_name", "names", "n_rows", own_types)
    names = sorted(loaded.select("table_name").distinct().toPandas()["table_name"])
    columns = wh.all_columns()
    groups = wh.side_by_side(names)
    # Data columns of each folder's tables: the place and type of each cell of its staged rows.
    laid = {folder: [(c, t) for c, t in sorted(columns[group[0]]) if c.lower() not in (*tparts.PARTS, position)] for folder, group in groups.items()}
    folders = spark.createDataFrame([(f, [c.lower() for c, _ in cols], [t for _, t in cols]) for f, cols in laid.items()], "_folder string, _columns array<string>, _types array<string>")
    placed = spark.createDataFrame(
        [(n, physical_table_name(n), folder) for folder, group in groups.items() for n in group], f"table_name string, {TABLE_COLUMN} string, _folder string"
    )
    shares = loaded.groupBy("table_name").agg(F.greatest(F.ceil(F.sum("n_rows") / _ROWS_TOGETHER), F.lit(1)).alias("_shares"))
    lower = F.transform("names", F.lower)
    # Where each column of the table stands in the version's records.
    loaded = loaded.join(placed.join(F.broadcast(folders), "_folder"), "table_name").join(shares, "table_name").withColumn(
        "_places", F.transform("_columns", lambda c: F.array_position(lower, c).cast("int") - 1)
    ).withColumn("names", F.transform("_places", lambda i: F.get("names", i)))
    loaded = cut_lineage(loaded.select("object_key", "last_modified", "table_name", TABLE_COLUMN, "_folder", "_shares", "_types", "_places", "names", "_own_types"))

    def staged(records: DataFrame) -> DataFrame:
        """Records with their cells in the order of ``laid``, and the cells that don't fit."""
        laid_out = records.withColumn("_cells", F.transform("_places", lambda i: F.get("rec", i)))
        share = F.pmod(F.xxhash64("object_key", "last_modified", F.floor(F.col("place") / 10_000)), F.col("_shares"))
        misfits = F.when(~F.col("_own_types"), _misfits(F.col("_cells"), F.col("names"), F.col("_types")))
        return laid_out.select(
            "table_name", TABLE_COLUMN, "_folder", "object_key", "last_modified", "place", share.alias("_share"), F.col("_cells").alias("rec"), misfits.alias("misfits")
        )

    rows = staged(parsed.select("object_key", "last_modified", "records").join(loaded, ["object_key", "last_modified"]).select("*", F.posexplode("records").alias("place", "rec")))
    if len(names) > 1:
        # Stage the rows once, partitioned by the tables' shared folder, so
        # each write reads only its own part instead of every parsed file.
        made.append(f"{ledger.root}/staging/batch_id={batch_id}-{uuid.uuid4().hex[:8]}")
        with _phase("stage rows"):
            rows.write.partitionBy("_folder").parquet(made[-1])
        rows = spark.read.schema(rows.schema).parquet(made[-1])
    if large is not None:
        rows = rows.unionByName(staged(large.join(F.broadcast(loaded), ["object_key", "last_modified"])))

    def stamped(src: DataFrame, folder: str, cols: list[tuple[str, str]]) -> DataFrame:
        """Rows of tables with these columns, typed and with their arrival, and their ``_table``."""
        at = {c: i for i, (c, _) in enumerate(laid[folder])}
        data = [typed_value(F.get("rec", F.lit(at[c])), t).alias(c) for c, t in cols if c in at]
        if position:
            data.append((F.col("place") + 1).cast("bigint").alias(position))
        return tparts.stamp_arrival(src.select(TABLE_COLUMN, "last_modified", *data), "last_modified", tz).drop("last_modified")

    def rows_of(folder: str) -> DataFrame:
        """Staged rows of a folder, those of many tables dealt out to all tasks by table."""
        found = rows.filter(F.col("_folder") == folder)
        return found.repartition(_tasks(spark), TABLE_COLUMN, "_share") if len(groups[folder]) > 1 else found

    def write_table(name: str) -> None:
        folder = next(f for f in groups if name in groups[f])
        table_rows = stamped(rows.filter((F.col("_folder") == folder) & (F.col("table_name") == name)), folder, columns[name]).drop(TABLE_COLUMN)
        if stop_hook:
            stop_hook("before", name, table_rows, wh, batch_id)
        wh.write_batch(name, table_rows, batch_id)
        if stop_hook:
            stop_hook("after", name, table_rows, wh, batch_id)

    def write_group(folder: str) -> None:
        group = groups[folder]
        if not folder.startswith(SHARED):
            write_table(group[0])
            return
        wh.write_side_by_side(folder, stamped(rows_of(folder), folder, sorted(columns[group[0]])), batch_id, again)

    with _phase("write tables"):
        if stop_hook:
            for name in names:
                write_table(name)
        else:
            # Submitting several jobs at once keeps the executors busy
            # instead of idling between small ones.
            with ThreadPoolExecutor(max_workers=max(1, parallel_tables)) as pool:
                list(pool.map(write_group, groups))
    with _phase("attach tables"):
        wh.attach_all(sorted({*names, *new}), batch_id)
    if minute_copy:
        with _phase("minute copy"):
            begun = set(child_names(spark, f"{wh.root}/by_minute"))
            for folder, group in groups.items():
                apart = [n for n in group if physical_table_name(n) in begun]
                for name in apart:
                    write_minute_copy(wh.read_batch(name, batch_id).hint("rebalance", *[F.col(c) for c in tparts.PARTS]), minute_copy_root(wh, name), BATCH_COLUMN, batch_id, again)
                # Many folders are few bytes, but much work: all tasks take part.
                together = rows.filter((F.col("_folder") == folder) & ~F.col("table_name").isin(apart)).repartition(
                    _tasks(spark), TABLE_COLUMN, F.date_trunc("minute", "last_modified"), "_share"
                )
                if len(apart) < len(group):
                    write_minute_copy(stamped(together, folder, sorted(columns[group[0]])), f"{wh.root}/by_minute", BATCH_COLUMN, batch_id, again, TABLE_COLUMN)
    with _phase("misfit cells"):
        if names:
            cells_ = rows.where(F.size("misfits") > 0).select("table_name", "object_key", "last_modified", (F.col("place") + 1).cast("bigint").alias("row_no"), F.explode("misfits").alias("cell"))
            ledger.record_misfits(cells_.select("table_name", "object_key", "last_modified", "row_no", "cell.*"), batch_id)
    outcomes = decided.select(
        "object_key", "last_modified", "format", "table_name", "status", "reason",
        F.when(F.col("status") == "loaded", F.coalesce("n_rows", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows"),
    )
    gone = gone.select("*", F.lit("rejected").alias("status"), F.lit(GONE).alias("reason"), F.lit(0).cast("bigint").alias("rows"))
    with _phase("commit"):
        ledger.commit(outcomes.unionByName(gone, allowMissingColumns=True), batch_id)
        for folder in made:
            remove_made(spark, folder)
    with _phase("count rows"):
        return wh.row_counts(names)


def _own_minute_root(wh: Warehouse, table: str) -> str:
    return f"{wh.root}/by_minute/{physical_table_name(table)}"


def minute_copy_root(wh: Warehouse, table: str) -> str:
    """Folder of a table's copy by arrival minute (a copy that was begun in a folder of the table's own stays there)."""
    own = _own_minute_root(wh, table)
    return own if path_exists(wh.spark, own) else f"{wh.root}/by_minute/{TABLE_COLUMN}={physical_table_name(table)}"


def _tasks(spark: SparkSession) -> int:
    """Tasks over which work that is small in bytes is spread."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)


def _misfits(rec: F.Column, names: F.Column, types: F.Column) -> F.Column:
    """Cells of a record with a value that has no place in their column's type."""

    def misfit(z: F.Column) -> F.Column:
        cell, value = z["cell"], typed_value(z["cell"], "string")
        lost = F.lit(False)
        for kind in ("bigint", "double", "boolean", "timestamp_ntz"):
            lost = F.when(z["type"] == kind, typed_value(cell, kind).isNull()).otherwise(lost)
        return F.when(lost & value.isNotNull(), F.struct(z["name"].alias("column_name"), z["type"].alias("type"), value.alias("value")))

    return F.array_compact(F.transform(F.arrays_zip(rec.alias("cell"), names.alias("name"), types.alias("type")), misfit))


def compact_tables(spark: SparkSession, warehouse_root: str, files: int = 1, namespace: str = "silver") -> DataFrame:
    """Merge the data files of every ingested table into at most ``files``.

    Returns table_name, files_before, files_after and rows of the tables that
    hold rows. What later ingests treat as new does not change, and a load
    that was stopped can still be finished.
    """
    wh = Warehouse(spark, warehouse_root, namespace)
    manifests, committed = Ledger(spark, warehouse_root).batches()
    before = {t: n for t, (n, _) in wh.sizes(wh.tables()).items() if n}
    wh.compact(list(before), files, sorted(manifests - committed))
    done = [(t, before[t], *after) for t, after in wh.sizes(list(before)).items()]
    return spark.createDataFrame(done, "table_name string, files_before bigint, files_after bigint, rows bigint")


def _decide(meta: DataFrame, wh: Warehouse, order_cols: list[str], position: str | None = None) -> DataFrame:
    """Status of each version, in (last_modified, object_key) order per table.

    The first readable version of a table that does not exist yet defines
    it; an existing table's columns come from the catalog. Other versions
    load when their column names match as a set (ignoring case and the
    arrival columns), else they are rejected as ``schema_mismatch``.
    """
    spark = meta.sparkSession
    existing = [(name, [c for c, _ in cols]) for name, cols in wh.all_columns().items()]
    known = spark.createDataFrame(existing, "table_name string, table_cols array<string>")

    def key_set(c):
        lowered = F.transform(c, lambda x: F.lower(x))
        return F.array_sort(F.array_distinct(F.filter(lowered, lambda x: ~x.isin(*tparts.PARTS, *([position] if position else [])))))

    w = Window.partitionBy("table_name").orderBy(*order_cols)
    ok_format = F.col("format").isin("csv", "xlsx")
    # A catalog table can't hold two names that differ only in case.
    distinct = F.size(F.array_distinct(F.transform("names", lambda x: F.lower(x)))) == F.size("names")
    readable = ok_format & F.coalesce(F.col("readable") & distinct, F.lit(False))
    m = meta.join(known, "table_name", "left").withColumn("_readable", readable)
    first = F.first(F.when(F.col("_readable"), F.struct("last_modified", "object_key", "names")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    m = m.withColumn("_first", first)
    is_first = (
        F.col("table_cols").isNull()
        & F.col("_readable")
        & (F.col("_first.last_modified") == F.col("last_modified"))
        & (F.col("_first.object_key") == F.col("object_key"))
    )
    target = F.coalesce(key_set(F.col("table_cols")), key_set(F.col("_first.names")))
    status_reason = (
        F.when(F.col("format").isNull(), F.lit("unknown_format"))
        .when(F.col("format") == "xls", F.lit("no_decoder"))
        .when(F.coalesce(F.col("readable"), F.lit(False)) & ~distinct, F.lit("ambiguous_columns"))
        .when(~F.col("_readable"), F.lit("unreadable"))
        .when(key_set(F.col("names")) != target, F.lit("schema_mismatch"))
    )
    return m.withColumn("reason", status_reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("rejected"))
    ).withColumn("defines", F.coalesce(is_first, F.lit(False)))


def ingest_folder(spark: SparkSession, root: str, warehouse_root: str, namespace: str = "silver",
                  view_specs: list | None = None, large_csv_bytes: int = LARGE_CSV_BYTES, **options) -> IngestResult:
    """Ingest every new file under ``root`` (keys relative to it)."""
    versions, payloads, large = ingest_inputs(spark, root, large_csv_bytes)
    return ingest(spark, versions, payloads, warehouse_root, namespace, view_specs=view_specs, large_files=large, **options)
