"""Catalog tables of the ingest: create, append by name, count, views, SQL.

Each logical table ``<namespace>.<name>`` is an external Parquet table with
an explicit location under the warehouse root. Its columns and folder are
stored there too (``_schemas``), as are the views (``_views.json``), so a new
session, or one that used another warehouse in between, attaches them again as
they were. Rows are written per ingest
batch into the partition ``_batch_id = n`` with ``INSERT OVERWRITE ...
PARTITION``: writing a batch again replaces exactly that batch, which makes
a retried or restarted load idempotent. ``read`` hides the batch column.
Compaction writes a table anew in another folder and then switches to it by
adding a small file to ``_schemas``, where a table's latest description counts.

Tables whose columns agree in name and type lie side by side in one folder,
``columns-<digest>/_table=<name>``, so that one Spark job writes, counts or
merges all of them: the number of jobs follows the kinds of tables, not the
number of tables.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from silverline.functions.paths import physical_table_name
from silverline.storage import child_names, path_exists, read_text, replace_text, write_parts

BATCH_COLUMN = "_batch_id"
TABLE_COLUMN = "_table"
#: Start of the names of folders that hold several tables.
SHARED = "columns-"

#: End of the names of files that describe any number of tables, a line each.
_MANY = ".tables"

#: Catalog statements sent at once.
_CATALOG_CALLS = 8
#: Up to so many tables are read by their own folders, more by the folder that they share.
_FOLDERS_BY_NAME = 100


def _shared_folder(schema: T.StructType) -> str:
    """Name of the folder of all tables with these columns, in any order."""
    columns = sorted((f.name, f.dataType.simpleString()) for f in schema.fields)
    return SHARED + hashlib.sha256(json.dumps(columns).encode()).hexdigest()[:16]


def _data_fields(stored: dict) -> list[T.StructField]:
    """Data columns of a stored table, by name: the same for all tables of a shared folder."""
    return sorted((f for f in T.StructType.fromJson(stored).fields if f.name != BATCH_COLUMN), key=lambda f: f.name)


def quote(name: str) -> str:
    """Quote an identifier so spaces and other characters are allowed."""
    return "`" + name.replace("`", "``") + "`"


class Warehouse:
    """Tables of one namespace, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = "silver"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self._told: tuple[list[str], dict[str, dict], dict[str, str]] = ([], {}, {})
        # The namespace folder sits under this warehouse, not under the
        # process's working directory; tables carry their own locations.
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(namespace)} LOCATION '{self.root}/{namespace}'")

    # ----- naming -----
    def ident(self, logical: str) -> str:
        return f"{quote(self.namespace)}.{quote(physical_table_name(logical))}"

    def location(self, logical: str) -> str:
        folder = (self._stored(logical) or {}).get("folder", physical_table_name(logical))
        return f"{self.root}/{self.namespace}/{folder}"

    # ----- catalog state -----
    def _entry(self, logical: str):
        phys = physical_table_name(logical)
        if not self.spark.catalog.tableExists(f"{quote(self.namespace)}.{quote(phys)}"):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.ident(logical)}").collect()
        info = {r["col_name"]: r["data_type"] for r in rows}
        return info

    def exists(self, logical: str) -> bool:
        """True when this warehouse holds the table; its catalog entry is then in place."""
        info = self._entry(logical)
        if info is not None and self._is_here(logical, info):
            return True
        schema = self._stored_schema(logical)
        if schema is not None:
            self._attach(logical, schema, info)
        return schema is not None

    def _is_here(self, logical: str, info: dict) -> bool:
        return (info.get("Location") or "").rstrip("/").removeprefix("file:") == self.location(logical).removeprefix("file:")

    def _attach(self, logical: str, schema: T.StructType, info: dict | None, stored: dict | None = None) -> None:
        """Point the catalog entry at this warehouse.

        An entry of another warehouse is replaced only in a catalog that this
        application has to itself, and only if it is external, so no data goes;
        that warehouse attaches its table again when it is next used. In a
        shared catalog each warehouse needs a namespace of its own.
        """
        if info is not None:
            elsewhere = not (info.get("Location") or "").removeprefix("file:").startswith(self.root.removeprefix("file:") + "/")
            if elsewhere and self.spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
                raise RuntimeError(f"{self.ident(logical)} belongs to another warehouse of this catalog; use another namespace")
            if (info.get("Type") or "").upper() != "EXTERNAL":
                raise RuntimeError(f"{self.ident(logical)} is a managed table at another location")
            self.spark.sql(f"DROP TABLE {self.ident(logical)}")
        cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
        location = f"{self.root}/{self.namespace}/{stored['folder']}" if stored and "folder" in stored else self.location(logical)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.ident(logical)} ({cols}, {BATCH_COLUMN} BIGINT) "
            f"USING parquet PARTITIONED BY ({BATCH_COLUMN}) LOCATION '{location}'"
        )
        # Batches written earlier, or by one job for many tables, are registered.
        self._add_batches(logical, [int(n.split("=")[1]) for n in child_names(self.spark, location) if n.startswith(f"{BATCH_COLUMN}=")])

    def _add_batches(self, logical: str, batches: list[int]) -> None:
        if batches:
            parts = " ".join(f"PARTITION ({BATCH_COLUMN} = {n})" for n in batches)
            self.spark.sql(f"ALTER TABLE {self.ident(logical)} ADD IF NOT EXISTS {parts}")

    def attach_all(self, names: list[str], batch_id: int | None = None) -> None:
        """Put the catalog entries of stored tables in place, with a batch just written to their folders."""
        stored = self.stored()
        known = {r["tableName"] for r in self.spark.sql(f"SHOW TABLES IN {quote(self.namespace)}").collect()}

        def attach(name: str) -> None:
            if physical_table_name(name) not in known:
                self._attach(name, T.StructType.fromJson(stored[name]), None, stored[name])
            elif self.exists(name) and batch_id is not None:
                self._add_batches(name, [batch_id])
                self.spark.catalog.refreshTable(self.ident(name))

        with ThreadPoolExecutor(_CATALOG_CALLS) as pool:
            list(pool.map(attach, names))

    def _describe(self, tables: dict[str, dict]) -> None:
        """Store columns and folders of tables, all in one step, in place of earlier ones."""
        folder = f"{self.root}/_schemas"
        last = max((int(n.split("-")[0]) for n in child_names(self.spark, folder) if n.endswith(_MANY) and n[0] != "."), default=0)
        text = "\n".join(json.dumps(t | {"name": name}) for name, t in tables.items())
        replace_text(self.spark, f"{folder}/{last + 1:08d}-{uuid.uuid4().hex[:8]}{_MANY}", text)

    def _read_descriptions(self) -> tuple[list[str], dict[str, dict], dict[str, str]]:
        """Files read, tables by name, and their names by catalog name. Files never change, so only new ones are read."""
        folder = f"{self.root}/_schemas"
        files = [n for n in child_names(self.spark, folder) if n[0] != "." and n.endswith((".json", _MANY))]
        read, tables, logical = self._told
        if files != read:
            # Files of one table each are older than all others.
            single = [n for n in files if n.endswith(".json") and n not in read]
            found = []
            if single:
                texts = self.spark.read.option("wholetext", "true").option("pathGlobFilter", "*.json").text(folder)
                found = [{"name": file.removesuffix(".json")} | json.loads(text) for text, file in texts.select("value", "_metadata.file_name").collect()]
            for name in files:
                if name.endswith(_MANY) and (single or name not in read):
                    found += [json.loads(line) for line in read_text(self.spark, f"{folder}/{name}").split("\n")]
            tables = tables | {t["name"]: t for t in found}
            logical = {physical_table_name(n): n for n in tables}
            self._told = (files, tables, logical)
        return self._told

    def _stored(self, logical: str) -> dict | None:
        _, tables, names = self._read_descriptions()
        return tables.get(names.get(physical_table_name(logical)))

    def _stored_schema(self, logical: str) -> T.StructType | None:
        stored = self._stored(logical)
        return T.StructType.fromJson(stored) if stored else None

    def stored(self) -> dict[str, dict]:
        """Columns and folder of every table of this warehouse, by name, whatever the catalog knows."""
        return dict(self._read_descriptions()[1])

    def tables(self) -> list[str]:
        """Names of all tables of this warehouse, whatever the catalog knows."""
        return sorted(self.stored())

    def all_columns(self) -> dict[str, list[tuple[str, str]]]:
        """``columns`` of every table of this warehouse, and of tables that only its catalog knows."""
        out = {n: [(f.name, f.dataType.simpleString()) for f in T.StructType.fromJson(t).fields if f.name != BATCH_COLUMN] for n, t in self.stored().items()}
        stored = {physical_table_name(n) for n in out}
        # The catalog may know thousands of tables of other warehouses; one statement tells where they all lie.
        here, about = f"{self.root.removeprefix('file:')}/{self.namespace}/", F.col("information")
        known = self.spark.sql(f"SHOW TABLE EXTENDED IN {quote(self.namespace)} LIKE '*'").where(about.contains(here) & ~about.contains(f"{here}{SHARED}"))
        for row in known.select("tableName", "isTemporary").collect():
            name = row["tableName"]
            if not row["isTemporary"] and name not in stored and name == physical_table_name(name) and self.exists(name):
                out[name] = self.columns(name)
        return out

    def columns(self, logical: str) -> list[tuple[str, str]]:
        """(name, type) of the table's data columns, batch column excluded."""
        schema = self._stored_schema(logical) or self.spark.table(self.ident(logical)).schema
        return [(f.name, f.dataType.simpleString()) for f in schema.fields if f.name != BATCH_COLUMN]

    # ----- DDL and DML -----
    def create(self, logical: str, schema: T.StructType) -> bool:
        """Create the table with ``schema`` if absent; True when created."""
        if self.exists(logical):
            return False
        self._describe({logical: self._description(logical, schema)})
        self._attach(logical, schema, self._entry(logical))
        return True

    def _description(self, logical: str, schema: T.StructType) -> dict:
        folder = f"{_shared_folder(schema)}/{TABLE_COLUMN}={physical_table_name(logical)}"
        return schema.jsonValue() | {"folder": folder}

    def create_all(self, schemas: dict[str, T.StructType]) -> None:
        """Create many new tables. Their catalog entries follow with ``attach_all``."""
        if schemas:
            self._describe({name: self._description(name, schema) for name, schema in schemas.items()})

    def side_by_side(self, names: list[str], stored: dict[str, dict] | None = None) -> dict[str, list[str]]:
        """Tables by the folder that they share; one with a folder of its own comes under that."""
        stored, groups = self.stored() if stored is None else stored, {}
        for name in names:
            folder = stored.get(name, {}).get("folder", physical_table_name(name))
            groups.setdefault(folder.rsplit("/", 1)[0], []).append(name)
        return groups

    def write_side_by_side(self, folder: str, rows: DataFrame, batch_id: int, again: bool = True) -> None:
        """Replace batch ``batch_id`` of all tables in ``rows`` (``_table``: catalog name), which share ``folder``.

        A batch that was never begun need not be written ``again``, which takes
        longer. Tables without rows keep theirs. ``attach_all`` makes the batch known to the catalog.
        """
        rows = rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        write_parts(rows, f"{self.root}/{self.namespace}/{folder}", [TABLE_COLUMN, BATCH_COLUMN], again)

    def _scan(self, folder: str, names: list[str], fields: list[T.StructField]) -> DataFrame | None:
        """Rows of tables that share ``folder``, with ``_table`` and the batch; None if there are no files."""
        base, parts = f"{self.root}/{self.namespace}/{folder}", T.StructType(fields)
        physical = [physical_table_name(n) for n in names]
        shared = folder.startswith(SHARED)
        if shared and len(names) <= _FOLDERS_BY_NAME:
            paths = [p for p in (f"{base}/{TABLE_COLUMN}={n}" for n in physical) if path_exists(self.spark, p)]
        else:
            paths = [base] if path_exists(self.spark, base) else []
        if not paths:
            return None
        if shared:
            parts = parts.add(TABLE_COLUMN, T.StringType())
        rows = self.spark.read.schema(parts.add(BATCH_COLUMN, T.LongType())).option("basePath", base).parquet(*paths)
        if not shared:
            return rows.withColumn(TABLE_COLUMN, F.lit(physical[0]))
        return rows.where(F.col(TABLE_COLUMN).isin(physical)) if len(names) > _FOLDERS_BY_NAME else rows

    def sizes(self, names: list[str]) -> dict[str, tuple[int, int]]:
        """Data files with rows, and rows, of many tables."""
        out, logical = dict.fromkeys(names, (0, 0)), {physical_table_name(n): n for n in names}
        for folder, group in self.side_by_side(names).items():
            # Counting reads no column, so one that no file has will do.
            rows = self._scan(folder, group, [T.StructField("_nothing", T.StringType())])
            if rows is not None:
                counted = rows.groupBy(TABLE_COLUMN).agg(F.countDistinct("_metadata.file_path"), F.count("*"))
                out |= {logical[t]: (files, n) for t, files, n in counted.collect()}
        return out

    def row_counts(self, names: list[str]) -> dict[str, int]:
        return {name: rows for name, (_, rows) in self.sizes(names).items()}

    def read_all(self, names: list[str], columns: dict[str, str]) -> DataFrame:
        """``columns`` (name: type) of many tables in one frame, with each row's ``table_name``."""
        stored, found = self.stored(), []
        for folder, group in self.side_by_side(names, stored).items():
            rows = self._scan(folder, group, _data_fields(stored[group[0]]))
            if rows is not None:
                found.append(rows.select(TABLE_COLUMN, *[F.col(quote(c)).cast(t).alias(c) for c, t in columns.items()]))
        empty = ", ".join(f"{quote(c)} {t}" for c, t in {TABLE_COLUMN: "string", **columns}.items())
        out = self.spark.createDataFrame([], empty)
        for rows in found:
            out = out.unionByName(rows)
        logical = self.spark.createDataFrame([(physical_table_name(n), n) for n in names], f"{TABLE_COLUMN} string, table_name string")
        return out.join(logical, TABLE_COLUMN).select(*[quote(c) for c in columns], "table_name")

    def write_batch(self, logical: str, rows: DataFrame, batch_id: int) -> None:
        """Replace batch ``batch_id`` of the table with ``rows``.

        Columns are matched by name (case-insensitively) and cast to the
        table's types; columns the rows lack are null.
        """
        self.exists(logical)
        by_lower = {c.lower(): c for c in rows.columns}
        select = []
        for name, dtype in self.columns(logical):
            src = by_lower.get(name.lower())
            expr = F.col(quote(src)) if src is not None else F.lit(None)
            select.append(expr.try_cast(dtype).alias(name) if src is not None else expr.cast(dtype).alias(name))
        view = f"_silverline_batch_{uuid.uuid4().hex}"
        rows.select(*select).createOrReplaceTempView(view)
        try:
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.ident(logical)} PARTITION ({BATCH_COLUMN} = {int(batch_id)}) "
                f"SELECT * FROM {view}"
            )
        finally:
            self.spark.catalog.dropTempView(view)

    def read(self, logical: str) -> DataFrame:
        self.exists(logical)
        return self.spark.table(self.ident(logical)).drop(BATCH_COLUMN)

    def read_batch(self, logical: str, batch_id: int) -> DataFrame:
        self.exists(logical)
        return self.spark.table(self.ident(logical)).where(F.col(BATCH_COLUMN) == batch_id).drop(BATCH_COLUMN)

    def row_count(self, logical: str) -> int:
        return self.read(logical).count()

    def file_count(self, logical: str) -> int:
        """Data files that hold the table's rows."""
        self.exists(logical)
        return self.spark.table(self.ident(logical)).agg(F.countDistinct("_metadata.file_path")).first()[0]

    def compact(self, names: list[str], files: int = 1, unfinished: list[int] = ()) -> None:
        """Rewrite each table into at most ``files`` data files, its rows and columns unchanged.

        The new files are complete before a table switches to them, in one
        step, so a stop leaves either the old files or the new ones in use.
        ``unfinished`` batches, which a restarted load will write again, keep a
        partition and files of their own. Nothing else may write to the tables
        meanwhile. The old folders stay in the store, unused.
        """
        stored = self.stored()
        for old, group in self.side_by_side(names, stored).items():
            rows = self._scan(old, group, _data_fields(stored[group[0]]))
            if rows is None:
                continue
            schema = T.StructType(_data_fields(stored[group[0]]))
            folder = f"{_shared_folder(schema)}-{uuid.uuid4().hex[:8]}"
            batch = F.when(F.col(BATCH_COLUMN).isin(*unfinished), F.col(BATCH_COLUMN)).otherwise(F.lit(0))
            spread = F.pmod(F.xxhash64("_metadata.file_path", "_metadata.row_index"), F.lit(max(1, files)))
            rows = rows.withColumn("_part", spread).withColumn(BATCH_COLUMN, batch.cast("bigint"))
            rows.repartition(TABLE_COLUMN, BATCH_COLUMN, "_part").drop("_part").write.partitionBy(TABLE_COLUMN, BATCH_COLUMN).parquet(f"{self.root}/{self.namespace}/{folder}")

            self._describe({name: stored[name] | {"folder": f"{folder}/{TABLE_COLUMN}={physical_table_name(name)}"} for name in group})
            with ThreadPoolExecutor(_CATALOG_CALLS) as pool:
                list(pool.map(self.exists, group))

    # ----- views -----
    def store_views(self, specs: list[tuple[str, int, str]]) -> None:
        """Keep the definitions of views with the warehouse, in place of earlier ones."""
        replace_text(self.spark, f"{self.root}/_views.json", json.dumps([list(s) for s in specs]))

    def open(self) -> list[tuple[str, str, list[str], int]]:
        """Attach all tables and views to this session: (kind, name, columns, rows) of each.

        Views are created again in their order. One whose SQL no longer
        resolves is left out.
        """
        columns = {name: [f["name"] for f in table["fields"] if f["name"] != BATCH_COLUMN] for name, table in self.stored().items()}
        self.attach_all(list(columns))
        rows = self.row_counts(list(columns))
        served = [("table", name, columns[name], rows[name]) for name in sorted(columns)]
        specs = [tuple(s) for s in json.loads(read_text(self.spark, f"{self.root}/_views.json") or "[]")]
        for name, _, status, rows in refresh_views(self.spark, specs):
            if status == "created":
                served.append(("view", name, self.spark.table(quote(name)).columns, rows))
        return served


def append_by_name(table: Warehouse, logical: str, rows: DataFrame, batch_id: int) -> str:
    """Append ``rows`` to ``logical``, creating it from their schema if absent.

    A load whose column names differ as a set (ignoring case) from the
    table's is rejected whole: returns ``'schema_mismatch'``; else
    ``'loaded'``.
    """
    table.create(logical, rows.schema)
    have = {n.lower() for n, _ in table.columns(logical)}
    if have != {c.lower() for c in rows.columns}:
        return "schema_mismatch"
    table.write_batch(logical, rows, batch_id)
    return "loaded"


def refresh_views(spark: SparkSession, specs: list[tuple[str, int, str]]) -> list[tuple[str, int, str, int | None]]:
    """Create or replace session views ``(name, position, sql)`` in order.

    Names are used exactly as given (quoted). A view whose SQL does not
    resolve is reported as ``failed`` and the rest continue. Session views
    accept any name and let later views use earlier ones unqualified.
    """
    out = []
    for name, position, sql in sorted(specs, key=lambda s: s[1]):
        try:
            spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {quote(name)} AS {sql}")
            n = spark.table(quote(name)).count()
            out.append((name, position, "created", n))
        except Exception:
            spark.catalog.dropTempView(name)
            out.append((name, position, "failed", None))
    return out


def run_sql(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Run user SQL (optionally with named parameters) on tables and views."""
    return spark.sql(text, args=args) if args else spark.sql(text)


def append_rows(existing: DataFrame | None, new: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Existing rows then new rows, matched by column name, duplicates kept.

    A missing target (``existing is None``) counts as empty. Columns absent
    on one side are null there; ``columns`` fixes the output order.
    """
    out = new if existing is None else existing.unionByName(new, allowMissingColumns=True)
    if columns:
        out = out.select(*[F.col(quote(c)) if c in out.columns else F.lit(None).alias(c) for c in columns])
    return out
