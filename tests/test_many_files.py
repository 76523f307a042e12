"""Loads of many files: large ones by many tasks, many tables by few jobs."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from silverline.operators.tables import Warehouse
from silverline.plans.ingest import Ledger, ingest, ingest_folder
from silverline.session import prepare
from silverline.sources import listing


def test_large_files_of_several_dialects_share_their_scans(spark, tmp_path):
    for i, d in enumerate([",", ";", "\t", "|", ","]):
        (tmp_path / f"drop/{i}").mkdir(parents=True)
        lines = "".join(f'{i}{d}"a{d}b\n{n}"\n' for n in range(60))
        (tmp_path / f"drop/{i}/t.csv").write_text(f"n{d} s \n{lines}")
    wh = str(tmp_path / "wh")
    report = ingest_folder(spark, str(tmp_path / "drop"), wh, large_csv_bytes=100, position="place").report.collect()
    assert sorted((r["object_key"], r["status"], r["rows"]) for r in report) == [(f"{i}/t.csv", "loaded", 60) for i in range(5)]
    got = sorted((r["n"], r["place"], r["s"]) for r in Warehouse(spark, wh).read("t").collect())
    assert got == [(i, n + 1, f"a{d}b\n{n}") for i, d in enumerate([",", ";", "\t", "|", ","]) for n in range(60)]


def test_no_task_parses_a_csv_file_of_many_megabytes_whole(spark, tmp_path):
    (tmp_path / "big.csv").write_text("n\n" + "1234567\n" * 2_000_000)
    _, payloads, large = listing.ingest_inputs(spark, str(tmp_path))
    assert payloads.count() == 0 and [r["object_key"] for r in large.collect()] == ["big.csv"]


def test_tables_with_the_same_columns_in_any_order_keep_their_cells(spark, tmp_path):
    rows = [
        ("a.csv", dt.datetime(2024, 1, 1), b"n,s\n1,x\n2,y\n"),
        ("b.csv", dt.datetime(2024, 1, 1), b"s,n\nz,3\n"),
        ("c/b.csv", dt.datetime(2024, 1, 2), b"N,s\nfour,w\n"),
    ]
    files = spark.createDataFrame(rows, "object_key string, last_modified timestamp, content binary")
    wh = str(tmp_path / "wh")
    ingest(spark, files, files, wh)
    tables = Warehouse(spark, wh)
    assert len(list((tmp_path / "wh/_schemas").glob("[!.]*"))) == 1
    assert sorted(tuple(r) for r in tables.read("a").select("n", "s").collect()) == [(1, "x"), (2, "y")]
    assert {tuple(r) for r in tables.read("b").select("n", "s").collect()} == {(3, "z"), (None, "w")}
    misfits = [(r["table_name"], r["row_no"], r["column_name"], r["type"], r["value"]) for r in Ledger(spark, wh).misfits().collect()]
    assert misfits == [("b", 1, "N", "bigint", "four")]


def test_tables_of_other_warehouses_are_not_looked_up(spark, tmp_path, monkeypatch):
    columns = T.StructType([T.StructField("n", T.LongType())])
    other = Warehouse(spark, f"{tmp_path}/other", "lookups")
    other.create_all({f"t{i}": columns for i in range(3)})
    other.attach_all(["t0", "t1", "t2"])
    mine = Warehouse(spark, f"{tmp_path}/mine", "lookups")
    spark.sql(f"CREATE TABLE lookups.by_hand (n BIGINT) USING parquet LOCATION '{mine.location('by_hand')}'")
    asked, exists = [], Warehouse.exists
    monkeypatch.setattr(Warehouse, "exists", lambda self, name: asked.append(name) or exists(self, name))
    assert mine.all_columns() == {"by_hand": [("n", "bigint")]}
    assert asked == ["by_hand"]


def test_few_tasks_list_many_folders(spark):
    prepare(spark)
    assert int(spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")) <= 2 * spark.sparkContext.defaultParallelism


def test_only_later_versions_are_searched_for_cells_that_do_not_fit(spark, tmp_path, monkeypatch):
    # A version's own types fit all of its cells, whatever the search would say.
    monkeypatch.setattr("silverline.plans.ingest._misfits", lambda rec, names, types: F.array(F.struct(F.lit("n").alias("column_name"), F.lit("t").alias("type"), F.lit("v").alias("value"))))
    files = [("ingest/a.csv", dt.datetime(2024, 5, day), text) for day, text in ((1, b"n\n1\n2\n"), (2, b"n\n3\n"))]
    payloads = spark.createDataFrame(files, "object_key string, last_modified timestamp, content binary")
    ingest(spark, payloads, payloads, f"{tmp_path}/wh")
    found = Ledger(spark, f"{tmp_path}/wh").misfits().select("last_modified", "row_no").collect()
    assert [(r["last_modified"].day, r["row_no"]) for r in found] == [(2, 1)]
