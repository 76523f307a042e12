"""Tables and folders over several runs: stops, restarts, compaction, other sessions. All files are made up for the tests."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from silverline.operators import layout
from silverline.operators.tables import Warehouse
from silverline.plans import ingest as ingest_plan
from silverline.plans.ingest import IngestStopped, Ledger, compact_tables, ingest_folder, minute_copy_root
from silverline.session import prepare


def put(folder, name, content, second):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (second, second))


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_no_staged_rows_stay_behind(spark, tmp_path):
    drop, wh = tmp_path / "drop", tmp_path / "wh"
    put(drop, "one.csv", b"n\n1\n", 1_700_000_000)
    put(drop, "two.csv", b"n\n2\n3\n", 1_700_000_060)
    assert ingest_folder(spark, str(drop), str(wh)).tables == {"one": 1, "two": 2}
    assert os.listdir(wh / "_ingest" / "staging") == []


def test_cells_that_do_not_fit_are_recorded_once(spark, tmp_path):
    drop, wh = tmp_path / "drop", str(tmp_path / "wh")
    put(drop, "a/t.csv", b"n,x,ok\n1,1.5,true\n", 1_700_000_000)
    put(drop, "b/t.csv", b"N,X,ok\n194.0,1e3,False\n194.5,abc,yes\nNA,,\n99999999999999999999,1.5f,true\n", 1_700_000_060)
    ingest_folder(spark, str(drop), wh)
    ingest_folder(spark, str(drop), wh)
    found = {(r.row_no, r.column_name, r.type, r.value) for r in Ledger(spark, wh).misfits().collect()}
    assert found == {(2, "N", "bigint", "194.5"), (2, "X", "double", "abc"), (2, "ok", "boolean", "yes"), (4, "N", "bigint", "99999999999999999999"), (4, "X", "double", "1.5f")}
    assert Ledger(spark, wh).misfits().count() == 5
    table = Warehouse(spark, wh).read("t")
    assert rows_of(table.select("n", "x", "ok")) == Counter([(1, 1.5, True), (194, 1000.0, False), (None, None, None), (None, None, None), (None, None, True)])


def test_minute_copy_equals_its_table_after_a_stop(spark, tmp_path, monkeypatch):
    drop, wh = tmp_path / "drop", str(tmp_path / "wh")
    # 00:30 and 01:30 UTC share one local hour in the autumn change.
    for k, second in enumerate((1_729_989_000, 1_729_992_600, 1_700_000_000)):
        put(drop, f"{k}/t.csv", b"n,s\n1,x\n1,x\n2,\n", second)
    put(drop, "other.csv", b"m\n", 1_700_000_000)
    whole = ingest_plan.write_minute_copy

    def stop(*args):
        whole(*args)
        raise IngestStopped

    monkeypatch.setattr(ingest_plan, "write_minute_copy", stop)
    with pytest.raises(IngestStopped):
        ingest_folder(spark, str(drop), wh, minute_copy=True)
    monkeypatch.undo()
    for _ in range(2):
        ingest_folder(spark, str(drop), wh, minute_copy=True)
    w = Warehouse(spark, wh)
    copy = spark.read.parquet(minute_copy_root(w, "t"))
    assert copy.count() == 9 and copy.where("year = 2024 and month = 10 and day = 27 and hour = 2 and minute = 30").count() == 6
    assert rows_of(copy.select("n", "s", *[F.col(c).cast("long") for c in layout.MINUTE_COLUMNS])) == rows_of(w.read("t"))


def test_minute_copy_of_many_files_is_written_by_many_tasks(spark, tmp_path):
    drop, wh = tmp_path / "drop", tmp_path / "wh"
    for k in range(12):
        put(drop, f"t{k}.csv", b"n\n1\n2\n", 1_700_000_000 + 60 * k)
    ingest_folder(spark, str(drop), str(wh), minute_copy=True)
    written = list((wh / "by_minute").rglob("*.parquet"))
    assert len(written) == len({file.parent for file in written}) == 12
    assert len({file.name.split("-")[1] for file in written}) > 1


def test_compaction_keeps_rows_and_record(spark, tmp_path, monkeypatch):
    drop, wh = tmp_path / "drop", str(tmp_path / "wh")
    for k in range(3):
        put(drop, f"{k}/t.csv", b"n,s\n1,x\n1,x\n2,\n", 1_700_000_000 + k)
        ingest_folder(spark, str(drop), wh)
    w = Warehouse(spark, wh)
    before, schema = rows_of(w.read("t")), w.read("t").schema
    # Stopped before the switch: the old files stay in use.
    import silverline.operators.tables as tables

    monkeypatch.setattr(tables, "replace_text", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError, match="stopped"):
        compact_tables(spark, wh)
    monkeypatch.undo()
    assert (w.file_count("t"), rows_of(w.read("t"))) == (3, before)

    # A load that was stopped after its write is finished after the compaction, once.
    put(drop, "late/t.csv", b"n,s\n7,late\n", 1_600_000_000)

    def stop(stage, *_):
        if stage == "after":
            raise IngestStopped

    with pytest.raises(IngestStopped):
        ingest_folder(spark, str(drop), wh, stop_hook=stop)
    assert [tuple(r) for r in compact_tables(spark, wh, 0).collect()] == [("t", 4, 2, 10)]
    ingest_folder(spark, str(drop), wh)
    assert [tuple(r) for r in compact_tables(spark, wh).collect()] == [("t", 2, 1, 10)]
    assert ingest_folder(spark, str(drop), wh).new_versions == 0
    assert rows_of(w.read("t").where("n < 7")) == before and w.read("t").schema == schema


def test_another_session_opens_tables_and_views(spark, tmp_path):
    drop, wh = tmp_path / "drop", str(tmp_path / "wh")
    put(drop, "Caja Año.csv", b"Id,valor total\n1,2.5\n", 1_700_000_000)
    specs = [("V Caja", 2, "SELECT Id FROM base WHERE Id = 1"), ("base", 1, "SELECT * FROM silver.`caja_a_x00f1_o`"), ("broken", 3, "SELECT * FROM silver.missing")]
    ingest_folder(spark, str(drop), wh, view_specs=specs)
    spark.sql(f"DROP TABLE {Warehouse(spark, wh).ident('caja_año')}")
    other = prepare(spark.newSession())
    served = {(kind, name): (columns, rows) for kind, name, columns, rows in Warehouse(other, wh).open()}
    assert served[("table", "caja_año")] == (["Id", "valor total", "year", "month", "day", "hour", "minute"], 1)
    assert served[("view", "V Caja")] == (["Id"], 1)
    assert served.keys() == {("table", "caja_año"), ("view", "base"), ("view", "V Caja")}
    assert other.sql("SELECT count(*) FROM `V Caja`").first()[0] == 1
