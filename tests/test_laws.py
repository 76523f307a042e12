"""Queries without check SQL, tested against brute force and their laws."""

import datetime
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from silverline.operators import layout
from silverline.operators.upsert import KeyedSales
from silverline.plans import listing, sales
from silverline.plans.ingest import ingest_folder
from silverline.session import new_work_dir
from silverline.sources import workbook


def _ingest_versions(root):
    t = pq.read_table(os.path.join(root, "bucket_objects.parquet")).to_pylist()
    v = {}
    for r in t:
        k = r["object_key"]
        if k.startswith("ingest/") and not k.endswith("/"):
            key = (k, r["last_modified"])
            v[key] = min(v.get(key, r["first_listed_at"]), r["first_listed_at"])
    return v


def test_replay_matches_a_poll_by_poll_simulation(spark, sf01):
    versions = _ingest_versions(sf01)
    polls = sorted(set(versions.values()))
    cursor, emitted = None, {}
    for i, p in enumerate(polls, start=1):
        visible = [k for k, fla in versions.items() if fla <= p and k not in emitted]
        new = [k for k in visible if cursor is None or k[1] > cursor]
        for k in new:
            emitted[k] = i
        if new:
            cursor = max([cursor] + [k[1] for k in new] if cursor else [k[1] for k in new])
    got = {(r[0], r[1].replace(tzinfo=None)): (r[2], r[3]) for r in listing.replay_sensor_cursor(spark, sf01).collect()}
    want = {(k[0], k[1].replace(tzinfo=None)): (emitted.get(k), k not in emitted) for k in versions}
    assert got == want


def test_arrival_order_is_a_permutation_in_time_order(spark, sf01):
    rows = listing.order_by_arrival(spark, sf01).orderBy("seq").collect()
    assert [r["seq"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r["last_modified"], r["object_key"].encode()) for r in rows]
    assert keys == sorted(keys)


def test_poll_and_cursor_agree(spark, sf01):
    polled = listing.poll_new_versions(spark, sf01).collect()
    nxt = listing.next_cursor(spark, sf01).collect()[0]
    assert len(polled) == nxt["n_new"]
    assert {r["next_cursor"] for r in polled} == {nxt["next_cursor"]}
    assert all(r["run_key"] == r["lm_iso"] + "|" + r["object_key"] for r in polled)


def test_dedupe_copies_sum_to_rows_and_upsert_keeps_latest(spark, sf01):
    d = sales.dedupe_transactions(spark, sf01)
    total = spark.read.parquet(os.path.join(sf01, "registros.parquet")).count()
    assert d.agg(F.sum("copies")).collect()[0][0] == total
    up = sales.upsert_transactions_by_id(spark, sf01)
    assert up.count() == d.count()
    # Brute force: per id the newest version's row, ties by greatest values.
    raw = spark.read.parquet(os.path.join(sf01, "registros.parquet"))
    order = F.struct("received_at", "source_file", *[c for c in raw.columns[:10]])
    want = raw.groupBy(F.lower("id_transaccion").alias("id_transaccion")).agg(
        F.max_by(F.struct(*raw.columns[1:]), order).alias("r"),
        F.count_distinct("source_file", "received_at").alias("versions"),
    ).select("id_transaccion", "r.*", "versions")
    assert up.exceptAll(want).count() == 0 and want.exceptAll(up).count() == 0


def test_upsert_rerun_of_a_batch_changes_nothing(spark, sf01):
    raw = spark.read.parquet(os.path.join(sf01, "registros.parquet"))
    table = KeyedSales(spark, new_work_dir(spark, "upsert-test"), buckets=4)
    table.merge(raw, 1)
    first = table.table().checkpoint()
    assert table.merge(raw, 2) == 0
    assert table.merge(raw, 1) > 0
    again = table.table()
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0


def test_upsert_counts_each_version_once(spark):
    columns = "id_transaccion string, id_producto long, id_cliente long, fecha_evento timestamp_ntz, cantidad long, precio_unitario double, "
    columns += "descuento double, coste_envio double, region string, metodo_pago string, source_file string, received_at timestamp"

    def version(day, quantity, *ids, file="m"):
        # Sales made up for the test.
        return [(i, 1, 1, datetime.datetime(2024, 5, 1), quantity, 10.0, None, 1.0, "Sur", None, file, datetime.datetime(2024, 5, day)) for i in ids]

    table = KeyedSales(spark, new_work_dir(spark, "upsert-test"), buckets=2)
    first, second, nameless = version(1, 1, "a", "b", "b"), version(2, 2, "A", "c"), version(3, 3, "c", file=None)
    for batch, rows, n in ((1, first, 1), (2, second, 1), (2, second + nameless, 2), (2, nameless, 1), (3, first + nameless, 0)):
        assert table.merge(spark.createDataFrame(rows, columns), batch) == n
    got = {r["id_transaccion"]: (r["cantidad"], r["versions"]) for r in table.table().collect()}
    assert got == {"a": (2, 2), "b": (1, 1), "c": (3, 2)}
    # The versions are counted with the rows; no list of ids and versions is stored beside them.
    assert not os.path.exists(f"{table.root}/id_versions".removeprefix("file:"))


def test_upsert_finishes_a_stopped_swap(spark, sf01, monkeypatch):
    raw = spark.read.parquet(os.path.join(sf01, "registros.parquet"))
    half = F.crc32("source_file") % 2 == 0
    whole = KeyedSales(spark, new_work_dir(spark, "upsert-test"), buckets=4)
    whole.merge(raw.where(half), 1)
    whole.merge(raw.where(~half), 2)
    stopped = KeyedSales(spark, new_work_dir(spark, "upsert-test"), buckets=4)
    stopped.merge(raw.where(half), 1)

    def stop(staging):
        # Some buckets are gone and none has come back yet.
        shutil.rmtree(f"{stopped.root}/rows/bucket=0")
        shutil.rmtree(f"{stopped.root}/rows/bucket=1")
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(stopped, "_swap_in", stop)
        with pytest.raises(InterruptedError):
            stopped.merge(raw.where(~half), 2)
    stopped.merge(raw.where(~half), 2)
    want, got = whole.table(), stopped.table()
    assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0


def test_compaction_writes_up_to_n_files_a_partition(spark, tmp_path, request):
    hours = F.lit("2024").alias("year"), F.lit("03").alias("month"), F.lit("05").alias("day"), F.lpad((F.col("id") % 2).cast("string"), 2, "0").alias("hour")
    spark.range(0, 4000, 1, 12).select("id", *hours).write.partitionBy(*layout.HOUR_COLUMNS).parquet(f"{tmp_path}/hourly")
    # Spark would join partitions as small as these.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled"))
    for n in (4, 1):
        stats = layout.compact_dataset(spark, f"{tmp_path}/hourly", f"{tmp_path}/staged-{n}", n).collect()
        assert [r["rows"] for r in stats] == [2000, 2000]
        assert max(r["files"] for r in stats) <= n
        assert n == 1 or min(r["files"] for r in stats) > 1
    assert spark.read.parquet(f"{tmp_path}/hourly").select(F.sum("id")).first()[0] == sum(range(4000))


def _drop(folder, files):
    """Write files, made up for the test, whose keys and contents are given."""
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content)


def test_no_file_blocks_the_others(spark, tmp_path):
    drop, wh = tmp_path / "drop", str(tmp_path / "wh")
    _drop(drop, {"pipes.csv": b'size,n\n5" pipe,1\n"a,""b""",2\n', "same.csv": b"id,ID\n1,2\n", "again.csv": b"v,v,v.1\n1,2,3\n", "break.csv": b'n,m\n"5\n",1\n'})
    whole = tmp_path / "book.zip"
    import zipfile

    with zipfile.ZipFile(whole, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", "<workbook>" + "x" * 5000 + "</workbook>")
    damaged = bytearray(whole.read_bytes())
    damaged[45:60] = b"\xff" * 15
    (drop / "book.xlsx").write_bytes(bytes(damaged))
    report = {r["table_name"]: (r["status"], r["rows"]) for r in ingest_folder(spark, str(drop), wh).report.collect()}
    assert report == {"pipes": ("loaded", 2), "same": ("rejected", 0), "again": ("rejected", 0), "break": ("loaded", 1), "book": ("rejected", 0)}
    from silverline.operators.tables import Warehouse

    w = Warehouse(spark, wh)
    assert {r["size"] for r in w.read("pipes").collect()} == {'5" pipe', 'a,"b"'}
    assert dict(w.columns("break"))["n"] == "string" and dict(w.columns("break"))["m"] == "bigint"


def test_warehouses_keep_their_own_tables(spark, tmp_path):
    from silverline.operators.tables import Warehouse

    one, two = tmp_path / "one", tmp_path / "two"
    _drop(one, {"kept.csv": b"n\n1\n"})
    _drop(two, {"kept.csv": b"m\n1\n2\n3\n"})
    first, second = Warehouse(spark, str(tmp_path / "wh1")), Warehouse(spark, str(tmp_path / "wh2"))
    ingest_folder(spark, str(one), first.root)
    ingest_folder(spark, str(two), second.root)
    assert [w.row_count("kept") for w in (first, second, first)] == [1, 3, 1]
    assert [w.columns("kept")[0][0] for w in (first, second)] == ["n", "m"]
    # As in a new session, the catalog knows nothing; the columns still hold.
    spark.sql(f"DROP TABLE {first.ident('kept')}")
    _drop(one / "later", {"kept.csv": b"other\n5\n"})
    assert [r["status"] for r in ingest_folder(spark, str(one), first.root).report.collect()] == ["rejected"]
    assert first.row_count("kept") == 1


def test_a_stopped_batch_is_finished_as_recorded(spark, tmp_path):
    from silverline.operators.tables import Warehouse
    from silverline.plans.ingest import IngestStopped

    drop, wh = tmp_path / "drop", str(tmp_path / "wh")
    _drop(drop, {"a.csv": b"n\n1\n2\n", "b.csv": b"n\n3\n", "c.csv": b"n\n4\n"})

    def stop(stage, table, *_):
        if (stage, table) == ("after", "b"):
            raise IngestStopped

    with pytest.raises(IngestStopped):
        ingest_folder(spark, str(drop), wh, stop_hook=stop)
    # Between stop and restart one file disappears and another arrives.
    (drop / "a.csv").unlink()
    _drop(drop, {"d.csv": b"n\n5\n6\n7\n"})
    report = {r["table_name"]: r["rows"] for r in ingest_folder(spark, str(drop), wh).report.collect()}
    assert report == {"b": 1, "c": 1, "d": 3}
    w = Warehouse(spark, wh)
    assert [w.row_count(t) for t in "abcd"] == [0, 1, 1, 3]
    assert ingest_folder(spark, str(drop), wh).new_versions == 0


def test_tables_come_back_after_the_catalog_forgets_them(spark, data_dir):
    from silverline.operators.tables import Warehouse, quote
    from silverline.plans.ingest import ingest
    from silverline.session import read_table_file
    from silverline.sources import listing as L

    root = os.path.join(data_dir, "sf0.001")
    versions = L.ingest_versions(read_table_file(spark, root, "bucket_objects"))
    payloads = read_table_file(spark, root, "ingest_payloads")
    wh_root = new_work_dir(spark, "reattach")
    first = ingest(spark, versions, payloads, wh_root)
    wh = Warehouse(spark, wh_root)
    schemas = {t: spark.table(wh.ident(t)).schema for t in first.tables}
    for t in first.tables:
        spark.sql(f"DROP TABLE {wh.ident(t)}")
    for t, schema in schemas.items():
        data = type(schema)([f for f in schema.fields if f.name != "_batch_id"])
        wh.create(t, data)
    assert {t: wh.row_count(t) for t in first.tables} == first.tables
    assert quote("V Pagos") == "`V Pagos`"


def test_cursor_edges(spark, sf01):
    import datetime as dt

    later = "2030-01-01T00:00:00Z"
    assert listing.poll_new_versions(spark, sf01, cursor=later).count() == 0
    row = listing.next_cursor(spark, sf01, cursor=later).collect()[0]
    assert row["n_new"] == 0 and row["next_cursor"] == dt.datetime(2030, 1, 1)
    now = dt.datetime(2031, 5, 5, 12, 0)
    everything = listing.next_cursor(spark, sf01, cursor=None, now=now).collect()[0]
    assert everything["n_new"] == listing.order_by_arrival(spark, sf01).count()
    at_last = listing.files_after_cursor(spark, sf01, cursor=everything["next_cursor"]).count()
    assert at_last == 0
