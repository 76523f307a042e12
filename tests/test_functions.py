"""Column functions: calendar parts across DST, ISO text, key parts, table names."""

import datetime as dt

from pyspark.sql import functions as F

from silverline.functions import paths, time as tparts


def test_madrid_parts_across_daylight_saving(spark):
    cases = [
        ("2024-03-31 00:59:00", (2024, 3, 31, 1, 59)),
        ("2024-03-31 01:00:00", (2024, 3, 31, 3, 0)),
        ("2024-10-27 00:30:00", (2024, 10, 27, 2, 30)),
        ("2024-10-27 01:30:00", (2024, 10, 27, 2, 30)),
        ("2024-12-31 23:30:00", (2025, 1, 1, 0, 30)),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string").select(F.col("s").cast("timestamp").alias("ts"))
    parts = tparts.time_parts("ts")
    got = [tuple(r) for r in df.select(*[parts[p] for p in tparts.PARTS]).collect()]
    assert got == [e for _, e in cases]


def test_iso_round_trip(spark):
    df = spark.createDataFrame(
        [("2024-01-02T03:04:05+00:00",), ("2024-01-02 03:04:05.5Z",), ("2024-01-02T05:04:05.123456+02:00",), ("junk",)],
        "s string",
    )
    out = df.select(tparts.parse_iso("s").alias("t")).select("t", tparts.iso_utc("t").alias("iso")).collect()
    assert out[0]["iso"] == "2024-01-02T03:04:05+00:00"
    assert out[1]["iso"] == "2024-01-02T03:04:05.500000+00:00"
    assert out[2]["t"] == dt.datetime(2024, 1, 2, 3, 4, 5, 123456)
    assert out[3]["t"] is None


def test_key_parts_and_table_names(spark):
    keys = ["a/x.csv.gz", "a/.p.parquet.crc", "a/_SUCCESS", "ingest/Ventas Año-2024.v2.CSV", "b/X.xlsx", "folder/"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    rows = df.select(
        paths.base_name("k"), paths.stem("k"), paths.extension("k"), paths.table_name("k"), paths.file_format("k")
    ).collect()
    assert tuple(rows[0])[:3] == ("x.csv.gz", "x.csv", ".gz")
    assert tuple(rows[1])[:3] == (".p.parquet.crc", ".p.parquet", ".crc")
    assert tuple(rows[2])[:3] == ("_SUCCESS", "_SUCCESS", "")
    assert rows[3][3] == "ventas_año_2024_v2" and rows[3][4] == "csv"
    assert rows[4][3] == "x" and rows[4][4] == "xlsx"
    assert tuple(rows[5])[:3] == ("", "", "")
    assert rows[0][4] is None


def test_physical_names_stay_distinct():
    assert paths.physical_table_name("caja_año") != paths.physical_table_name("caja_ano")
    assert paths.physical_table_name("lote_001") == "lote_001"
