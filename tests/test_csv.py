"""CSV payload parsing on small made-up files, odd ones included."""

import datetime as dt
import random

import pytest

from silverline.sources import csv_lines, csv_text

# Made-up file contents for the test.
FILES = {
    "bom_semicolon.csv": "\ufeff id ;fecha; importe \n1;2025-01-01;-1.5\n\n2;NA;3\n".encode(),
    "repeats.csv": b"v,v,\n1,2,3\n",
    "quoted.csv": b'a,b\n"x, ""y""\nz",2\n"",NULL\n',
    "one_column.csv": b"codigo\n1\nNA\n3\n",
    "too_long.csv": b"a,b\n1,2,3\n",
    "bad_utf8.csv": b"a,b\n\xff\xfe,1\n",
    "empty.csv": b"",
    "header_only.csv": b"id|fecha|valor\n",
    "pipes.csv": b'a,b\n5;" pipe,1\n6;" pipe,2\n7|"x,3\n',
    "crlf_tab.csv": b"a\tb\r\n1\t2\r\n",
}


def parsed(spark):
    rows = [(k, dt.datetime(2024, 1, 1), v) for k, v in FILES.items()]
    df = spark.createDataFrame(rows, "object_key string, last_modified timestamp, content binary")
    return {r["object_key"]: r for r in csv_text.parse(df).collect()}


def test_dialects_and_headers(spark):
    p = parsed(spark)
    assert p["bom_semicolon.csv"]["names"] == ["id", "fecha", "importe"]
    assert p["bom_semicolon.csv"]["records"] == [["1", "2025-01-01", "-1.5"], ["2", None, "3"]]
    assert p["repeats.csv"]["names"] == ["v", "v.1", "Unnamed: 2"]
    assert p["quoted.csv"]["records"] == [['x, "y"\nz', "2"], [None, None]]
    assert p["one_column.csv"]["delimiter"] == "" and p["one_column.csv"]["records"] == [["1"], [None], ["3"]]
    assert p["header_only.csv"]["readable"] and p["header_only.csv"]["records"] == []
    assert p["crlf_tab.csv"]["records"] == [["1", "2"]]
    # Only the file's own delimiter starts a field, so these quotes are ordinary characters.
    assert p["pipes.csv"]["records"] == [['5;" pipe', "1"], ['6;" pipe', "2"], ['7|"x', "3"]]


@pytest.mark.parametrize("delimiter", [",", ";", "\t", "|"])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_divided_reading_gives_the_same_cells(spark, tmp_path, delimiter, end):
    """Blocks of 300 bytes cut records, quoted line breaks and doubled quotes anywhere."""
    rng = random.Random(end + delimiter)
    other = "|" if delimiter == ";" else ";"
    cells = ["a", '"q"', f'"x{delimiter}y"', f'"one{end}two"', '5" pipe', '"d""q"', "", "NA", " ", f'"{end}{end}"', "ñ", f'"a""{end}""b"', f'{other}"']
    lines = ["" if rng.random() < 0.1 else delimiter.join(rng.choice(cells) for _ in range(rng.choice([2, 3, 3]))) for _ in range(300)]
    path = tmp_path / "t.csv"
    path.write_bytes(f"\ufeff a {delimiter}b{delimiter} c{end}{end.join(lines)}{end}".encode())
    small_blocks = spark.newSession()
    small_blocks.conf.set("spark.sql.files.maxPartitionBytes", "300")
    small_blocks.conf.set("spark.sql.files.openCostInBytes", "0")
    header = csv_lines.read_header(small_blocks, str(path))
    found = csv_lines.read_records(small_blocks, str(path), header["delimiter"], len(header["names"])).collect()
    whole = csv_text.parse(spark.createDataFrame([("t.csv", dt.datetime(2024, 1, 1), path.read_bytes())], "object_key string, last_modified timestamp, content binary")).first()
    assert header["names"] == whole["names"] == ["a", "b", "c"]
    assert sorted((r.place, r.fields) for r in found) == list(enumerate(whole["records"]))


def test_large_files_load_like_small_ones(spark, tmp_path):
    from silverline.operators.tables import Warehouse
    from silverline.plans.ingest import ingest_folder

    drop = tmp_path / "drop"
    drop.mkdir()
    (drop / "large.csv").write_bytes(b'n;s\n' + b'1;"a\nb"\n2;NA\n' * 50)
    (drop / "long.csv").write_bytes(b"n,m\n" + b"1,2,3\n" * 100)
    (drop / "small.csv").write_bytes(b"n\n7\n")
    loaded = {}
    for limit in (100, 10**9):
        wh = str(tmp_path / str(limit))
        report = ingest_folder(spark, str(drop), wh, large_csv_bytes=limit, position="place").report
        table = Warehouse(spark, wh).read("large")
        loaded[limit] = [sorted(map(tuple, report.collect())), table.dtypes, sorted(map(tuple, table.collect()))]
    assert loaded[100] == loaded[10**9]
    assert [r[5] for r in loaded[100][0]] == [100, 0, 1]


def test_unreadable_files(spark):
    p = parsed(spark)
    assert p["too_long.csv"]["reason"] == "record_longer_than_header"
    assert p["bad_utf8.csv"]["reason"] == "invalid_utf8"
    assert p["empty.csv"]["reason"] == "empty"
    assert not any(p[k]["readable"] for k in ("too_long.csv", "bad_utf8.csv", "empty.csv"))
