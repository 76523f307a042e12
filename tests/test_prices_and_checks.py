"""Price history and SQL checks on small tables that the tests make up."""

import datetime as dt
from silverline.operators.prices import update_history

UPLOADS = [
    ("a.csv", 1, "articulo;precio\n007;1.5\n7;2\n8;x\n"),
    ("a.csv", 2, "precio;articulo\n1.50;007\n9;7\n3;7\n;8\n"),  # 7 is listed twice: the last record counts
    ("a.csv", 3, "articulo;otro\n007;1\n"),  # no price column: passed over
    ("a.csv", 4, "articulo;precio\n7;3\n"),
    ("a.csv", 5, "articulo;precio\n"),  # lists nothing
    ("a.csv", 6, "articulo;precio\n007;1.5\n"),
    ("b.csv", 1, "articulo;precio\n007;1e1\nNA;4\n"),
    ("c.csv", 1, ""),
]


def test_price_history_whatever_the_order(spark, tmp_path):
    def day(n):
        return n and dt.datetime(2024, 1, n)

    rows = [(key, day(n), text.encode()) for key, n, text in UPLOADS]
    want = {
        ("a.csv", "007", 1.5, day(1), day(4), 2), ("a.csv", "007", 1.5, day(6), None, 1), ("a.csv", "7", 2.0, day(1), day(2), 1),
        ("a.csv", "7", 3.0, day(2), day(5), 2), ("a.csv", "8", None, day(1), day(4), 2), ("b.csv", "007", 10.0, day(1), None, 1),
    }
    schema = "object_key string, last_modified timestamp, content binary"
    for name, parts in (("once", [rows]), ("late", [rows[3:6], rows[5:], rows[:3], rows])):
        for part in parts:
            history = update_history(spark, spark.createDataFrame(part, schema), str(tmp_path / name))
        assert {tuple(r) for r in history.collect()} == want and history.count() == len(want)
    assert update_history(spark, spark.createDataFrame([], schema), str(tmp_path / "empty")).count() == 0
