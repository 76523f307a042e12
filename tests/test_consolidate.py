"""Consolidated sales: made-up files, and stored files against plain Python."""

import datetime as dt
import os
import re

import pytest

from silverline.functions.sales import DATA_COLUMNS
from silverline.operators.consolidate import consolidate
from silverline.sources.payloads import parse_payloads

SCHEMA = "object_key string, last_modified timestamp, content binary"


def test_dialects_orders_and_repeats(spark):
    # Made-up sales.
    head = list(DATA_COLUMNS)
    first = ["AB", "1", "7", "2024-01-02 03:04:05", "2.0", "1.5", "0", "x", " norte ", "PAYPAL"]
    later = ["ab", "1.5", "7", "2024-01-02", "3", "2", "0.1", "4", "nowhere", "Tarjeta"]
    day = dt.datetime(2024, 1, 1)

    def file(names, *rows, sep=","):
        return "\n".join(sep.join(r) for r in (names, *rows)).encode()

    rows = [
        ("a.csv", day, file(head, first, ["", *first[1:]], ["CD", *first[1:]])),
        # Other order, case, delimiter and spelling; the second "region" is passed over.
        ("b.csv", day + dt.timedelta(1), file([n.upper().replace("_", " ") for n in reversed(head)] + ["Region"], [*reversed(later), "Sur"], sep=";")),
        ("c.csv", day + dt.timedelta(2), file(head[:-1], first[:-1])),  # lacks a column
        ("d.csv", day, b""),
    ]
    got = {r["id_transaccion"]: tuple(r)[1:] for r in consolidate(parse_payloads(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert got == {
        "ab": (None, 7, None, 3, 2.0, 0.1, 4.0, None, "Tarjeta", "b.csv", day + dt.timedelta(1), 2),
        "cd": (1, 7, dt.datetime(2024, 1, 2, 3, 4, 5), 2, 1.5, 0.0, None, "Norte", "PayPal", "a.csv", day, 1),
    }
    assert consolidate(parse_payloads(spark.createDataFrame([], SCHEMA))).count() == 0
