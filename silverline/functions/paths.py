"""Object-key helpers: base name, stem, extension, zone, format and table name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(key) -> Column:
    """Text after the last ``/`` (empty for folder markers)."""
    return F.substring_index(_col(key), "/", -1)


def extension(key) -> Column:
    """From the last ``.`` of the base name, case kept; ``''`` when the base
    name has no dot other than leading dots (``os.path.splitext`` rules)."""
    return F.regexp_extract(base_name(key), r"^\.*[^.].*(\.[^.]*)$", 1)


def stem(key) -> Column:
    """Base name without its extension."""
    b = base_name(key)
    return b.substr(F.lit(1), F.length(b) - F.length(extension(key)))


def folder(key) -> Column:
    """Text before the last ``/`` (``''`` when the key has none)."""
    k = _col(key)
    return F.when(F.instr(k, "/") > 0, F.regexp_extract(k, r"^(.*)/[^/]*$", 1)).otherwise(F.lit(""))


def zone(key) -> Column:
    """The key up to and including its first ``/``, or the whole key."""
    k = _col(key)
    return F.when(F.instr(k, "/") > 0, F.concat(F.substring_index(k, "/", 1), F.lit("/"))).otherwise(k)


def table_name(key) -> Column:
    """Logical table name of a file: its stem with every character that is not
    a Unicode letter or digit replaced by ``_`` (one for one), lower-cased.
    A missing key gives ``unknown_source_file``."""
    k = _col(key)
    return F.when(k.isNull(), F.lit("unknown_source_file")).otherwise(
        F.lower(F.regexp_replace(stem(k), r"[^\p{L}\p{N}]", "_"))
    )


def file_format(key) -> Column:
    """``xlsx``, ``xls`` or ``csv`` from the lower-cased key suffix, else null."""
    k = F.lower(_col(key))
    return (
        F.when(k.endswith(".xlsx"), F.lit("xlsx"))
        .when(k.endswith(".xls"), F.lit("xls"))
        .when(k.endswith(".csv"), F.lit("csv"))
    )


def is_parquet(key) -> Column:
    """True when the lower-cased key ends in ``.parquet``."""
    return F.lower(_col(key)).endswith(".parquet")


def physical_table_name(logical: str) -> str:
    """Catalog-safe identifier for a logical table name.

    The session catalog accepts only ASCII letters, digits and ``_``; every
    other character is written as ``_x<hex code point>_`` so distinct logical
    names stay distinct.
    """
    out = []
    for ch in logical:
        if ch == "_" or ("a" <= ch <= "z") or ("0" <= ch <= "9"):
            out.append(ch)
        else:
            out.append(f"_x{ord(ch):04x}_")
    return "".join(out)
