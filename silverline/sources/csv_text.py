"""CSV payloads parsed inside Spark, one file version per input row.

Input: a payload frame ``object_key, last_modified, content`` (the shape of
Spark's ``binaryFile`` source, or a table of stored versions). Every file
may have its own delimiter and header, so the rules are applied per row
with JVM regular expressions; no Python runs per record.

Rules, matching the ingest's reader:

- UTF-8, a leading byte-order mark dropped; invalid UTF-8 makes the file
  unreadable, as does an empty file.
- Records end at line breaks outside double quotes; quotes inside a quoted
  field are doubled. Empty lines (and lines holding only white space in
  one field) are skipped.
- The delimiter is whichever of ``,`` tab ``;`` ``|`` occurs most often
  outside quotes in the first record; ties go in that order; none means
  one column.
- The first record is the header; a later record longer than it makes the
  file unreadable; shorter records are padded with nulls.
- Cells equal to a null token read as null; other text is kept untrimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cell texts read as null (the pandas defaults), besides the empty string.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Candidate delimiters in tie-break order.
DELIMITERS = (",", "\t", ";", "|")

# A quoted section (with doubled quotes) opens only where a field starts; any
# other quote is an ordinary character. A record is such sections and other
# characters up to a line break outside them. Possessive quantifiers keep the
# match linear in the record length.
def _quoted_re(delimiters: str) -> str:
    return rf'(?<![^{delimiters}\r\n])"(?:[^"]++|"")*+"'


def record_re(delimiters: str) -> str:
    """One record of a file in which any of ``delimiters`` (regular expression text) ends a field."""
    return rf'(?:[^"\r\n]++|{_quoted_re(delimiters)}|")++'


# The delimiter is not known yet when the first record is looked at.
ANY_DELIMITER = r",;|\t"


def _escaped(d: str) -> str:
    return "\\t" if d == "\t" else "\\" + d


def _field_re(d: str) -> str:
    e = _escaped(d)
    return f'{e}("(?:[^"]++|"")*+"[^{e}]*+|[^{e}]*+)'


def _unquote(f: Column) -> Column:
    inner = F.regexp_extract(f, r'(?s)^"((?:[^"]++|"")*+)"(.*)$', 1)
    rest = F.regexp_extract(f, r'(?s)^"(?:[^"]++|"")*+"(.*)$', 1)
    closed = f.startswith('"') & f.rlike(r'(?s)^"(?:[^"]++|"")*+".*$')
    return F.when(closed, F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(f)


def _split(record: Column, delim: Column) -> Column:
    """Fields of one record for the file's delimiter, unquoted."""
    plain = raw = F.when(delim == "", F.array(record))
    for d in DELIMITERS:
        plain = plain.when(delim == d, F.split(record, _escaped(d), -1))
        raw = raw.when(delim == d, F.regexp_extract_all(F.concat(F.lit(d), record), F.lit(_field_re(d)), 1))
    # Most records have no quotes; cutting those needs no pattern for each field.
    return F.when(F.contains(record, F.lit('"')), F.transform(raw, _unquote)).otherwise(plain)


def _count_outside_quotes(text: Column, d: str) -> Column:
    bare = F.regexp_replace(text, _quoted_re(ANY_DELIMITER), "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(d), F.lit("")))


def detect_delimiter(first_record: Column) -> Column:
    counts = [(d, _count_outside_quotes(first_record, d)) for d in DELIMITERS]
    best = F.greatest(*[c for _, c in counts])
    out = F.when(best == 0, F.lit(""))
    for d, c in counts:
        out = out.when(c == best, F.lit(d))
    return out


def normalize_names(raw: Column) -> Column:
    """Trim spaces and tabs, name blanks ``Unnamed: i``, number repeats ``.k``."""
    def strip(x):
        return F.regexp_replace(x, r"^[ \t]+|[ \t]+$", "")

    trimmed = F.transform(raw, lambda x, i: F.when(
        strip(x) == "", F.concat(F.lit("Unnamed: "), i.cast("string"))
    ).otherwise(strip(x)))

    def number_repeats(names: Column) -> Column:
        def earlier(x, i):
            return F.size(F.filter(F.slice(names, 1, i), lambda y: y == x))

        return F.transform(names, lambda x, i: F.when(
            (i > 0) & (earlier(x, i) > 0), F.concat(x, F.lit("."), earlier(x, i).cast("string"))
        ).otherwise(x))

    return let(trimmed, number_repeats)


def null_token(v: Column) -> Column:
    return F.when(~v.isin(*NULL_TOKENS), v)


def parse(payloads: DataFrame) -> DataFrame:
    """One row per CSV version: header, delimiter, readability and records.

    Columns: ``object_key, last_modified, n_bytes, delimiter, raw_names,
    names, readable, reason, records`` where ``records`` is an array of
    field arrays (data records only, nulls for null tokens and padding).
    """
    text = F.col("content").cast("string")
    decoded = payloads.select(
        "object_key",
        "last_modified",
        F.length("content").alias("n_bytes"),
        (F.length("content") > 0).alias("_nonempty"),
        F.is_valid_utf8(text).alias("_utf8"),
        F.regexp_replace(text, "^\ufeff", "").alias("_text"),
    )
    reason = (
        F.when(~F.col("_nonempty"), F.lit("empty"))
        .when(~F.col("_utf8"), F.lit("invalid_utf8"))
    )

    def from_delimiter(delim: Column) -> Column:
        records = F.when(delim == "", F.regexp_extract_all("_text", F.lit(record_re("")), 0))
        for d in DELIMITERS:
            records = records.when(delim == d, F.regexp_extract_all("_text", F.lit(record_re(d)), 0))
        return let(F.struct(records.alias("r"), delim.alias("d")), from_delimited)

    def from_delimited(b: Column) -> Column:
        fields = F.filter(
            F.transform(b["r"], lambda r: _split(r, b["d"])),
            lambda f: (F.size(f) > 1) | (F.trim(F.regexp_replace(F.get(f, 0), r"\s", " ")) != ""),
        )
        return let(F.struct(b["d"].alias("delim"), fields.alias("fa")), from_fields)

    def from_fields(s: Column) -> Column:
        fa = s["fa"]
        header = F.get(fa, 0)
        width = F.size(header)
        data = F.slice(fa, 2, F.greatest(F.size(fa) - 1, F.lit(0)))
        too_long = F.exists(data, lambda r: F.size(r) > width)
        readable = (F.size(fa) > 0) & F.coalesce(~too_long, F.lit(True))
        padded = F.transform(
            data, lambda r: F.transform(F.sequence(F.lit(0), width - 1), lambda i: null_token(F.get(r, i)))
        )
        return F.struct(
            s["delim"].alias("delim"),
            header.alias("raw_names"),
            normalize_names(header).alias("names"),
            readable.alias("ok"),
            F.when(F.size(fa) == 0, F.lit("no_header")).when(too_long, F.lit("record_longer_than_header")).alias("why"),
            padded.alias("records"),
        )

    delimiter = detect_delimiter(F.regexp_extract("_text", record_re(ANY_DELIMITER), 0))
    parsed = decoded.withColumn("_p", F.when(F.col("_utf8") & F.col("_nonempty"), let(delimiter, from_delimiter)))
    readable = F.col("_nonempty") & F.col("_utf8") & F.coalesce(F.col("_p.ok"), F.lit(False))
    return parsed.select(
        "object_key",
        "last_modified",
        "n_bytes",
        F.col("_p.delim").alias("delimiter"),
        F.when(readable, F.col("_p.raw_names")).alias("raw_names"),
        F.when(readable, F.col("_p.names")).alias("names"),
        readable.alias("readable"),
        F.when(~readable, F.coalesce(reason, F.col("_p.why"))).alias("reason"),
        F.when(readable, F.col("_p.records")).alias("records"),
    )


def let(value: Column, fn) -> Column:
    """Evaluate ``value`` once and pass it to ``fn`` as a lambda variable.

    Lambdas that refer to an outer column may have that column's whole
    expression inlined and re-evaluated for every element; binding it
    through a one-element array keeps each file's work linear.
    """
    return F.get(F.transform(F.array(value), fn), 0)


# Whole numbers (fitting 64 bits is checked by a cast), decimals with an
# optional exponent, and the boolean spellings the reader accepts.
INT_RE = r"^[+-]?[0-9]+\z"
FLOAT_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
BOOL_VALUES = ("True", "TRUE", "true", "False", "FALSE", "false")


def value_kind_flags(v: Column) -> dict[str, Column]:
    """Per-cell flags that aggregate (with ``bool_and``) into a column type."""
    return {
        "is_int": v.rlike(INT_RE) & v.try_cast("bigint").isNotNull(),
        "is_float": v.rlike(FLOAT_RE),
        "is_bool": v.isin(*BOOL_VALUES),
    }


def type_from_flags(n_values: Column, all_int: Column, all_float: Column, all_bool: Column) -> Column:
    return (
        F.when(n_values == 0, F.lit("double"))
        .when(all_int, F.lit("bigint"))
        .when(all_float | all_int, F.lit("double"))
        .when(all_bool, F.lit("boolean"))
        .otherwise(F.lit("string"))
    )
