"""Excel workbooks (``.xlsx``) parsed inside Spark.

A workbook is a zip of XML parts. The only Python step is unzipping, done
per file inside tasks by ``mapInPandas``; the XML parts are then parsed
with Spark's ``from_xml`` and resolved with Column expressions:

- the first sheet in workbook order, found through ``xl/workbook.xml`` and
  its relationships;
- shared strings and inline (rich) strings;
- sparse cell references (``C7``) placed by column letter;
- date detection from the cell style's number format, built-in or custom,
  and the 1900 or 1904 date system;
- formula cells give their cached value; error cells are blank.

Output matches the CSV reader: one row per version with the normalized
header and data rows as arrays of typed cells.
"""

from __future__ import annotations

import io
import sys
import zipfile
import zlib

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.sources.csv_text import let, normalize_names

# Task-side functions of this module travel with the job, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PARTS_SCHEMA = "object_key string, last_modified timestamp, n_bytes long, zip_ok boolean, parts map<string,string>"


def _unzip(batches):
    """Unzip each workbook into its XML parts (text), leaving parsing to Spark."""
    for pdf in batches:
        out_ok, out_parts, sizes = [], [], []
        for content in pdf["content"]:
            data = bytes(content) if content is not None else b""
            sizes.append(len(data))
            try:
                with zipfile.ZipFile(io.BytesIO(data)) as z:
                    parts = {
                        n: z.read(n).decode("utf-8")
                        for n in z.namelist()
                        if n.startswith("xl/") and (n.endswith(".xml") or n.endswith(".rels"))
                    }
                out_ok.append("xl/workbook.xml" in parts)
                out_parts.append(parts)
            except (zipfile.BadZipFile, zlib.error, RuntimeError, UnicodeDecodeError, ValueError, EOFError, KeyError):
                out_ok.append(False)
                out_parts.append({})
        yield pd.DataFrame(
            {
                "object_key": pdf["object_key"],
                "last_modified": pdf["last_modified"],
                "n_bytes": sizes,
                "zip_ok": out_ok,
                "parts": out_parts,
            }
        )


WORKBOOK_SCHEMA = "workbookPr struct<_date1904 string>, sheets struct<sheet array<struct<_name string, `_r:id` string>>>"
RELS_SCHEMA = "Relationship array<struct<_Id string, _Target string>>"
STYLES_SCHEMA = (
    "numFmts struct<numFmt array<struct<_numFmtId long, _formatCode string>>>, "
    "cellXfs struct<xf array<struct<_numFmtId long>>>"
)
SST_SCHEMA = "si array<struct<t string, r array<struct<t string>>>>"
SHEET_SCHEMA = (
    "sheetData struct<row array<struct<_r long, c array<struct<_r string, _t string, _s long, v string, "
    "`is` struct<t string, r array<struct<t string>>>>>>>>"
)
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}

# Built-in number formats that display dates or times (ECMA-376 18.8.30,
# including the East Asian locale ids).
DATE_FORMAT_IDS = tuple(range(14, 23)) + tuple(range(27, 37)) + tuple(range(45, 48)) + tuple(range(50, 59))


def _text_of(item: Column) -> Column:
    """Plain or rich text of a shared/inline string item."""
    return F.coalesce(item["t"], F.array_join(F.transform(item["r"], lambda x: F.coalesce(x["t"], F.lit(""))), ""))


def _column_index(ref: Column) -> Column:
    """0-based column index from a cell reference such as ``AB12``."""
    letters = F.regexp_extract(ref, r"^([A-Za-z]+)", 1)
    codes = F.transform(F.split(F.upper(letters), ""), lambda ch: F.ascii(ch) - 64)
    return F.aggregate(codes, F.lit(0), lambda acc, x: acc * 26 + x) - 1


def _is_date_code(code: Column) -> Column:
    """A custom number format shows a date when, outside quoted text and
    bracketed sections, it uses a day, month, year, hour or second code."""
    bare = F.regexp_replace(F.regexp_replace(code, r'"[^"]*"', ""), r"\[[^\]]*\]", "")
    bare = F.regexp_replace(bare, r"\\.", "")
    return F.lower(bare).rlike("[dmyhs]")


def parse(payloads: DataFrame) -> DataFrame:
    """One row per workbook version: header, readability and data rows.

    ``records`` is an array (one element per data row up to the last
    non-empty row) of arrays of cells ``struct<text, number, moment,
    is_date>`` aligned with ``names``.
    """
    unzipped = payloads.select("object_key", "last_modified", "content").mapInPandas(_unzip, _PARTS_SCHEMA)
    parts = F.col("parts")
    wb = F.from_xml(F.element_at(parts, F.lit("xl/workbook.xml")), WORKBOOK_SCHEMA, XML_OPTIONS)
    rels = F.from_xml(F.element_at(parts, F.lit("xl/_rels/workbook.xml.rels")), RELS_SCHEMA, XML_OPTIONS)
    styles = F.from_xml(F.element_at(parts, F.lit("xl/styles.xml")), STYLES_SCHEMA, XML_OPTIONS)
    sst = F.from_xml(F.element_at(parts, F.lit("xl/sharedStrings.xml")), SST_SCHEMA, XML_OPTIONS)
    step = unzipped.select(
        "object_key", "last_modified", "n_bytes", "zip_ok", "parts",
        wb.alias("_wb"), rels.alias("_rels"), styles.alias("_st"), sst.alias("_sst"),
    )
    first_rid = F.get(F.col("_wb.sheets.sheet"), 0)["_r:id"]
    target = F.get(F.filter(F.col("_rels.Relationship"), lambda r: r["_Id"] == first_rid), 0)["_Target"]
    sheet_path = F.when(target.startswith("/"), F.substring(target, 2, 1 << 20)).otherwise(F.concat(F.lit("xl/"), target))
    step = step.withColumn("_sheet_xml", F.element_at(parts, sheet_path)).withColumn(
        "_date1904", F.lower(F.coalesce(F.col("_wb.workbookPr._date1904"), F.lit("0"))).isin("1", "true")
    )
    step = step.withColumn("_sheet", F.from_xml(F.col("_sheet_xml"), SHEET_SCHEMA, XML_OPTIONS))
    # Styles: which cell style indexes display dates.
    custom = F.map_from_entries(F.transform(
        F.coalesce(F.col("_st.numFmts.numFmt"), F.array()), lambda f: F.struct(f["_numFmtId"], _is_date_code(f["_formatCode"]))
    ))
    date_styles = let(custom, lambda cm: F.transform(
        F.coalesce(F.col("_st.cellXfs.xf"), F.array()),
        lambda xf: F.coalesce(F.element_at(cm, xf["_numFmtId"]), xf["_numFmtId"].isin(*DATE_FORMAT_IDS)),
    ))
    strings = F.transform(F.coalesce(F.col("_sst.si"), F.array()), _text_of)
    epoch = F.when(F.col("_date1904"), F.lit("1904-01-01 00:00:00")).otherwise(F.lit("1899-12-30 00:00:00")).cast("timestamp_ntz")
    ctx = F.struct(
        strings.alias("strings"),
        date_styles.alias("dates"),
        epoch.alias("epoch"),
        F.coalesce(F.col("_sheet.sheetData.row"), F.array()).alias("rows"),
    )
    step = step.withColumn("_p", F.when(F.col("_sheet").isNotNull(), let(ctx, _from_context)))
    readable = F.coalesce(F.col("zip_ok") & F.col("_sheet").isNotNull() & (F.size("_p.rows") > 0), F.lit(False))
    reason = F.when(~F.col("zip_ok"), F.lit("not_a_workbook")).when(F.col("_sheet").isNull(), F.lit("no_sheet")).when(
        F.size("_p.rows") == 0, F.lit("no_header")
    )
    return step.select(
        "object_key",
        "last_modified",
        "n_bytes",
        F.when(readable, F.col("_p.raw_names")).alias("raw_names"),
        F.when(readable, F.col("_p.names")).alias("names"),
        readable.alias("readable"),
        F.when(~readable, F.coalesce(reason, F.lit("not_a_workbook"))).alias("reason"),
        F.when(readable, F.col("_p.records")).alias("records"),
    )


def _empty_cell() -> Column:
    return F.struct(
        F.lit(None).cast("string").alias("text"), F.lit(None).cast("double").alias("number"),
        F.lit(None).cast("timestamp_ntz").alias("moment"), F.lit(False).alias("is_date"),
    )


def _cell_value(c: Column, ctx: Column) -> Column:
    kind = F.coalesce(c["_t"], F.lit("n"))
    raw = c["v"]
    is_date_style = F.coalesce(F.get(ctx["dates"], F.coalesce(c["_s"], F.lit(0)).cast("int")), F.lit(False))
    number = F.when(kind == "n", raw.try_cast("double"))
    text = (
        F.when(kind == "s", F.get(ctx["strings"], raw.try_cast("int")))
        .when(kind == "inlineStr", _text_of(c["is"]))
        .when(kind == "str", raw)
        .when(kind == "b", F.when(raw == "1", F.lit("TRUE")).otherwise(F.lit("FALSE")))
    )
    # Whole days and the day fraction are converted apart: at today's serials
    # the product with 86,400,000,000 would lose the last microsecond.
    days = F.floor(number)
    micros = days.cast("bigint") * F.lit(86_400_000_000) + F.round((number - days) * F.lit(86_400_000_000.0)).cast("bigint")
    moment = F.when(number.isNotNull() & is_date_style, F.timestamp_add("MICROSECOND", micros, ctx["epoch"]))
    iso_moment = F.when(kind == "d", raw.try_cast("timestamp_ntz"))
    is_date = (number.isNotNull() & is_date_style) | iso_moment.isNotNull()
    return F.struct(
        text.alias("text"),
        F.when(~is_date, number).alias("number"),
        F.coalesce(moment, iso_moment).alias("moment"),
        is_date.alias("is_date"),
    )


def _blank(cell: Column) -> Column:
    return cell["text"].isNull() & cell["number"].isNull() & cell["moment"].isNull()


def _from_context(ctx: Column) -> Column:
    """Non-empty rows with cells placed by column index."""
    rows = F.transform(
        ctx["rows"],
        lambda r, i: F.struct(
            F.coalesce(r["_r"], i + 1).alias("r"),
            F.filter(
                F.transform(
                    F.coalesce(r["c"], F.array()),
                    lambda c, j: F.struct(F.coalesce(_column_index(c["_r"]), j).alias("col"), _cell_value(c, ctx).alias("cell")),
                ),
                lambda x: ~_blank(x["cell"]),
            ).alias("cells"),
        ),
    )
    return let(F.filter(rows, lambda r: F.size(r["cells"]) > 0), _from_rows)


def _header_text(cell: Column) -> Column:
    num = cell["number"]
    as_num = F.when(num == F.floor(num), num.cast("bigint").cast("string")).otherwise(num.cast("string"))
    return F.coalesce(cell["text"], as_num, cell["moment"].cast("string"))


def _from_rows(rows: Column) -> Column:
    width = F.aggregate(
        F.transform(rows, lambda r: F.array_max(F.transform(r["cells"], lambda x: x["col"]))),
        F.lit(-1),
        lambda acc, x: F.greatest(acc, x),
    ) + 1
    header = F.get(rows, 0)
    layout = F.struct(
        rows.alias("rows"),
        width.alias("w"),
        F.map_from_entries(F.transform(header["cells"], lambda x: F.struct(x["col"], _header_text(x["cell"])))).alias("hdr"),
        header["r"].alias("hdr_r"),
        F.array_max(F.transform(rows, lambda r: r["r"])).alias("last_r"),
        F.map_from_entries(F.transform(rows, lambda r: F.struct(r["r"], r["cells"]))).alias("by_row"),
    )
    return let(layout, _from_layout)


def _from_layout(lay: Column) -> Column:
    cols = F.sequence(F.lit(0), lay["w"] - 1)
    raw_names = F.transform(cols, lambda i: F.coalesce(F.element_at(lay["hdr"], i), F.lit("")))

    def aligned(cells: Column) -> Column:
        placed = F.map_from_entries(F.transform(F.coalesce(cells, F.array()), lambda x: F.struct(x["col"], x["cell"])))
        return let(placed, lambda m: F.transform(cols, lambda i: F.coalesce(F.element_at(m, i), _empty_cell())))

    records = F.when(
        lay["last_r"] > lay["hdr_r"],
        F.transform(F.sequence(lay["hdr_r"] + 1, lay["last_r"]), lambda rn: aligned(F.element_at(lay["by_row"], rn))),
    ).otherwise(F.array())
    return F.struct(
        lay["rows"].alias("rows"),
        raw_names.alias("raw_names"),
        normalize_names(raw_names).alias("names"),
        records.alias("records"),
    )
