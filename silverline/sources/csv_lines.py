"""Large CSV files, divided over many tasks at record boundaries.

Spark cuts a text file into blocks of lines, but a quoted field may hold line
breaks, so whether a line starts a record depends on all quotes before it.
Each line is therefore read as a rule with two cases: the state that it leaves
if it starts outside quotes, and if it starts inside. The rules of a block
combine to one, and the few blocks of a file give each its true start. A second
scan then numbers the records, and only those of several lines are shuffled.

Cells are those of ``csv_text``. Lines end in LF or CRLF. A quoted field that
never closes makes the rest of the file one record.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.sources import csv_text

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Lines in which the header must end.
HEAD_LINES = 100

_CLOSED = r'^(?:[^"]++|"")*+"'


def _lines(spark: SparkSession, *paths: str) -> DataFrame:
    file, block = F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")
    return spark.read.option("lineSep", "\n").text(list(paths)).select(file, block, "value")


def read_header(spark: SparkSession, path: str) -> dict | None:
    """Delimiter, column names and number (``file``) of the file, or None if it has no readable header."""
    lines = _lines(spark, path).where("block = 0").limit(HEAD_LINES).collect()
    head = "\n".join(r["value"] for r in lines)
    first = F.regexp_extract("text", csv_text.record_re(csv_text.ANY_DELIMITER), 0).alias("content")
    row = spark.createDataFrame([(head,)], "text string").select(
        F.lit("").alias("object_key"), F.current_timestamp().alias("last_modified"), F.encode(first, "UTF-8").alias("content")
    )
    found = csv_text.parse(row).select("delimiter", "names", "readable").first()
    return found.asDict() | {"file": lines[0]["file"]} if found["readable"] else None


def _states(rules: np.ndarray, start: int) -> np.ndarray:
    """Whether each line ends inside quotes, if the first one starts in state ``start``."""
    from_outside, from_inside = rules & 1, rules >> 1
    fixed = from_outside == from_inside
    turns = np.cumsum((from_outside == 1) & (from_inside == 0))
    last = np.maximum.accumulate(np.where(fixed, np.arange(len(rules)), -1))
    return np.where(last >= 0, from_outside[last] ^ ((turns - turns[last]) & 1), start ^ (turns & 1))


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    for batch in batches:
        files, blocks = batch.column("file").to_numpy(), batch.column("block").to_numpy()
        changes = (files[1:] != files[:-1]) | (blocks[1:] != blocks[:-1])
        cuts = [0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield (int(files[start]), int(blocks[start])), batch.slice(start, end - start)


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block and start state: the state at its end, and the records that start in it."""
    found: dict[tuple[int, int], list[list[int]]] = {}
    for block, part in _by_block(batches):
        rules, blank = part.column("rule").to_numpy(), part.column("blank").to_numpy(zero_copy_only=False)
        for now in found.setdefault(block, [[0, 0], [1, 0]]):
            after = _states(rules, now[0])
            now[1] += int(((np.append(now[0], after[:-1]) == 0) & ~blank).sum())
            now[0] = int(after[-1])
    rows = [(*block, *outside, *inside) for block, (outside, inside) in found.items()]
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 6)], ["file", "block", "state_0", "records_0", "state_1", "records_1"])


def read_records(spark: SparkSession, path: str, delimiter: str, width: int) -> DataFrame:
    """Data records of the file: place (from 0), fields (null tokens null, padded to ``width``) and whether it fits.

    ``fits`` is false for invalid UTF-8 and for records longer than ``width``.
    """
    file = _lines(spark, path).first()["file"]
    return read_files(spark, [path], delimiter, {file: width}).drop("file")


def read_files(spark: SparkSession, paths: list[str], delimiter: str, widths: dict[int, int]) -> DataFrame:
    """``read_records`` of many files with one delimiter, in one scan, with each record's ``file``.

    ``widths``: number of columns of each file, by its number.
    """
    separator = "\\t" if delimiter == "\t" else delimiter

    def opens(text: F.Column) -> F.Column:
        return F.regexp_replace(text, csv_text._quoted_re(separator), "x").rlike(rf'(?:^|[{separator}\r])"')

    value = F.col("value")
    inside = ~value.rlike(_CLOSED) | opens(F.regexp_replace(value, _CLOSED, "x"))
    blank = value.rlike(r'^\s*(?:"\s*"\s*)?$') & (~F.contains(value, F.lit(delimiter)) if delimiter else F.lit(True))
    lines = _lines(spark, *paths).select("file", "block", (opens(value).cast("int") + 2 * inside.cast("int")).alias("rule"), blank.alias("blank"), "value")

    starts, now, most = {}, None, 0
    survey = lines.drop("value").mapInArrow(_survey, "file long, block long, state_0 long, records_0 long, state_1 long, records_1 long")
    for row in sorted(survey.collect()):  # one row for each block of many megabytes
        if row["file"] != now:
            now, state, before = row["file"], 0, 0
        starts[row["file"], row["block"]] = (state, before)
        state, before = row[f"state_{state}"], before + row[f"records_{state}"]
        most = max(most, before)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, record, line = None, 0, 0, 0
        for block, part in _by_block(batches):
            if block != now:
                now, line, (state, record) = block, 0, starts[block]
            after = _states(part.column("rule").to_numpy(), state)
            outside = np.append(state, after[:-1]) == 0
            blank = outside & part.column("blank").to_numpy(zero_copy_only=False)
            numbers = record + np.cumsum(outside & ~blank)
            width = pa.array(np.full(part.num_rows, widths[block[0]], np.int32))
            columns = [part.column("file"), width, pa.array(numbers), pa.array(np.arange(line, line + part.num_rows)), pa.array(outside & (after == 0)), part.column("block"), part.column("value")]
            yield pa.RecordBatch.from_arrays(columns, ["file", "width", "record", "line", "whole", "block", "value"]).filter(pa.array(~blank))
            state, record, line = int(after[-1]), int(numbers[-1]), line + part.num_rows

    numbered = lines.mapInArrow(number, "file long, width int, record long, line long, whole boolean, block long, value string")
    pieces = F.transform(F.sort_array(F.collect_list(F.struct("block", "line", "value"))), lambda p: p["value"])
    joined = numbered.where("not whole").groupBy("file", "width", "record").agg(F.array_join(pieces, "\n").alias("value"))
    text = F.regexp_replace("value", "\r$", "")
    # The first record is the header.
    records = numbered.where("whole").select("file", "width", "record", text.alias("value")).unionByName(joined.select("file", "width", "record", text.alias("value"))).where("record > 1")
    fields = csv_text._split(F.col("value"), F.lit(delimiter))

    def padded(found: F.Column) -> F.Column:
        cells = F.transform(F.sequence(F.lit(0), F.col("width") - 1), lambda i: csv_text.null_token(F.get(found, i)))
        return F.struct(cells.alias("fields"), (F.is_valid_utf8("value") & (F.size(found) <= F.col("width"))).alias("fits"))

    place = (F.col("record") - 2).cast("int" if most < 2**31 else "long").alias("place")
    return records.select("file", place, csv_text.let(fields, padded).alias("r")).select("file", "place", "r.fields", "r.fits")
