"""Remove byte strings that an earlier document already has, with a suffix array.

1. Texts are packed into compressed blocks, which are stored once. Of equal
   texts only the one with the smallest id is looked at; the others repeat it.
2. The smallest hash among the grams of a string names it. Neighbouring strings
   mostly share that gram, so they travel as one segment, and equal strings
   always meet. Segments whose gram one text alone has never leave their block.
3. Segments that meet are sorted by bucket-pointer refinement: all suffixes are
   put in buckets by their first ``GRAM`` bytes, and each bucket is refined by
   sorting on the bucket numbers that stand further on in the text. Every pass
   reuses the numbers of the one before, so the depth doubles.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.groups import with_groups
from silverline.llm.repeats import among
from silverline.llm.texthash import SLICE_BYTES, RangeHash, byte_codes, packed, ragged, slices, utf8
from silverline.session import new_work_dir

#: Bytes of the hashed grams, and of the first buckets.
HASHED, GRAM = 16, 8

#: Bytes of segments sorted together.
SORTED_BYTES = 3_000_000

#: Bytes of text in a block, about, and blocks for each part of the hash space.
BLOCK_BYTES, PART_BLOCKS = 6_000_000, 8

NO_ID = 2**63 - 1

BLOCK = "block long, ids array<long>, digests array<binary>, lengths array<int>, text binary"


def suffix_buckets(data: np.ndarray, depth: int) -> np.ndarray:
    """A number for every position of ``data`` that equals another's just if ``depth`` bytes from there agree.

    Numbers are places in the suffix array sorted to that depth. Past the end
    stand zeros. ``depth`` is at least GRAM.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(depth + GRAM, np.uint8)])
    codes = np.ndarray(n + depth, ">u8", padded, strides=(1,)).astype(np.uint64)
    order = np.argsort(codes)
    bucket = np.empty(len(codes), np.int64)
    start = _starts(codes[order])
    bucket[order] = start
    open_ = order[_shared(start)]
    known = GRAM
    while known < depth and len(open_):
        step = min(known, depth - known)
        open_ = open_[open_ + step < len(bucket)]
        # Sorting by both numbers at once keeps every bucket in its place.
        both = bucket[open_] * len(bucket) + bucket[open_ + step]
        order = np.argsort(both)
        open_, both = open_[order], both[order]
        old = bucket[open_]
        start = _starts(both)
        bucket[open_] = old + start - _starts(old)
        open_ = open_[_shared(start)]
        known += step
    return bucket[:n]


def _starts(values: np.ndarray) -> np.ndarray:
    """For sorted values, where each one's run begins."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return np.flatnonzero(new)[np.cumsum(new) - 1]


def _shared(start: np.ndarray) -> np.ndarray:
    """Which members of runs, given by their beginnings, are not alone."""
    same = start[1:] == start[:-1]
    found = np.zeros(len(start), bool)
    found[1:] = same
    found[:-1] |= same
    return found


def _segments(data: np.ndarray, offsets: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings named by one gram: text, first start, last start + 1, hash of the gram, hash of all bytes."""
    n = len(data) - span + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    at = np.arange(len(data) - HASHED + 1)
    sums = RangeHash(byte_codes(data))
    least = sums.of(at, at + HASHED)
    width, target = 1, span - HASHED + 1
    while width < target:
        step = min(width, target - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    inside = np.zeros(n + 1, np.int64)
    lengths = np.diff(offsets)
    long = lengths >= span
    inside[offsets[:-1][long]] += 1
    ends = offsets[1:][long] - span + 1
    np.add.at(inside, ends, -1)
    valid = np.cumsum(inside[:-1]) > 0
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | (valid[1:] != valid[:-1])
    new[offsets[:-1][offsets[:-1] < n]] = True
    first = np.flatnonzero(new)
    last = np.append(first[1:], n)
    good = valid[first]
    first, last = first[good], last[good]
    return np.searchsorted(offsets, first, side="right") - 1, first, last, least[first], sums.of(first, last + span - 1, seed=1)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack whole texts into blocks."""
    numbers = count(TaskContext.get().partitionId() << 32)
    pile: list[pa.RecordBatch] = []
    size = 0

    def block() -> pa.RecordBatch:
        rows = pa.Table.from_batches(pile)
        data, offsets = utf8(rows.column("text"))
        digests = [blake2b(data[i:j], digest_size=16).digest() for i, j in zip(offsets, offsets[1:])]
        values = [next(numbers), rows.column("id").to_pylist(), digests, np.diff(offsets), pa.compress(data.tobytes(), "zstd", asbytes=True)]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.binary()), pa.list_(pa.int32()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], ["block", "ids", "digests", "lengths", "text"])

    for rows, data, _ in slices(batches):
        pile.append(rows)
        size += len(data)
        if size >= BLOCK_BYTES:
            yield block()
            pile, size = [], 0
    if pile:
        yield block()


class _Block:
    """A block's texts; ``copies`` marks those that equal a text with a smaller id."""

    def __init__(self, row: dict):
        self.number = row["block"]
        self.ids = np.array([NO_ID if i is None else i for i in row["ids"]], np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(np.array(row["lengths"], np.int64))])
        size = int(self.offsets[-1])
        self.data = np.frombuffer(pa.decompress(row["text"], size, "zstd"), np.uint8) if size else np.zeros(0, np.uint8)
        self.copies = np.zeros(len(self.ids), bool)
        self.copies[row["copies"] or []] = True

    def runs(self) -> Iterator[tuple[int, int]]:
        """Texts from and to, with about SLICE_BYTES of text."""
        start = 0
        while start < len(self.ids):
            end = max(start + 1, int(np.searchsorted(self.offsets, self.offsets[start] + SLICE_BYTES, side="right")) - 1)
            yield start, end
            start = end

    def segments(self, span: int) -> tuple[np.ndarray, ...]:
        """Segments of all texts but the copies, as ``_segments`` gives them, and whether two texts here share the gram."""
        found = []
        for start, end in self.runs():
            from_ = self.offsets[start]
            text, first, last, gram, content = _segments(self.data[from_ : self.offsets[end]], self.offsets[start : end + 1] - from_, span)
            own = ~self.copies[text + start]
            found.append((text[own] + start, first[own] + from_, last[own] + from_, gram[own], content[own]))
        text, first, last, gram, content = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((text, gram))
        start = _starts(gram[order])
        shared = np.zeros(len(gram), bool)
        # A gram's last member is of another text than its first one just if it has several texts.
        end = len(gram) - 1 - _starts(gram[order][::-1])[::-1] if len(gram) else start
        shared[order] = text[order][start] != text[order][end]
        return text, first, last, gram, content, shared


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _places(gram: np.ndarray, parts: int) -> np.ndarray:
    """Part of the hash space (upper half) and 32 bits that tell grams apart in it. Two grams taken for one only move more segments."""
    return ((gram >> np.uint64(32)) % np.uint64(parts)) << np.uint64(32) | (gram & np.uint64(2**32 - 1))


def _meeting(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Tell each block which of the grams it asked about other blocks have too."""
    for start, end in zip(bounds, bounds[1:]):
        part = table.slice(start, end - start)
        grams, offsets = ragged(part.column("grams"), np.uint32)
        order = np.argsort(grams, kind="stable")
        repeats = np.zeros(len(grams), bool)
        repeats[order] = _shared(_starts(grams[order]))
        before = np.concatenate([[0], np.cumsum(repeats)])[offsets]
        asks = ~part.column("sure").to_numpy() & (np.diff(before) > 0)
        found = packed([grams[i:j][repeats[i:j]] if a else grams[:0] for i, j, a in zip(offsets, offsets[1:], asks)])
        yield pa.RecordBatch.from_arrays(
            [part.column("block").combine_chunks(), part.column("part").combine_chunks(), found], ["block", "part", "grams"]
        ).filter(pa.array(asks))


def _runs_of(flags: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last members of runs of set flags; ``new`` marks members that continue no run."""
    begins, ends = flags.copy(), flags.copy()
    begins[1:] &= ~flags[:-1] | new[1:]
    ends[:-1] &= ~flags[1:] | new[1:]
    return np.flatnonzero(begins), np.flatnonzero(ends)


def remove_repeated_bytes(documents: DataFrame, span: int = 50, key: str = "doc_id") -> DataFrame:
    """Cut every byte covered by ``span`` bytes that also start in a text with a smaller id.

    Returns ``key`` (a whole number), n_bytes, n_removed, n_spans (runs of
    removed bytes) and kept (the other bytes). Strings are judged on the texts
    as given, never across texts. Null texts are empty. A null id counts as the
    largest; rows with equal ids don't count against each other. One row comes
    out for each row; other columns are left out. An empty table gives no rows.
    """
    spark = documents.sparkSession
    work = new_work_dir(spark, "bytestrings")
    documents.select(F.col(key).cast("long").alias("id"), "text").mapInArrow(_pack, BLOCK).write.parquet(f"{work}/blocks")
    stored = spark.read.parquet(f"{work}/blocks")
    parts = max(16, stored.count() // PART_BLOCKS)

    texts = stored.select("block", F.posexplode(F.arrays_zip("ids", "digests")).alias("place", "text")).select(
        "block", "place", F.coalesce("text.ids", F.lit(NO_ID)).alias("id"), F.col("text.digests").alias("digest")
    )
    firsts = texts.groupBy("digest").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most").drop("most")
    texts.join(firsts, "digest").where("id > least").groupBy("block").agg(F.collect_list("place").alias("copies")).write.parquet(f"{work}/copies")
    blocks = stored.drop("digests").join(spark.read.parquet(f"{work}/copies"), "block", "left")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(_Block, _rows(batches)):
            *_, gram, _, sure = block.segments(span)
            places, at = np.unique(_places(gram, parts), return_index=True)
            # Grams that two texts of the block share need no answer, and are named twice for the others.
            for known in (False, True):
                mine = places[sure[at] == known]
                part = (mine >> np.uint64(32)).astype(np.int32)
                starts = np.flatnonzero(np.diff(part, prepend=-1))
                grams = [np.repeat(mine[i:j].astype(np.uint32), 1 + known) for i, j in zip(starts, np.append(starts[1:], len(mine)))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[starts]), pa.array(np.full(len(starts), block.number)), pa.array(np.full(len(starts), known)), packed(grams)],
                    ["part", "block", "sure", "grams"],
                )

    asked = blocks.mapInArrow(ask, "part int, block long, sure boolean, grams binary")
    answers = with_groups(asked, ["part"], _meeting, "block long, part int, grams binary")
    answers = answers.groupBy("block").agg(F.collect_list(F.struct("part", "grams")).alias("found"))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = _Block(row)
            text, first, last, gram, content, sure = block.segments(span)
            found = [np.frombuffer(f["grams"], np.uint32).astype(np.uint64) | np.uint64(f["part"] << 32) for f in row["found"] or []]
            good = sure | among(_places(gram, parts), np.sort(np.concatenate(found)) if found else gram[:0])
            text, first, last, gram, content = text[good], first[good], last[good], gram[good], content[good]
            # Of equal segments here, the one with the smallest id stands for all; the others repeat it.
            ids = block.ids[text]
            order = np.lexsort((ids, content))
            later = np.zeros(len(ids), bool)
            later[order] = ids[order] > ids[order][_starts(content[order])]
            new = np.ones(len(ids), bool)
            new[1:] = first[1:] != last[:-1]
            begins, ends = _runs_of(later, new)
            known = np.column_stack([first[begins], last[ends] + span - 1]).astype(np.int32)
            own = np.flatnonzero(~later)
            for at in np.array_split(own, len(own) // 50_000 + 1):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(gram[at].view(np.int64)),
                        pa.array(np.full(len(at), block.number)),
                        pa.array(ids[at]),
                        pa.array(first[at].astype(np.int32)),
                        packed([block.data[i:j] for i, j in zip(first[at], last[at] + span - 1)]),
                    ],
                    ["gram", "block", "id", "start", "bytes"],
                )
            if len(known):
                # Spans known already travel in one row, without a start.
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.number]), pa.array([block.number]), pa.array([0]), pa.array([-1], pa.int32()), packed([known])], ["gram", "block", "id", "start", "bytes"]
                )

    segments = blocks.join(answers, "block", "left").mapInArrow(cut_out, "gram long, block long, id long, start int, bytes binary")

    def sort(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        known = table.column("start").to_numpy() < 0
        if known.any():
            yield from table.filter(pa.array(known)).select(["block", "bytes"]).rename_columns(["block", "spans"]).to_batches()
            table = table.filter(pa.array(~known))
        if not table.num_rows:
            return
        data, offsets = ragged(table.column("bytes"), np.uint8)
        block, ids, start = (table.column(c).to_numpy() for c in ("block", "id", "start"))
        strings = np.diff(offsets) - span + 1
        segment = np.repeat(np.arange(len(strings)), strings)
        place = np.arange(len(segment)) - np.repeat(np.cumsum(strings) - strings, strings)
        bucket = suffix_buckets(data, span)[offsets[segment] + place]
        order = np.lexsort((ids[segment], bucket))
        sorted_ = ids[segment][order]
        repeats = np.zeros(len(segment), bool)
        repeats[order] = sorted_ > sorted_[_starts(bucket[order])]
        begins, ends = _runs_of(repeats, place == 0)
        owner = segment[begins]
        spans = np.column_stack([start[owner] + place[begins], start[owner] + place[ends] + span]).astype(np.int32)
        order = np.argsort(block[owner], kind="stable")
        spans, own = spans[order], block[owner][order]
        at = np.flatnonzero(np.diff(own, prepend=-1))
        yield pa.RecordBatch.from_arrays([pa.array(own[at]), packed([spans[i:j] for i, j in zip(at, np.append(at[1:], len(own)))])], ["block", "spans"])

    removed = with_groups(segments, ["gram"], sort, "block long, spans binary", SORTED_BYTES)
    removed = removed.groupBy("block").agg(F.collect_list("spans").alias("spans"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = _Block(row)
            edges = np.zeros(len(block.data) + 1, np.int32)
            whole = np.flatnonzero(block.copies & (np.diff(block.offsets) >= span))
            spans = np.frombuffer(b"".join(row["spans"] or []), np.int32).reshape(-1, 2)
            np.add.at(edges, np.concatenate([spans[:, 0], block.offsets[whole]]), 1)
            np.add.at(edges, np.concatenate([spans[:, 1], block.offsets[whole + 1]]), -1)
            gone = np.cumsum(edges[:-1], dtype=np.int32) > 0
            for from_, to in block.runs():
                offsets = block.offsets[from_ : to + 1]
                data, cut = block.data[offsets[0] : offsets[-1]], gone[offsets[0] : offsets[-1]]
                offsets = offsets - offsets[0]
                begins = cut.copy()
                begins[1:] &= ~cut[:-1]
                starts = offsets[:-1][offsets[:-1] < len(data)]
                begins[starts] |= cut[starts]
                total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
                kept = packed([data[i:j][~cut[i:j]] for i, j in zip(offsets, offsets[1:])])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"][from_:to], pa.int64()), pa.array(np.diff(offsets)), pa.array(total(cut)), pa.array(total(begins)), kept],
                    ["id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    cut = blocks.join(removed, "block", "left").mapInArrow(finish, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cut.select(F.col("id").cast(documents.schema[key].dataType).alias(key), "n_bytes", "n_removed", "n_spans", "kept")
