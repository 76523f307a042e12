"""Whole groups inside sorted partitions, and groups split into bounded blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Arrow bytes of small groups that are handed over together.
TOGETHER_BYTES = 8_000_000


def with_groups(rows: DataFrame, keys: list[str], work: Callable[[pa.Table, np.ndarray], Iterator[pa.RecordBatch]], schema: str, together: int = TOGETHER_BYTES) -> DataFrame:
    """Give ``work`` the rows of whole groups, many small ones at a time.

    ``work`` takes a table sorted by ``keys`` and the n + 1 row offsets of its
    groups. A task holds one group, or several that together are small.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            size += batch.nbytes
            if size >= together:
                table = pa.Table.from_batches(held)
                bounds = _bounds(table, keys)
                if len(bounds) > 2:
                    yield from work(table.slice(0, bounds[-2]), bounds[:-1])
                    table = table.slice(bounds[-2])
                    held = table.to_batches()
                    size = table.nbytes
        if held:
            table = pa.Table.from_batches(held)
            yield from work(table, _bounds(table, keys))

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def _bounds(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for key in keys:
        values = table.column(key).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(new), table.num_rows)


def in_blocks(rows: DataFrame, key: str, member: str, weight: Column, limit: int) -> DataFrame:
    """Split groups heavier than ``limit`` so that every pair of members still meets.

    Members are dealt to blocks by the hash of ``member``, and each pair of
    blocks becomes one group (``key``, ``lo``, ``hi``); ``block`` is the
    member's own block. A group within the limit stays one group.
    """
    totals = rows.groupBy(key).agg(F.ceil(F.sum(weight) / limit).cast("int").alias("blocks"))
    dealt = rows.join(totals, key).withColumn("block", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
    return (
        dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("lo", F.least("block", "other"))
        .withColumn("hi", F.greatest("block", "other"))
        .drop("blocks", "other")
    )


def with_lookup(rows: DataFrame, lookup: DataFrame, key: str, work: Callable[[Iterator[pa.RecordBatch], Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Stream the rows of each ``key`` past the lookup rows of the same key.

    ``work`` gets two iterators of batches, the key's lookup rows and then its
    rows, and must use up the first before the second. Keys without rows are
    passed over. Only what ``work`` keeps of the lookup stays in memory.
    """
    left, right = [c for c in lookup.columns if c != key], [c for c in rows.columns if c != key]
    both = lookup.select(key, F.lit(0).alias("_step"), *[F.col(c).alias(f"_0{c}") for c in left]).unionByName(
        rows.select(key, F.lit(1).alias("_step"), *[F.col(c).alias(f"_1{c}") for c in right]), allowMissingColumns=True
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[tuple[int, int, pa.RecordBatch]]:
            for batch in batches:
                if batch.num_rows:
                    for start, end in zip(bounds := _bounds(pa.Table.from_batches([batch]), [key, "_step"]), bounds[1:]):
                        yield batch.column(0)[int(start)].as_py(), batch.column(1)[int(start)].as_py(), batch.slice(start, end - start)

        source = parts()
        part = next(source, None)

        def while_at(now: int, step: int, names: list[str]) -> Iterator[pa.RecordBatch]:
            nonlocal part
            while part is not None and part[:2] == (now, step):
                yield part[2].select([f"_{step}{c}" for c in names]).rename_columns(names)
                part = next(source, None)

        while part is not None:
            now = part[0]
            found = while_at(now, 0, left)
            held = list(found) if part[1] == 0 else []
            if part is not None and part[:2] == (now, 1):
                yield from work(iter(held), while_at(now, 1, right))

    return both.repartition(key).sortWithinPartitions(key, "_step").mapInArrow(run, schema)
