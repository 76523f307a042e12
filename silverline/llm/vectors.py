"""Vectors of a table as packed doubles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.texthash import packed, ragged


def usable_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(id, vector) of the rows that can be compared, the vector as packed doubles.

    Left out are rows without an id and vectors that are null, zero, hold a
    null or non-finite number, or have another length than most.
    """
    sizes = rows.where(F.col(vector).isNotNull()).groupBy(F.size(vector).alias("size")).count()
    common = sizes.orderBy(F.desc("count"), "size").first()
    if common is None:
        return rows.select(F.col(key).cast("long").alias("id"), F.lit(b"").alias("vector")).limit(0)
    size = common["size"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = pc.fill_null(pc.list_flatten(batch.column("vector")).cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False).reshape(-1, size)
            good = np.isfinite(numbers).all(axis=1) & (numbers != 0).any(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("id").filter(pa.array(good)), packed(numbers[good])], ["id", "vector"])

    return rows.where((F.size(vector) == size) & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).mapInArrow(run, "id long, vector binary")


def matrix(column: pa.Array) -> np.ndarray:
    """A packed column as a matrix of doubles."""
    values, _ = ragged(column, np.float64)
    return values.reshape(len(column), -1)
