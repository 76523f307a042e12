"""Nearest neighbours with a vantage-point tree for each shard of vectors.

Each inner node of a tree splits its vectors at the median distance from one of
them, the vantage point. By the triangle inequality no vector of a leaf is
nearer to a query than the leaf's distances from the vantage points above it
allow. A query visits leaves by that bound and stops when the bound, multiplied
by ``relax``, exceeds its k-th best distance: 1 is an exact search, more visits
fewer leaves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverline.llm.groups import with_lookup
from silverline.llm.vectors import matrix

#: Vectors of one shard and of one leaf.
SHARD, LEAF = 20_000, 100


class VantagePointTree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = LEAF):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.points: list[int] = []
        self.leaves: list[np.ndarray] = []
        #: By leaf: the vantage points above it with the least and largest distance of its vectors.
        self._bounds: list[list[tuple[int, float, float]]] = []
        todo = [(np.arange(len(ids)), [])]
        while todo:
            members, above = todo.pop()
            if len(members) <= leaf:
                self.leaves.append(members)
                self._bounds.append([(p, d[members].min(), d[members].max()) for p, d in above])
                continue
            point = members[len(members) // 2]
            distance = np.full(len(ids), np.nan)
            distance[members] = np.sqrt(((self.vectors[members] - self.vectors[point]) ** 2).sum(axis=1))
            above = [*above, (len(self.points), distance)]
            self.points.append(point)
            ranked = members[np.argsort(distance[members], kind="stable")]
            todo += [(np.sort(ranked[len(ranked) // 2 :]), above), (np.sort(ranked[: len(ranked) // 2]), above)]

    def nearest(self, queries: np.ndarray, own: np.ndarray, k: int, relax: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and distances of each query's k nearest, ties to the smaller id, leaving out the id in ``own``."""
        far = np.zeros((len(queries), len(self.leaves)))
        if self.points:
            away = np.sqrt(np.maximum(((queries[:, None] - self.vectors[self.points][None]) ** 2).sum(axis=2), 0))
            for leaf, bounds in enumerate(self._bounds):
                for point, low, high in bounds:
                    np.maximum(far[:, leaf], np.maximum(low - away[:, point], away[:, point] - high), out=far[:, leaf])
        for query, skip, bounds in zip(queries, own, far):
            ids, distances, worst = np.zeros(0, np.int64), np.zeros(0), np.inf
            for leaf in np.argsort(bounds, kind="stable"):
                if bounds[leaf] * relax > worst:
                    break
                members = self.leaves[leaf]
                distance = np.sqrt(((self.vectors[members] - query) ** 2).sum(axis=1))
                near = (distance <= worst) & (self.ids[members] != skip)
                if near.any():
                    ids, distances = np.concatenate([ids, self.ids[members[near]]]), np.concatenate([distances, distance[near]])
                    best = np.lexsort((ids, distances))[:k]
                    ids, distances = ids[best], distances[best]
                    worst = distances[-1] if len(ids) == k else np.inf
            yield ids, distances


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 10, relax: float = 1.1) -> DataFrame:
    """Each query's ``k`` nearest vectors by Euclidean distance: (query_id, rank, vec_id, score).

    Both tables have ``id`` and ``vector`` as made by ``usable_vectors``. A
    query is no candidate for itself. Every shard holds a bounded number of
    vectors; the queries stream past each tree.
    """
    shards = max(1, -(-vectors.count() // SHARD))
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    asked = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def search(found: Iterator[pa.RecordBatch], rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(found)
        if not held:
            return
        held = pa.Table.from_batches(held)
        tree = VantagePointTree(held.column("id").to_numpy(), matrix(held.column("vector")))
        for batch in rows:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                own = part.column("id").to_numpy()
                best = list(tree.nearest(matrix(part.column("vector")), own, k, relax))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(own, [len(b[0]) for b in best])),
                        pa.array(np.concatenate([b[0] for b in best]).astype(np.int64)),
                        pa.array(np.concatenate([b[1] for b in best])),
                    ],
                    ["query_id", "vec_id", "score"],
                )

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    found = with_lookup(asked, dealt, "shard", search, "query_id long, vec_id long, score double")
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
