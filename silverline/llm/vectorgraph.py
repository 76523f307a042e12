"""Near-duplicate vectors through a robust-pruned flat graph.

1. Vectors are dealt to overlapping cells, those of their nearest pivots.
2. Each cell links every member to near ones, leaving out a neighbour that a
   kept one already leads to (robust pruning). The lists that a vector gets in
   its cells are united.
3. From a cell's medoids a greedy search walks to every member. Where it
   arrives within range it expands in all directions until nothing more is
   within range.
4. An audit compares some members with the whole cell. If the search missed a
   link, the cell is searched again from more medoids.
5. Links found make the classes. As no link leaves its class, each class is
   then compared within itself, in double precision, for the exact counts.

Equal vectors are one node that counts as often as it occurs. A cell writes one
link for each further member of a class, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.components import components
from silverline.llm.groups import in_blocks, with_groups
from silverline.llm.texthash import packed
from silverline.llm.vectors import matrix
from silverline.session import checkpoint_root, cut_lineage

#: Members that a cell should have, cells of each vector, and pivots at most.
CELL, OVERLAP, PIVOTS = 1_000, 6, 4_000

#: Members compared in one task.
TOGETHER = 5_000

#: Neighbours considered and kept for each vector; how much nearer a detour must lead.
CONSIDERED, DEGREE, ALPHA = 24, 12, 1.2

#: Starting points at first, beam width, and every how many members one is audited.
MEDOIDS, BEAM, AUDITED = 100, 8, 20


def prune(vectors: np.ndarray) -> np.ndarray:
    """Robust-pruned neighbours of unit vectors, -1 where there are fewer than DEGREE."""
    n = len(vectors)
    kept = np.full((n, DEGREE), -1, np.int32)
    width = min(CONSIDERED, n - 1)
    for at in range(0, n if width else 0, 500):
        own = np.arange(at, min(n, at + 500))
        near = vectors[own] @ vectors.T
        near[np.arange(len(own)), own] = -np.inf
        pool = np.argpartition(-near, width - 1, axis=1)[:, :width]
        order = np.argsort(-np.take_along_axis(near, pool, axis=1), axis=1, kind="stable")
        pool = np.take_along_axis(pool, order, axis=1)
        away = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(near, pool, axis=1), 0))
        among = vectors[pool]
        between = np.sqrt(np.maximum(2 - 2 * among @ among.transpose(0, 2, 1), 0))
        open_, count = np.ones(pool.shape, bool), np.zeros(len(own), int)
        for j in range(width):
            take = open_[:, j] & (count < DEGREE)
            kept[own[take], count[take]] = pool[take, j]
            count += take
            open_ &= ~(take[:, None] & (ALPHA * between[:, j] <= away))
    return kept


def search(vectors: np.ndarray, neighbours: list[np.ndarray], cosine: float, starts: int) -> np.ndarray:
    """Which members each member finds within range, as a matrix."""
    n = len(vectors)
    width = max(map(len, neighbours))
    lists = np.full((n + 1, width), n)
    for i, own in enumerate(neighbours):
        lists[i, : len(own)] = own
    padded = np.vstack([vectors, np.zeros(vectors.shape[1], vectors.dtype)])
    medoids = np.argsort(-(vectors @ vectors.mean(axis=0)), kind="stable")[:: max(1, n // starts)]
    found = np.zeros((n, n), bool)
    for at in range(0, n, 500):
        own = np.arange(at, min(n, at + 500))
        line = np.arange(len(own))[:, None]
        seen = np.zeros((len(own), n + 1), bool)
        seen[:, n] = True
        seen[:, medoids] = True
        near = vectors[own] @ vectors[medoids].T
        hits = [(np.repeat(own, len(medoids)) - at, np.tile(medoids, len(own)), near.ravel())]
        ids = np.tile(medoids, (len(own), 1))
        done = np.zeros(ids.shape, bool)
        for _ in range(BEAM):
            # Every query goes on from its best two places that are still open.
            score = np.where(done, -np.inf, near)
            go = np.argsort(-score, axis=1, kind="stable")[:, :2]
            if np.isneginf(np.take_along_axis(score, go[:, :1], axis=1)).all():
                break
            closed = np.take_along_axis(done, go, axis=1)
            np.put_along_axis(done, go, True, axis=1)
            new = lists[np.where(closed, n, np.take_along_axis(ids, go, axis=1))].reshape(len(own), -1)
            new = np.where(seen[line, new], n, new)
            seen[line, new] = True
            close = np.einsum("qd,qrd->qr", vectors[own], padded[new])
            close[new == n] = -np.inf
            q, r = np.nonzero(close >= cosine - 1e-3)
            hits.append((q, new[q, r], close[q, r]))
            ids, near, done = np.hstack([ids, new]), np.hstack([near, close]), np.hstack([done, new == n])
            best = np.argsort(-near, axis=1, kind="stable")[:, :BEAM]
            ids, near, done = (np.take_along_axis(x, best, axis=1) for x in (ids, near, done))
        q, x, close = (np.concatenate(h) for h in zip(*hits))
        q, x = q[close >= cosine - 1e-3], x[close >= cosine - 1e-3]
        # Expand from all that lies within range.
        reached = np.zeros((len(own), n + 1), bool)
        reached[q, x] = True
        reached[:, n] = True
        while len(q):
            q, x = np.repeat(q, width), lists[x].ravel()
            place = np.unique((q * (n + 1) + x)[~reached[q, x]])
            q, x = place // (n + 1), place % (n + 1)
            good = np.concatenate([np.einsum("ij,ij->i", vectors[own[q[i : i + 50_000]]], vectors[x[i : i + 50_000]]) for i in range(0, len(q), 50_000)] or [np.zeros(0)]) >= cosine - 1e-3
            q, x = q[good], x[good]
            reached[q, x] = True
        found[own] = reached[:, :n]
    return found


def _linked(vectors: np.ndarray, neighbours: list[np.ndarray], cosine: float) -> np.ndarray:
    """Pairs of a cell's members with at least ``cosine``, as a symmetric matrix."""
    n, starts = len(vectors), MEDOIDS
    audited = np.arange(0, n, AUDITED)
    truth = vectors[audited] @ vectors.T >= cosine + 1e-9
    while True:
        found = search(vectors, neighbours, cosine, starts)
        found |= found.T
        if starts >= n or not (truth & ~found[audited]).any():
            break
        starts *= 4
    for at in range(0, n, 500):  # verify
        found[at : at + 500] &= vectors[at : at + 500] @ vectors.T >= cosine
    found &= found.T
    np.fill_diagonal(found, False)
    return found


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Links and classes of vectors (id, vector): (id, n_links, component).

    ``n_links`` counts the other vectors with at least ``cosine``; a class is
    all that links reach, named after its smallest id. Vectors come from
    ``usable_vectors``.
    """
    checkpoint_root(vectors.sparkSession)

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = matrix(batch.column("vector"))
            own = own / np.abs(own).max(axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays([batch.column("id"), packed(own / np.sqrt((own**2).sum(axis=1, keepdims=True)))], ["id", "vector"])

    units = cut_lineage(vectors.where(F.length("vector") > 0).mapInArrow(scale, "id long, vector binary"))
    nodes = cut_lineage(units.groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")))
    total = nodes.count()
    wanted = min(PIVOTS, -(-total * OVERLAP // CELL))
    place = F.pmod(F.xxhash64("node", F.lit("pivots")), F.lit(1 << 30)) / (1 << 30)
    pivots = nodes.where(place <= 1.5 * wanted / max(1, total) + 1e-9).select("node", "vector").orderBy(F.xxhash64("node")).limit(wanted).collect() or nodes.select("node", "vector").limit(1).collect()
    pivots = np.array([np.frombuffer(p["vector"]) for p in sorted(pivots)])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.argsort(-matrix(batch.column("vector")) @ pivots.T, axis=1, kind="stable")[:, :OVERLAP].astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(cells), pa.list_(pa.int32()))], [*batch.schema.names, "cell"])

    dealt = nodes.mapInArrow(deal, "vector binary, node long, copies long, cell array<int>").withColumn("cell", F.explode("cell"))
    keys = ["cell", "lo", "hi"]
    rows = cut_lineage(in_blocks(dealt, "cell", "node", F.lit(1), TOGETHER))

    def build(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        nodes_ = table.column("node").to_numpy()
        for start, end in zip(bounds, bounds[1:]):
            own = nodes_[start:end]
            kept = prune(matrix(table.column("vector").slice(start, end - start)).astype(np.float32))
            yield pa.RecordBatch.from_arrays([pa.array(own), packed([own[k[k >= 0]] for k in kept])], ["node", "near"])

    graph = with_groups(rows.select(*keys, "node", "vector"), keys, build, "node long, near binary").groupBy("node").agg(F.collect_list("near").alias("near"))

    def link(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start, end in zip(bounds, bounds[1:]):
            part = table.slice(start, end - start)
            own = part.column("node").to_numpy()
            order = np.argsort(own)
            neighbours = []
            for lists in part.column("near").to_pylist():
                ids = np.unique(np.frombuffer(b"".join(lists), np.int64))
                at = order[np.minimum(np.searchsorted(own, ids, sorter=order), len(own) - 1)]
                neighbours.append(at[own[at] == ids])
            found = _linked(matrix(part.column("vector")), neighbours, cosine)
            least = np.arange(len(own))
            left = np.ones(len(own), bool)
            for i in range(len(own)):
                front = np.array([i]) if left[i] else np.zeros(0, int)
                left[i] = False
                while len(front):
                    front = np.flatnonzero(found[front].any(axis=0) & left)
                    left[front], least[front] = False, i
            good = least != np.arange(len(own))
            yield pa.RecordBatch.from_arrays([pa.array(own[good]), pa.array(own[least[good]])], ["a", "b"])

    links = with_groups(rows.join(graph, "node").select(*keys, "node", "vector", "near"), keys, link, "a long, b long")
    classes = cut_lineage(components(links))

    def count(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start, end in zip(bounds, bounds[1:]):
            part = table.slice(start, end - start)
            own, copies, block = matrix(part.column("vector")), part.column("copies").to_numpy(), part.column("block").to_numpy()
            lo, hi = part.column("lo")[0].as_py(), part.column("hi")[0].as_py()
            counts = np.zeros(len(own), np.int64)
            for at in range(0, len(own), 500):
                near = own[at : at + 500] @ own.T >= cosine
                if lo != hi:  # pairs inside a block count in its own group
                    near &= block[at : at + 500, None] != block[None]
                counts[at : at + 500] = near @ copies
            yield pa.RecordBatch.from_arrays([part.column("node").combine_chunks(), pa.array(counts)], ["node", "links"])

    members = in_blocks(nodes.join(classes, "node"), "component", "node", F.lit(1), TOGETHER)
    keys_ = ["component", "lo", "hi"]
    counts = with_groups(members.select(*keys_, "block", "node", "copies", "vector"), keys_, count, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.join(counts, "node", "left").join(classes, "node", "left")
    # A vector alone in its class links with its own copies; every count holds the vector itself.
    return units.join(named, "vector").select("id", (F.coalesce("links", "copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
