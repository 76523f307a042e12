"""Near-duplicate documents by bottom-k sketches of their word shingles.

Every document is a set of hashed shingles, and its sketch holds the smallest
``SKETCH`` of them, all under one hash function.

1. Documents with equal sets are one from here on, so exact copies never meet.
2. Inverted lists: a document is listed under each run of ``RUN`` neighbouring
   values of its sketch. Two sets over the threshold share such a run almost
   surely (missed less than once in 100,000 pairs at 0.8), while texts that
   only share a common phrase rarely do. One value more or less can break every such
   run of a set of up to ``FEW``, so these are also listed under runs of
   ``FEW_RUN``. Lists with the same members count once.
3. In each list the union of two sketches estimates their similarity. Plausible
   links, with a wide margin below the threshold, join documents to clusters.
4. Every cluster is decided on the full sets.

No step writes out all pairs of a group: a list or cluster gives one link for
each further member. One too large for a task is split into blocks that meet
pairwise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.components import components
from silverline.llm.groups import in_blocks, with_groups
from silverline.llm.texthash import RangeHash, Words, lower_ascii, mix, packed, ragged, slices
from silverline.session import checkpoint_root, cut_lineage

SKETCH, RUN, LISTED = 64, 3, 32

#: Sets so small that they need shorter runs: at 0.8, sets of 4 and 5 values link with only two neighbours in common.
FEW, FEW_RUN = 5, 2

#: How far below the threshold an estimate may lie: over four standard deviations.
MARGIN = 0.2

#: Hash values that one task compares at a time.
TOGETHER = 4_000_000


def shingle_sets(documents: DataFrame, key: str, shingle: int, whole: bool, keep: tuple[str, ...] = ()) -> DataFrame:
    """(``key``, kept columns, n_shingles, set_a, set_b, hashes) of every text.

    ``set_a`` and ``set_b`` identify the set; ``hashes`` holds it whole or its
    ``SKETCH`` smallest values, ascending. A text with fewer words than
    ``shingle`` is one shingle; without words the set is empty.
    """
    documents = documents.select(key, *keep, "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in slices(batches):
            words = Words(lower_ascii(data), offsets)
            sums = RangeHash(words.hashes())
            starts = words.windows(shingle)
            values = sums.of(starts, starts + shingle)
            bounds = np.searchsorted(starts, words.first)
            first, last = words.first[:-1], words.first[1:]
            short = np.where(last - first < shingle, sums.of(first, last), 0)
            sets = []
            for i in range(batch.num_rows):
                if bounds[i + 1] > bounds[i]:
                    sets.append(np.unique(values[bounds[i] : bounds[i + 1]]))
                else:
                    sets.append(short[i : i + 1] if last[i] > first[i] else short[:0])
            sizes = [len(s) for s in sets]
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(np.concatenate(sets))])
            other = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(np.concatenate(sets), 1))])
            ends = np.cumsum(sizes)
            same = [(t[ends] - t[ends - sizes]).view(np.int64) for t in (total, other)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sizes, pa.int64()), *map(pa.array, same), packed(sets if whole else [s[:SKETCH] for s in sets])],
                [*batch.schema.names[:-1], "n_shingles", "set_a", "set_b", "hashes"],
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema[:-1])
    return documents.mapInArrow(run, f"{fields}, n_shingles long, set_a long, set_b long, hashes binary")


def _listed(sketches: DataFrame) -> DataFrame:
    """(list, member) for each run of neighbouring values in a sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, offsets = ragged(batch.column("hashes"))
            row = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            place = np.arange(len(values)) - offsets[row]
            few = np.diff(offsets)[row] <= FEW
            for run_length, chosen in ((RUN, place < LISTED), (FEW_RUN, few)):
                starts = np.flatnonzero(chosen & (place + offsets[row] + run_length <= offsets[row + 1]))
                lists = np.zeros(len(starts), np.uint64)
                for i in range(run_length):
                    lists = mix(lists ^ values[starts + i])
                members = batch.column("member").to_numpy()[row[starts]]
                yield pa.RecordBatch.from_arrays([pa.array(lists.view(np.int64)), pa.array(members)], ["list", "member"])

    return sketches.select("member", "hashes").mapInArrow(run, "list long, member long")


def _forest(values: np.ndarray, offsets: np.ndarray, linked: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """One link for each further member of every connected part of a group.

    ``linked(i, others, shared)`` tells which of the others row i links with,
    given how many values they share. Each row is compared with those not yet
    reached only, so a group of close copies is used up within a few steps.
    """
    _, slot = np.unique(values, return_inverse=True)
    sizes = np.diff(offsets)
    marked = np.zeros(len(slot) and slot.max() + 1, bool)
    left = np.arange(len(sizes))  # not yet reached, with their values in `own`, by `row`
    own, row = slot, np.repeat(np.arange(len(sizes)), sizes)
    while len(left) > 1:
        queue = [int(left[0])]
        reached = np.zeros(len(sizes), bool)
        reached[queue] = True
        left = left[1:]
        while queue and len(left):
            i = queue.pop()
            part = slot[offsets[i] : offsets[i + 1]]
            marked[part] = True
            shared = np.bincount(row[marked[own]], minlength=len(sizes))[left]
            marked[part] = False
            near = linked(i, left, shared)
            if near.any():
                found = left[near]
                yield from ((i, int(j)) for j in found)
                queue.extend(found.tolist())
                reached[found] = True
                left = left[~near]
                if 2 * (sizes[left].sum()) < len(own):
                    keep = ~reached[row]
                    own, row = own[keep], row[keep]


def _links(rows: DataFrame, keys: list[str], threshold: float, sketched: bool) -> DataFrame:
    """Links (a, b) among the members of each group, estimated from sketches or exact on full sets."""

    def run(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        values, offsets = ragged(table.column("hashes"))
        sizes, members = table.column("n_shingles").to_numpy(), table.column("member").to_numpy()
        found: list[tuple[int, int]] = []
        for start, end in zip(bounds[:-1], bounds[1:]):
            own = offsets[start : end + 1]
            n, held = sizes[start:end], np.diff(own)
            part = values[own[0] : own[-1]]
            own = own - own[0]
            last = np.where(n > held, part[np.maximum(own[1:] - 1, 0)] if len(part) else 0, np.uint64(2**64 - 1))

            def exact(i: int, others: np.ndarray, shared: np.ndarray) -> np.ndarray:
                return 100 * shared >= round(100 * threshold) * (n[i] + n[others] - shared)

            def estimate(i: int, others: np.ndarray, shared: np.ndarray) -> np.ndarray:
                # Both sketches are complete up to the smaller of their last values.
                near = shared >= (threshold - MARGIN) * held[i] / 2
                for k in np.flatnonzero(near):
                    j = others[k]
                    top = min(last[i], last[j])
                    both = sum(int(np.searchsorted(part[own[x] : own[x + 1]], top, side="right")) for x in (i, j)) - shared[k]
                    near[k] = shared[k] >= (threshold - MARGIN) * both
                return near

            found.extend((start + i, start + j) for i, j in _forest(part, own, estimate if sketched else exact))
        pairs = np.array(found, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(members[pairs[:, 0]]), pa.array(members[pairs[:, 1]])], ["a", "b"])

    return with_groups(rows.select(*keys, "member", "n_shingles", "hashes"), keys, run, "a long, b long")


def near_duplicates(documents: DataFrame, threshold: float = 0.85, shingle: int = 3) -> DataFrame:
    """Classes of near duplicates: (doc_id, n_shingles, component_id, kept).

    Documents link when the Jaccard similarity of their shingle sets, A-Z
    lower-cased, is at least ``threshold`` (taken to whole percents). A class
    is all that links reach, named after its smallest doc_id, which is kept.
    Texts that are null, empty or without words link with nothing. Rows
    without an id are kept on their own, with a null component_id. Repeated
    ids are one document if their texts are equal. Other columns are left out.
    """
    checkpoint_root(documents.sparkSession)
    sets = cut_lineage(shingle_sets(documents, "doc_id", shingle, whole=False))
    filled = sets.where("n_shingles > 0 and doc_id is not null")
    # The rest of a set follows from its identity, so any row of a class will do.
    texts = cut_lineage(filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("member"), F.first("n_shingles").alias("n_shingles"), F.first("hashes").alias("hashes")))
    listed = cut_lineage(_listed(texts))
    who = F.sum(F.shiftright(F.xxhash64("member"), 24)).alias("who")
    also = F.bit_xor(F.xxhash64("member", F.lit(1))).alias("also")
    lists = listed.groupBy("list").agg(F.count("*").alias("n"), who, also).where("n > 1")
    lists = lists.groupBy("n", "who", "also").agg(F.min("list").alias("list")).select("list")
    rows = in_blocks(listed.join(lists, "list"), "list", "member", F.lit(SKETCH), TOGETHER).join(texts.select("member", "n_shingles", "hashes"), "member")
    clusters = components(_links(rows, ["list", "lo", "hi"], threshold, sketched=True))
    # Full sets only of the texts in a cluster, from their first document. Clusters grow with the table, so they are never broadcast.
    wanted = documents.select("doc_id", "text").join(clusters.withColumnRenamed("node", "doc_id").hint("merge"), "doc_id")
    full = shingle_sets(wanted, "doc_id", shingle, whole=True, keep=("component",)).withColumnRenamed("doc_id", "member")
    full = cut_lineage(full)
    rows = in_blocks(full, "component", "member", F.col("n_shingles"), TOGETHER)
    classes = components(_links(rows, ["component", "lo", "hi"], threshold, sketched=False)).withColumnRenamed("node", "member")
    named = texts.select("set_a", "set_b", "member").join(classes, "member", "left").select("set_a", "set_b", F.coalesce("component", "member").alias("class"))
    component = F.when(F.col("n_shingles") > 0, F.col("class")).otherwise(F.col("doc_id"))
    return (
        sets.drop("hashes")
        .join(named, ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
