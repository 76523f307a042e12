"""Prefix trie of conversations: which openings they share, and what that saves.

Every conversation walks from the root through one node for each of its turns;
a node is known by the digest of all turns up to it. Conversations are dealt
to shards. A shard numbers its different nodes by a minimal perfect hash,
scatters each node's figures into flat arrays and adds them up from the
deepest nodes to the root through an array of parent slots. A node's figures
enter in one shard only, that of its smallest conversation, so the shards'
sums add up to the whole trie however many conversations share an opening.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.groups import with_groups
from silverline.llm.texthash import mix, ragged
from silverline.session import new_work_dir

#: Steps (a conversation at one of its nodes) for each shard, about.
SHARD_STEPS = 500_000

#: Ids that are joined to one text before they are hashed.
IDS_TOGETHER = 10_000

#: Copies of a parent that its children's rows are dealt to.
PARENT_COPIES = 64

ROOT = bytes(16)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different sequence of first turns, the empty one included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name more
    conv_ids, which then count even without turns. Turns go by number, null
    first, ties by role and then by a digest of role and text. A null role or
    text is empty. Other columns are left out. No conversations give no rows.

    Returns, all but the last as longs: conv_id (smallest conversation of the
    node), depth, parent_conv_id (null for the root), n_convs, n_children,
    n_leaves (childless nodes below or at the node), saved_tokens (UTF-8 bytes
    of last turns that repeat, below or at the node), ends_sha256 (hex digest
    of the ids that end here, ascending, with commas).
    """
    spark = turns.sparkSession
    work = new_work_dir(spark, "trie")
    _steps(turns, conversations).write.parquet(f"{work}/steps")
    steps = spark.read.parquet(f"{work}/steps")
    (
        steps.groupBy("node", "parent", "depth", "bytes")
        .agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.count_if("last").alias("ends"))
        .write.parquet(f"{work}/nodes")
    )
    nodes = spark.read.parquet(f"{work}/nodes")
    own = nodes.select("node", "conv_id", F.col("depth").cast("long").alias("depth"), "n_convs")
    parts = own.unionByName(_sums(steps, nodes), allowMissingColumns=True).unionByName(_ends(steps), allowMissingColumns=True)
    whole = parts.groupBy("node").agg(
        *[F.max(c).alias(c) for c in ("conv_id", "depth", "n_convs", "ends_sha256")],
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")],
    )
    return whole.join(_parents(nodes), "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )


def _steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """The nodes that every conversation passes, from the root to its last turn.

    Only digests and sizes are shuffled, never texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.select("conv_id", F.lit(True).alias("real"), F.col("turn").cast("long").alias("turn"), role.alias("role"), digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(False).alias("real")), allowMissingColumns=True)
    order = ["conv_id", "real", F.col("turn").asc_nulls_first(), "role", "digest"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "depth", "node", "parent", "bytes", "last"]
        kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
        step = None  # held back until it is known whether another one follows
        for batch in batches:
            found = []
            for conv, real, digest, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "real", "digest", "bytes"))):
                if step is None or conv != step[0]:
                    if step is not None:
                        found.append((*step, True))
                    step = (conv, 0, ROOT, None, 0)
                if real:
                    found.append((*step, False))
                    step = (conv, step[1] + 1, hashlib.blake2b(step[2] + digest, digest_size=16).digest(), step[2], size)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)
        if step is not None:
            yield pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip((*step, True), kinds)], names)

    schema = "conv_id long, depth int, node binary, parent binary, bytes long, last boolean"
    return rows.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "real", "digest", "bytes").mapInArrow(run, schema)


def _parents(nodes: DataFrame) -> DataFrame:
    """The smallest conversation of every node's parent.

    Children ask for their parent through one of a fixed number of copies, so
    an opening that a third of all nodes follow does not fill one task.
    """
    children = nodes.where("depth > 0").select("node", "parent", F.pmod(F.xxhash64("node"), F.lit(PARENT_COPIES)).alias("copy"))
    known = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return children.join(children.select("parent", "copy").distinct().join(known, "parent"), ["parent", "copy"]).select("node", "parent_conv_id")


def _ends(steps: DataFrame) -> DataFrame:
    """Digest of the conversations that end at each node, read as one sorted stream."""
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    texts = steps.where("last").groupBy("node", F.expr(f"conv_id div {IDS_TOGETHER}").alias("place")).agg(ids.alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            found = []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node != now:
                    if now is not None:
                        found.append((now, digest.hexdigest()))
                    now, digest = node, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["node", "ends_sha256"])
        if now is not None:
            yield pa.RecordBatch.from_arrays([pa.array([now]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    return texts.repartition("node").sortWithinPartitions("node", "place").select("node", "ids").mapInArrow(run, "node binary, ends_sha256 string")


def _sums(steps: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each shard's part of the sums over the subtree of its nodes."""
    shards = max(1, steps.count() // SHARD_STEPS)
    shard = F.pmod(F.xxhash64("conv_id"), F.lit(shards)).cast("int").alias("shard")
    figures = nodes.select(shard, "node", "parent", "depth", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"), (F.col("ends") == F.col("n_convs")).cast("long").alias("leaf"))
    rows = steps.select(shard, "node", "parent", "depth").unionByName(figures, allowMissingColumns=True)

    def run(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start, end in zip(bounds, bounds[1:]):
            yield _accumulate(table.slice(start, end - start))

    return with_groups(rows, ["shard"], run, "node binary, n_children long, n_leaves long, saved_tokens long")


def _accumulate(rows: pa.Table) -> pa.RecordBatch:
    digests = _halves(rows.column("node"))
    order = np.lexsort((digests["b"], digests["a"]))
    ranked = digests[order]
    slots = NodeSlots(ranked[np.append(True, ranked[1:] != ranked[:-1])])
    slot, size = slots.of(digests), len(slots)
    depth, parent = np.zeros(size, np.int32), np.zeros(size, np.int64)
    depth[slot] = rows.column("depth").to_numpy()
    below = rows.column("depth").to_numpy() > 0
    parent[slot[below]] = slots.of(_halves(rows.column("parent").filter(pa.array(below))))
    # Only the rows that bring a node's figures have them.
    counted = rows.column("leaf").is_valid().to_numpy()
    children, leaves, saved = (np.zeros(size, np.int64) for _ in range(3))
    leaves[slot[counted]] = rows.column("leaf").filter(pa.array(counted)).to_numpy()
    saved[slot[counted]] = rows.column("saved").filter(pa.array(counted)).to_numpy()
    np.add.at(children, parent[slot[counted & below]], 1)
    order = np.argsort(depth, kind="stable")
    levels = np.searchsorted(depth[order], np.arange(depth.max() + 2))
    for level in range(int(depth.max()), 0, -1):
        at = order[levels[level] : levels[level + 1]]
        np.add.at(leaves, parent[at], leaves[at])
        np.add.at(saved, parent[at], saved[at])
    some = np.flatnonzero(children + leaves + saved)
    keys = slots.keys[some].tobytes()
    packed = pa.Array.from_buffers(pa.binary(), len(some), [None, pa.py_buffer(np.arange(0, 16 * len(some) + 1, 16, dtype=np.int32).tobytes()), pa.py_buffer(keys)])
    return pa.RecordBatch.from_arrays([packed, *(pa.array(a[some]) for a in (children, leaves, saved))], ["node", "n_children", "n_leaves", "saved_tokens"])


_HALVES = np.dtype([("a", "<u8"), ("b", "<u8")])


def _halves(digests: pa.ChunkedArray) -> np.ndarray:
    return ragged(digests.combine_chunks() if digests.num_chunks != 1 else digests.chunk(0), _HALVES)[0]


class NodeSlots:
    """A minimal perfect hash from different 16-byte digests to 0 .. n - 1.

    Each level has a bit for every key it is given. Keys alone on their bit
    stay; the others go to the next level. A key's slot is the number of bits
    set before its own. The key kept at a slot tells whether another one,
    which the table lacks, has hit it.
    """

    def __init__(self, keys: np.ndarray):
        self._levels: list[tuple[np.ndarray, int]] = []
        left, placed = keys, 0
        while len(left):
            at = self._place(left, len(self._levels), len(left))
            alone = np.bincount(at, minlength=len(left)) == 1
            self._levels.append((np.where(alone, placed + np.cumsum(alone) - 1, -1), len(left)))
            placed += int(alone.sum())
            left = left[~alone[at]]
        self.keys = np.zeros(len(keys), _HALVES)
        self.keys[self._find(keys)] = keys

    def __len__(self) -> int:
        return len(self.keys)

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys["a"] ^ mix(keys["b"], level), level) % np.uint64(size)).astype(np.int64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        slots, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (ranks, size) in enumerate(self._levels):
            found = ranks[self._place(keys[open_], level, size)]
            slots[open_] = found
            open_ = open_[found < 0]
        return slots

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Slots of keys that are all in the table."""
        slots = self._find(keys)
        if (slots < 0).any() or (self.keys[slots] != keys).any():
            raise KeyError("a digest is not in the table")
        return slots
