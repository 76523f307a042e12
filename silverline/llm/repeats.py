"""Find which hashes of a corpus occur more than once, without pairs.

Documents are dealt to homes. Each batch of texts asks about its hashes, by the
part of the hash space they fall in, and every part answers the homes that
asked. A batch combines its own copies first: a hash it holds twice is known
to repeat, is answered at once and asked about once, so a passage that a third
of all documents share does not fill one part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.llm.groups import with_groups
from silverline.llm.texthash import ragged

ASKED = "part int, home int, known boolean, hashes binary"

#: Documents for each home, about, and the number of homes at least.
HOME_DOCUMENTS, HOMES = 5_000, 16


def homes(documents: DataFrame) -> int:
    """How many homes (and parts of the hash space) to use: as many as the table's size asks for, whatever the cluster."""
    return max(HOMES, documents.count() // HOME_DOCUMENTS)


def home_of(key: str, count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(count)).cast("int")


def ask(home: np.ndarray, text: np.ndarray, hashes: np.ndarray, count: int, inside: bool) -> pa.RecordBatch:
    """Questions of one batch, in rows of ``ASKED``.

    ``home`` and ``text`` tell each hash's home and text. ``inside``: whether a
    hash that occurs twice in one text repeats.
    """
    order = np.lexsort((text, hashes))
    home, text, hashes = home[order], text[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    if not inside:
        first = new.copy()
        first[1:] |= text[1:] != text[:-1]
        home, hashes, new = home[first], hashes[first], new[first]
    known = np.zeros(len(hashes), bool)
    known[:-1] = ~new[1:]
    known |= ~new
    part = (hashes >> np.uint64(32)) % np.uint64(count)
    once = new & known  # one question for each known hash, which needs no answer
    part = np.concatenate([np.where(known, home, part.astype(np.int64)), part[once].astype(np.int64)]).astype(np.int32)
    home = np.concatenate([home, np.full(once.sum(), -1, home.dtype)]).astype(np.int32)
    hashes = np.concatenate([hashes, hashes[once]])
    known = np.concatenate([known, np.zeros(once.sum(), bool)])
    order = np.lexsort((hashes, known, home, part))
    part, home, known, hashes = part[order], home[order], known[order], hashes[order]
    keep, start = np.ones(len(hashes), bool), np.ones(len(hashes), bool)
    start[1:] = (part[1:] != part[:-1]) | (home[1:] != home[:-1]) | (known[1:] != known[:-1])
    keep[1:] = start[1:] | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(start)
    bounds = np.append(np.cumsum(keep)[at] - 1, keep.sum()) * 8
    packed = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(bounds.astype(np.int32).tobytes()), pa.py_buffer(hashes[keep].tobytes())])
    return pa.RecordBatch.from_arrays([pa.array(part[at]), pa.array(home[at]), pa.array(known[at]), packed], ["part", "home", "known", "hashes"])


def repeated(asked: DataFrame) -> DataFrame:
    """The hashes that repeat, for each home that has them: (home, hashes)."""

    def run(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        known = table.column("known").to_numpy()
        if known.any():
            yield from table.filter(pa.array(known)).select(["home", "hashes"]).to_batches()
        table = table.filter(pa.array(~known))
        hashes, offsets = ragged(table.column("hashes"))
        home = np.repeat(table.column("home").to_numpy(), np.diff(offsets))
        order = np.argsort(hashes, kind="stable")
        hashes, home = hashes[order], home[order]
        new = np.ones(len(hashes), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        group = np.cumsum(new) - 1
        weight = np.bincount(group, weights=np.where(home < 0, 2, 1))
        found = (weight[group] > 1) & (home >= 0) if len(group) else np.zeros(0, bool)
        hashes, home = hashes[found], home[found]
        order = np.argsort(home, kind="stable")
        hashes, home = hashes[order], home[order]
        at = np.flatnonzero(np.diff(home, prepend=-1))
        for start, end in zip(at, np.append(at[1:], len(home))):
            yield pa.RecordBatch.from_arrays([pa.array([home[start]], pa.int32()), pa.array([hashes[start:end].tobytes()], pa.binary())], ["home", "hashes"])

    return with_groups(asked, ["part"], run, "home int, hashes binary")


def lookup_of(batches: Iterator[pa.RecordBatch], column: str = "hashes") -> np.ndarray:
    """A home's answers as one sorted array."""
    found = [ragged(b.column(column))[0] for b in batches]
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def among(hashes: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    if not len(lookup):
        return np.zeros(len(hashes), bool)
    return lookup[np.minimum(np.searchsorted(lookup, hashes), len(lookup) - 1)] == hashes
