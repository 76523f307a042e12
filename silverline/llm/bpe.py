"""Byte-level BPE encoding and decoding with the ranks of an existing vocabulary.

A text is split into pre-tokens. One that is itself in the vocabulary is found
by a minimal perfect hash; any other is merged from its bytes, smallest rank
first and leftmost on ties, with a heap over a linked list. Every task gets
one broadcast copy of the vocabulary, whose size does not depend on the data.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame

#: The published pre-token pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pre-tokens whose ids a task remembers before it starts afresh.
REMEMBERED = 400_000


class Vocabulary:
    """Tokens by rank, and a minimal perfect hash from token to rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self._ranks = ranks
        self._size = len(ranks)
        buckets: list[list[bytes]] = [[] for _ in range(max(1, self._size // 3))]
        for token in ranks:
            buckets[xxhash.xxh3_64_intdigest(token) % len(buckets)].append(token)
        #: By bucket: a seed from 1 on, or -1 - slot for a token alone in its bucket.
        self._seeds = [0] * len(buckets)
        self._rank_at = [-1] * self._size
        free = bytearray(b"\1") * self._size
        for b in sorted(range(len(buckets)), key=lambda b: -len(buckets[b])):
            if len(buckets[b]) < 2:
                break
            seed = 1
            while True:
                slots = {xxhash.xxh3_64_intdigest(t, seed) % self._size for t in buckets[b]}
                if len(slots) == len(buckets[b]) and all(free[s] for s in slots):
                    break
                seed += 1
            self._seeds[b] = seed
            for t in buckets[b]:
                slot = xxhash.xxh3_64_intdigest(t, seed) % self._size
                free[slot] = 0
                self._rank_at[slot] = ranks[t]
        left = (s for s in range(self._size) if free[s])
        for b, tokens in enumerate(buckets):
            if len(tokens) == 1:
                slot = next(left)
                self._seeds[b] = -1 - slot
                self._rank_at[slot] = ranks[tokens[0]]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a rank file: base64 of a token, a space and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def rank(self, token: bytes) -> int:
        """The token's rank, or -1 if the vocabulary lacks it."""
        seed = self._seeds[xxhash.xxh3_64_intdigest(token) % len(self._seeds)]
        slot = -1 - seed if seed < 0 else xxhash.xxh3_64_intdigest(token, seed) % self._size
        rank = self._rank_at[slot]
        return rank if self.tokens[rank] == token else -1

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a pre-token that the vocabulary lacks."""
        n, rank_of, push = len(piece), self._ranks.get, heapq.heappush
        # Start of the next and the previous part, by start; -1 in `after` marks a part that was merged away.
        after, before = list(range(1, n + 1)), list(range(-1, n))
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := rank_of(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, left, end = heapq.heappop(heap)
            right = after[left]
            if not 0 < right < n or after[right] != end:
                continue  # one of the two parts has changed since
            after[left], after[right], before[end] = end, -1, left
            if end < n and (rank := rank_of(piece[left : after[end]])) is not None:
                push(heap, (rank, left, after[end]))
            if left and (rank := rank_of(piece[before[left] : end])) is not None:
                push(heap, (rank, before[left], end))
        ids, at = [], 0
        while at < n:
            ids.append(self._ranks[piece[at : after[at]]])
            at = after[at]
        return ids

    def ids(self, piece: str) -> bytes:
        """A pre-token's ids as little-endian unsigned 32-bit integers."""
        token = piece.encode()
        rank = self.rank(token)
        return rank.to_bytes(4, "little") if rank >= 0 else array("I", self.merge(token)).tobytes()


class _Remembered(dict):
    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[piece] = self._vocabulary.ids(piece)
        return ids


class Tokenizer:
    """Encodes and decodes columns of a DataFrame."""

    def __init__(self, path: str | None = None, pattern: str = SPLIT_PATTERN):
        """``path``: a rank file; unset, ``byte_bpe_50k.tiktoken`` in the folder named by TOKENIZER_DIR."""
        self.vocabulary = Vocabulary.read(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        self._pattern = pattern
        self._shared = None

    def _broadcast(self, df: DataFrame):
        if self._shared is None:
            self._shared = df.sparkSession.sparkContext.broadcast(self.vocabulary)
        return self._shared

    def encode(self, documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """Token ids of every whole text: (``key``, n_tokens, ids).

        ``ids`` holds little-endian unsigned 32-bit integers. A null or empty
        text has none. One row comes out for each row, repeated or not; other
        columns are left out.
        """
        shared, pattern = self._broadcast(documents), self._pattern
        documents = documents.select(key, text)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids_of, split = _Remembered(shared.value), regex.compile(pattern).findall
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    part = batch.slice(at, 500)
                    ids = [b"".join(map(ids_of.__getitem__, split(t.as_py() or ""))) for t in part.column(1)]
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())], ["key", "n_tokens", "ids"]
                    )

        kind = documents.schema[key].dataType.simpleString()
        return documents.mapInArrow(run, f"key {kind}, n_tokens long, ids binary").withColumnRenamed("key", key)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Add ``decoded``, the bytes that ``ids`` stand for."""
        shared = self._broadcast(encoded)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokens = shared.value.tokens
            for batch in batches:
                ids = batch.column("ids")
                for at in range(0, batch.num_rows, 500):
                    part = [b"".join(map(tokens.__getitem__, np.frombuffer(i.as_py() or b"", "<u4").tolist())) for i in ids.slice(at, 500)]
                    rows = batch.slice(at, 500)
                    yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(part, pa.binary())], [*rows.schema.names, "decoded"])

        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
        return encoded.mapInArrow(run, f"{fields}, decoded binary")
