"""Score texts by an n-gram language model with deleted interpolation.

The probability of a token mixes its maximum-likelihood estimates after the
last 0, 1, 2, ... tokens and a uniform share for unknown ones. The mixture
weights depend on how often the longest known context occurs. They are learned
by expectation-maximisation on every eighth training document, from counts
that leave that document out.

Counts cover every n-gram of the training documents. Texts are packed into
blocks. A block asks once for each of its different n-grams, named by a hash,
and brings its own counts along; each part of the hash space adds them up and
answers in the order asked, so no n-gram and no text is shuffled by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.llm.groups import with_groups, with_lookup
from silverline.llm.texthash import SLICE_BYTES, Words, lower_ascii, mix, slices, utf8
from silverline.session import new_work_dir

#: Bytes of text in a block, about.
BLOCK_BYTES = 6_000_000

#: One in so many training documents teaches the mixture weights.
TUNED = 8

#: Hash bits, beyond those that name the part, that tell n-grams of two or more tokens apart.
#: Some three in 100,000 of them then share another one's count; single tokens keep all 64 bits.
GRAM_BITS = 36

END, START = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)

BLOCK = "block long, tuned boolean, n_train long, doc_id array<long>, train array<boolean>, lengths array<int>, text binary"
ASKED = "part int, block long, n int, size int, grams binary, counts binary"
ANSWER = "block long, part int, n int, size int, total long, counts binary"


def score_texts(documents: DataFrame, train: Column, order: int = 3, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Log10 probability of every whole text under a model of the rows where ``train`` holds.

    Tokens are words between ASCII white space, A-Z as a-z, and one end of
    text. Returns doc_id, n_tokens, n_known (tokens that training texts have),
    train_tokens, base_score (single tokens with one added to every count) and
    score. A null text is empty: it has its end only. Repeated rows count and
    are scored one by one; other columns are left out. Without training texts
    every token has probability 1. An empty table gives no rows.
    """
    spark = documents.sparkSession
    work = new_work_dir(spark, "ngrams")
    train = F.coalesce(train, F.lit(False))
    rows = documents.select("doc_id", "text", train.alias("train"), (train & (F.pmod(F.xxhash64("doc_id"), F.lit(TUNED)) == 0)).alias("tuned"))
    rows.mapInArrow(_packer(block_bytes), BLOCK).write.parquet(f"{work}/blocks")
    blocks = spark.read.parquet(f"{work}/blocks")

    n_blocks, texts = blocks.agg(F.count("*"), F.sum("n_train")).first()
    parts = max(16, n_blocks)
    asked = blocks.select("doc_id", "train", "lengths", "text", "block").mapInArrow(_asker(parts, order), ASKED)
    with_groups(asked, ["part"], _answer, ANSWER).write.parquet(f"{work}/answers")
    answers = spark.read.parquet(f"{work}/answers")

    known, total = answers.where("block < 0").agg(F.sum("size"), F.sum("total")).first()
    model = _Model(order, parts, known or 0, total or 0, texts or 0)
    answers = answers.where("block >= 0").drop("total")
    cells = with_lookup(blocks.where("tuned").drop("tuned", "n_train"), answers, "block", model.tally, "cell long, tokens long")
    model.fit(cells.groupBy("cell").agg(F.sum("tokens")).collect())
    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return with_lookup(blocks.drop("tuned", "n_train"), answers, "block", model.score, schema)


def _packer(block_bytes: int):
    """Pack whole texts into blocks; those that teach the weights get blocks of their own."""

    def block(number: int, tuned: bool, rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        pile = pa.Table.from_batches(rows)
        data, offsets = utf8(pile.column("text"))
        train = pile.column("train").to_pylist()
        values = [number, tuned, sum(train), pile.column("doc_id").to_pylist(), train, np.diff(offsets), pa.compress(lower_ascii(data).tobytes(), "zstd", asbytes=True)]
        kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], ["block", "tuned", "n_train", "doc_id", "train", "lengths", "text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        piles: dict[bool, list[pa.RecordBatch]] = {False: [], True: []}
        sizes = {False: 0, True: 0}
        for rows, _, offsets in slices(batches):
            tuned = rows.column("tuned").to_numpy(zero_copy_only=False)
            for kind in piles:
                mine = tuned == kind
                if mine.any():
                    piles[kind].append(rows.filter(pa.array(mine)))
                    sizes[kind] += int(np.diff(offsets)[mine].sum())
                    if sizes[kind] >= block_bytes:
                        yield block(next(numbers), kind, piles[kind])
                        piles[kind], sizes[kind] = [], 0
        for kind, pile in piles.items():
            if pile:
                yield block(next(numbers), kind, pile)

    return run


def _squeeze(numbers: np.ndarray) -> bytes:
    """Whole numbers byte by byte, highest bytes together, compressed."""
    return pa.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unsqueeze(packed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 8 * size, "zstd"), np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


class _Tokens:
    """Hashed tokens of a block's texts, each text followed by its end, and their n-grams."""

    def __init__(self, row: dict):
        lengths = np.array(row["lengths"], np.int64)
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        data = np.frombuffer(pa.decompress(row["text"], int(offsets[-1]), "zstd"), np.uint8) if offsets[-1] else np.zeros(0, np.uint8)
        codes, counts, start = [], [], 0
        while start < len(lengths):
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")) - 1)
            words = Words(data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start])
            codes.append(np.insert(words.hashes(), words.first[1:], END))
            counts.append(np.diff(words.first) + 1)
            start = end
        self.codes, self.counts = np.concatenate(codes), np.concatenate(counts)
        self.first = np.cumsum(self.counts) - self.counts
        self.text = np.repeat(np.arange(len(lengths)), self.counts)
        self.train = np.array(row["train"], bool)

    def grams(self, order: int, parts: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For n = 1 .. order: n, the different n-grams (hashes in order), and which one ends at each token."""
        grams = self.codes
        for n in range(1, order + 1):
            if n > 1:
                before = np.empty_like(grams)
                before[1:] = grams[:-1]
                before[self.first] = START
                grams = mix(self.codes ^ mix(before, n))
            spare = np.uint64(_spare_bits(n, parts))
            found, at = np.unique(grams >> spare, return_inverse=True)
            yield n, found << spare, at


def _spare_bits(n: int, parts: int) -> int:
    return 0 if n == 1 else max(0, 64 - GRAM_BITS - parts.bit_length())


def _asker(parts: int, order: int):
    """Ask the parts of the hash space about every different n-gram of a block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1).to_pylist()[0]
                tokens = _Tokens(block)
                for n, grams, at in tokens.grams(order, parts):
                    counts = np.bincount(at[tokens.train[tokens.text]], minlength=len(grams))
                    part = ((grams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
                    starts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
                    grams = grams >> np.uint64(_spare_bits(n, parts))
                    pieces = [(int(part[a]), block["block"], n, b - a, _squeeze(np.diff(grams[a:b], prepend=np.uint64(0))), _squeeze(counts[a:b])) for a, b in zip(starts, np.append(starts[1:], len(part)))]
                    kinds = [pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*pieces), kinds)], ["part", "block", "n", "size", "grams", "counts"])

    return run


def _answer(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Add up the counts of equal n-grams and give every block its totals, in the order asked."""
    names, kinds = ["block", "part", "n", "size", "total", "counts"], [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
    for start, end in zip(bounds, bounds[1:]):
        part = table.slice(start, end - start)
        of = part.column("n").to_numpy()
        for n in np.unique(of).tolist():
            rows = part.filter(pa.array(of == n)).to_pylist()
            grams = np.concatenate([np.cumsum(_unsqueeze(r["grams"], r["size"]), dtype=np.uint64) for r in rows])
            counts = np.concatenate([_unsqueeze(r["counts"], r["size"]) for r in rows])
            order = np.argsort(grams)
            new = np.flatnonzero(np.diff(grams[order], prepend=~grams[order[:1]]))
            sums = np.add.reduceat(counts[order], new)
            totals = np.empty_like(counts)
            totals[order] = np.repeat(sums, np.diff(np.append(new, len(order))))
            ends = np.cumsum([r["size"] for r in rows])
            found = [(r["block"], r["part"], n, r["size"], 0, _squeeze(totals[e - r["size"] : e])) for r, e in zip(rows, ends)]
            if n == 1:  # how many different tokens training texts have, and how many in all
                found.append((-1, rows[0]["part"], 0, int((sums > 0).sum()), int(sums.sum()), b""))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)


class _Model:
    """Mixture weights by bucket of the longest known context's frequency.

    A bucket is (n - 1) * 64 + log2 of the frequency, for a context of n - 1
    tokens. Weight 0 belongs to the uniform share, weight n to n-grams.
    """

    def __init__(self, order: int, parts: int, known: int, total: int, texts: int):
        self._order, self._parts, self._known, self._total, self._texts = order, parts, known, total, texts
        self._weights = np.zeros((order * 64, order + 1))

    def fit(self, cells: list[tuple[int, int]], rounds: int = 60) -> None:
        """Learn the weights from tokens counted by bucket and by the power of two nearest each estimate."""
        if not self._total:
            self._weights[:, 0] = 1
            return
        cell, tokens = np.array(cells, np.int64).reshape(-1, 2).T
        bucket = cell >> (7 * self._order)
        power = np.stack([(cell >> (7 * n)) & 127 for n in range(self._order)], 1)
        chance = np.column_stack([np.full(len(cell), 1 / (self._known + 1)), np.where(power > 0, 2.0 ** (1 - power), 0)])
        allowed = np.arange(self._order + 1) <= np.arange(self._order * 64)[:, None] // 64 + 1
        self._weights = allowed / allowed.sum(1, keepdims=True)
        for _ in range(rounds):
            share = self._weights[bucket] * chance
            share *= (tokens / share.sum(1))[:, None]
            sums = allowed.astype(float)  # as if each part had explained one token more
            np.add.at(sums, bucket, share)
            self._weights = sums / sums.sum(1, keepdims=True)

    def tally(self, answers: Iterator[pa.RecordBatch], blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count tokens by cell, each text's own n-grams left out."""
        for tokens, _, counts, own in self._counted(answers, blocks, leave_out=True):
            bucket, chances = self._chances(tokens, [c - o for c, o in zip(counts, own)], self._texts - 1, self._total - tokens.counts[tokens.text])
            cell = bucket
            for chance in reversed(chances):
                power = np.where(chance > 0, np.clip(np.rint(1 - np.log2(np.where(chance > 0, chance, 1))), 1, 127), 0)
                cell = (cell << 7) | power.astype(np.int64)
            found, times = np.unique(cell, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(times)], ["cell", "tokens"])

    def score(self, answers: Iterator[pa.RecordBatch], blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, doc_ids, counts, _ in self._counted(answers, blocks):
            bucket, chances = self._chances(tokens, counts, self._texts, self._total)
            mixed = self._weights[bucket, 0] / (self._known + 1)
            for n, chance in enumerate(chances, 1):
                mixed += self._weights[bucket, n] * chance
            base = np.log10((counts[0] + 1) / (self._total + self._known + 1))
            sums = [np.add.reduceat(values, tokens.first) for values in ((counts[0] > 0).astype(np.int64), base, np.log10(mixed))]
            columns = [pa.array(doc_ids, pa.int64()), pa.array(tokens.counts), pa.array(sums[0]), pa.array(np.full(len(doc_ids), self._total)), pa.array(sums[1]), pa.array(sums[2])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    def _counted(self, answers: Iterator[pa.RecordBatch], blocks: Iterator[pa.RecordBatch], leave_out: bool = False):
        """Each block's tokens, ids, and for every n how often the n-gram that ends at each token occurs (and does so in its own text)."""
        parts = sorted((row for batch in answers for row in batch.to_pylist()), key=lambda r: (r["n"], r["part"]))
        for batch in blocks:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1).to_pylist()[0]
                tokens, counts, own = _Tokens(block), [], []
                for n, _, at in tokens.grams(self._order, self._parts):
                    counts.append(np.concatenate([_unsqueeze(p["counts"], p["size"]) for p in parts if p["n"] == n]).astype(np.int64)[at])
                    if leave_out:
                        _, same, times = np.unique(at * len(tokens.counts) + tokens.text, return_inverse=True, return_counts=True)
                        own.append(times[same])
                yield tokens, block["doc_id"], counts, own

    def _chances(self, tokens: _Tokens, counts: list[np.ndarray], texts: int, total: int | np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Bucket of every token, and its maximum-likelihood estimate for each n."""
        bucket = np.zeros(len(tokens.codes), np.int64)
        chances = [counts[0] / np.maximum(total, 1)]
        for n in range(2, self._order + 1):
            context = np.empty_like(counts[0])
            context[1:] = counts[n - 2][:-1]
            context[tokens.first] = texts
            chances.append(counts[n - 1] / np.maximum(context, 1))
            bucket = np.where(context > 0, (n - 1) * 64 + np.log2(np.maximum(context, 1)).astype(np.int64), bucket)
        return bucket, chances
