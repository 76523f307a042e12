"""Ranked lexical search: the best documents of a corpus for each item of a query set.

A document matters to the items only through its bag: how often it holds each
term that some item has, and its length. Documents with equal bags form one
class. A class is scored once, against all items, and only then gives way to
its documents, smallest id first.

All scores are whole numbers. A term that ``df`` of N documents hold weighs
``w = floor(1000 * ln((2N + 2) / (2df + 1)))``; a document with n terms has
``m = 75 + 25nN div L``, L being the terms of all documents; a term that it
holds ``tf`` times adds ``w * (10**9 * tf div (1000 * tf + 12m))``, once for
each time the item has it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverline.llm.texthash import ragged
from silverline.session import new_work_dir

#: Bytes of item text searched for in one pass; larger query sets take several.
ITEM_BYTES = 8_000_000

#: Items scored at once, and cells of a task's table of classes by terms.
ITEM_BLOCK, CELLS = 256, 4_000_000

#: Terms of one item up to which sums of doubles are exact.
EXACT_TERMS = 250_000

#: Letters and digits, A-Z as a-z, all bytes beyond ASCII; anything else parts terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

_PAIR = np.dtype([("term", "<i4"), ("tf", "<i4")])


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TERM_BYTES).split()


def search(items: DataFrame, documents: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` documents with a score above 0 for each item: (item_id, rank, doc_id, score).

    ``items`` has item_id and text, ``documents`` doc_id (a long) and text;
    other columns are left out. Equal scores rank by ascending doc_id. A null
    or empty text has no terms: such an item finds nothing, such a document is
    never found. A repeated document row takes a rank of its own. A repeated
    item row counts once; an item_id with several texts is ranked for the
    smallest of them.
    """
    items = items.groupBy("item_id").agg(F.min("text").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // ITEM_BYTES) or 1
    found = [_search_once(items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == n), documents, top) for n in range(passes)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _search_once(items: DataFrame, documents: DataFrame, top: int) -> DataFrame:
    spark = documents.sparkSession
    held = [(row["item_id"], terms_of(row["text"])) for row in items.orderBy("item_id").toLocalIterator()]
    vocabulary = {term: n for n, term in enumerate(sorted({t for _, terms in held for t in terms}))}
    work = new_work_dir(spark, "search")
    _bags(documents, spark.sparkContext.broadcast(vocabulary)).write.parquet(f"{work}/bags")
    bags = spark.read.parquet(f"{work}/bags").where("n > 0")

    totals = bags.agg(F.count("*"), F.sum("n")).first()
    n_documents, n_terms = totals[0], totals[1] or 1
    frequency = np.zeros(len(vocabulary), np.int64)
    for term, count in bags.select("bag").mapInArrow(_count_terms, "term int, df long").groupBy("term").agg(F.sum("df")).toLocalIterator():
        frequency[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64)

    # No item can list more of a class than its first `top` members.
    m = F.expr(f"75 + (25 * n * {n_documents}L) div {n_terms}L")
    digest = F.xxhash64("bag", "m")
    place = F.row_number().over(Window.partitionBy("digest", "m", "bag").orderBy(F.col("doc_id").asc_nulls_last()))
    classes = (
        bags.where(F.octet_length("bag") > 0)
        .select("doc_id", "bag", m.alias("m"))
        .withColumn("digest", digest)
        .withColumn("place", place)
        .where(F.col("place") <= top)
        .groupBy("digest", "m", "bag")
        .agg(F.sort_array(F.collect_list("doc_id")).alias("members"))
        .where(F.size("members") > 0)
    )
    wanted = [Counter(vocabulary[t] for t in terms) for _, terms in held]
    scorer = _Scorer(wanted, weights, top)
    shared = spark.sparkContext.broadcast(scorer)
    scored = classes.select("m", "bag", "members").mapInArrow(lambda batches: shared.value.run(batches), "item int, score long, members array<long>")
    numbered = spark.createDataFrame([(n, item_id) for n, (item_id, _) in enumerate(held)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return (
        scored.select("item", "score", F.explode("members").alias("doc_id"))
        .withColumn("rank", rank)
        .where(F.col("rank") <= top)
        .join(F.broadcast(numbered), "item")  # at most ITEM_BYTES of items
        .select("item_id", "rank", "doc_id", "score")
    )


def _bags(documents: DataFrame, vocabulary) -> DataFrame:
    """Number of terms and bag of every document: pairs of term and count, by term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.value.get
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sizes, bags = [], []
                for text in part.column(1):
                    terms = terms_of(text.as_py())
                    bag = Counter(map(number, terms))
                    bag.pop(None, None)
                    sizes.append(len(terms))
                    bags.append(np.array(sorted(bag.items()), _PAIR).tobytes())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())], ["doc_id", "n", "bag"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, bag binary")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that hold each term, one row for each term of a task."""
    counts = np.zeros(0, np.int64)
    for batch in batches:
        found = np.bincount(ragged(batch.column(0), _PAIR)[0]["term"], minlength=len(counts))
        found[: len(counts)] += counts
        counts = found
    terms = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(terms.astype(np.int32)), pa.array(counts[terms])], ["term", "df"])


class _Scorer:
    """Scores classes against all items and keeps the best of each item."""

    def __init__(self, wanted: list[Counter], weights: np.ndarray, top: int):
        self._top, self._terms, self._items = top, len(weights), len(wanted)
        exact = all(sum(w.values()) <= EXACT_TERMS for w in wanted)
        self._kind = np.float64 if exact else np.int64
        #: By block of items: the terms they have, and how much each adds to which item.
        self._blocks = []
        for start in range(0, len(wanted), ITEM_BLOCK):
            cells = [(term, item, count) for item, terms in enumerate(wanted[start : start + ITEM_BLOCK]) for term, count in terms.items()]
            term, item, count = np.array(cells, np.int64).reshape(-1, 3).T
            terms, row = np.unique(term, return_inverse=True)
            self._blocks.append((start, terms, row, item, count * weights[term]))

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item, score, first = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        members: list = []
        least = np.zeros(self._items, np.int64)  # score that an item's next document must reach
        rows = max(1, CELLS // max(1, self._terms))
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                lists = part.column("members")
                heads = lists.flatten().to_numpy()[np.cumsum([0, *lists.value_lengths().to_pylist()[:-1]])]
                new_item, new_row, new_score = self._above(part, least)
                # The best so far and the new ones, by item, score and first member.
                item, score, first = np.append(item, new_item), np.append(score, new_score), np.append(first, heads[new_row])
                origin = np.concatenate([np.arange(len(members)), -1 - new_row])
                order = np.lexsort((first, -score, item))
                starts = np.searchsorted(item[order], np.arange(self._items))
                order = order[np.arange(len(order)) - starts[item[order]] < self._top]
                item, score, first = item[order], score[order], first[order]
                members = [members[o] if o >= 0 else lists[-1 - int(o)].as_py() for o in origin[order].tolist()]
                full = np.bincount(item, minlength=self._items) >= self._top
                least[full] = score[np.searchsorted(item, np.flatnonzero(full), side="right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(item.astype(np.int32)), pa.array(score), pa.array(members, pa.list_(pa.int64()))], ["item", "score", "members"])

    def _above(self, part: pa.RecordBatch, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, row and score of all classes that reach an item's least score."""
        pairs, offsets = ragged(part.column("bag"), _PAIR)
        row = np.repeat(np.arange(part.num_rows), np.diff(offsets))
        tf, m = pairs["tf"].astype(np.int64), part.column("m").to_numpy()[row]
        share = np.zeros((part.num_rows, self._terms), self._kind)
        share[row, pairs["term"]] = 1_000_000_000 * tf // (1000 * tf + 12 * m)
        found = []
        for start, terms, at, item, worth in self._blocks:
            table = np.zeros((len(terms), min(ITEM_BLOCK, self._items - start)), self._kind)
            table[at, item] = worth
            scores = (share[:, terms] @ table).astype(np.int64)
            hit, column = np.nonzero((scores > 0) & (scores >= least[start : start + table.shape[1]]))
            found.append((column + start, hit, scores[hit, column]))
        return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
