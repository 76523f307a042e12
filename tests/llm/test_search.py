import math
import re
from collections import Counter

import pytest

from silverline.llm import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(b): chr(b + 32) for b in range(65, 91)})


def plain_search(items, documents, top):
    """Score every document for every item, one by one."""
    bags = [(doc_id, Counter(TERM.findall((text or "").translate(LOWER)))) for doc_id, text in documents]
    bags = [(doc_id, bag, sum(bag.values())) for doc_id, bag in bags if bag]
    n_terms = sum(n for _, _, n in bags)
    df = Counter(t for _, bag, _ in bags for t in bag)
    rows = []
    for item_id, text in items:
        terms = TERM.findall((text or "").translate(LOWER))
        scores = []
        for doc_id, bag, n in bags:
            m = 75 + 25 * n * len(bags) // n_terms
            score = sum(math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m)) for t in terms if t in bag)
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows)


DOCUMENTS = [
    (1, "The cat sat on the mat."),
    (2, None),
    (3, ""),
    (4, "... --- ..."),
    (5, "CAT cat Cat-cat dog ÑANDÚ ñandú"),
    *[(n, "the CAT, sat on the mat") for n in range(40, 10, -1)],  # one class of equal bags
    *[(n, f"word{n} cat and the dog " * (n % 7)) for n in range(100, 160)],
    (7, "mat " * 30_000 + "ñandú"),
    (9, "a dog\x00and_a^cat"),
    (9, "a dog\x00and_a^cat"),  # repeated row
]
ITEMS = [(1, "cat mat"), (2, "Ñandú ÑANDÚ ñandú cat cat"), (3, None), (4, ""), (5, "nowhere found"), (6, "the dog and the word101"), (7, "mat " * 500)]


@pytest.mark.parametrize("item_bytes", [search.ITEM_BYTES, 700])
def test_search_equals_scoring_every_document(spark, monkeypatch, item_bytes):
    monkeypatch.setattr(search, "ITEM_BYTES", item_bytes)
    documents = spark.createDataFrame([(*d, "x", 1) for d in DOCUMENTS], "doc_id long, text string, item string, n int").repartition(5)
    items = spark.createDataFrame([(*i, 5) for i in ITEMS + ITEMS[:1]], "item_id long, text string, doc_id int")
    found = search.search(items, documents, top=8)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain_search(ITEMS, DOCUMENTS, 8)


def test_search_of_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "cat")], "item_id long, text string")
    assert search.search(items, documents).count() == 0
    assert search.search(items.limit(0), spark.createDataFrame([(1, "cat")], "doc_id long, text string")).count() == 0
