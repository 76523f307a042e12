import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from silverline.llm import ngrams

WORD = re.compile("[^\x20\x09-\x0d]+")
LOWER = str.maketrans({chr(b): chr(b + 32) for b in range(65, 91)})
SCHEMA = "doc_id long, text string, train string, block long"


def tokens(text):
    return [*WORD.findall((text or "").translate(LOWER)), None]


@pytest.fixture(scope="module")
def texts():
    """Texts made up for the test: word chains, in which the last word tells much about the next."""
    rng = random.Random(3)
    found = {1: None, 2: "", 3: " \t ", 4: "Ñandú ñandú A a a\x00b", 5: "unseen " * 40_000, 6: "w1 w2 w3", 7: "w1 w2 w3"}
    for doc_id in range(10, 400):
        word, words = rng.randrange(50), []
        for _ in range(rng.randrange(5, 80)):
            words.append(f"W{word}" if rng.random() < 0.5 else f"w{word}")
            word = (word * 3 + 1) % 50 if rng.random() < 0.8 else rng.randrange(50)
        found[doc_id] = " ".join(words)
    return found


@pytest.mark.parametrize("block_bytes", [ngrams.BLOCK_BYTES, 4_000])
def test_scores(spark, texts, block_bytes):
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA).repartition(3)
    found = {r.doc_id: r for r in ngrams.score_texts(rows, F.col("doc_id") % 5 != 0, block_bytes=block_bytes).collect()}
    counts = Counter(t for i, text in texts.items() if i % 5 for t in tokens(text))
    total = sum(counts.values())
    assert found.keys() == texts.keys()
    for doc_id, row in found.items():
        own = tokens(texts[doc_id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in counts for t in own), total)
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert row.score < 0
    held_out = [r for i, r in found.items() if i % 5 == 0 and i >= 10]
    assert sum(r.score for r in held_out) > 0.75 * sum(r.base_score for r in held_out)


def test_chances_of_all_tokens_add_up_to_one(spark, texts):
    """A text of one word has that word's chance times that of the end; the empty text has the end's."""
    train = [(i, texts[i], True) for i in range(10, 60)]
    words = sorted({t for _, text, _ in train for t in tokens(text) if t}) + ["neverseen"]
    rows = spark.createDataFrame(train + [(1000 + n, word, False) for n, word in enumerate(words)] + [(5000, "", False)], "doc_id long, text string, learn boolean")
    found = {r.doc_id: r.score for r in ngrams.score_texts(rows, F.col("learn"), order=1).collect()}
    chances = [10 ** (found[1000 + n] - found[5000]) for n in range(len(words))]
    assert math.isclose(sum(chances) + 10 ** found[5000], 1, rel_tol=1e-9)


def test_no_training_texts_and_empty_table(spark, texts):
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in list(texts.items())[:9]], SCHEMA)
    found = ngrams.score_texts(rows, F.lit(False)).collect()
    assert len(found) == 9 and all((r.score, r.base_score, r.n_known, r.train_tokens) == (0, 0, 0, 0) for r in found)
    assert ngrams.score_texts(rows.limit(0), F.lit(True)).count() == 0


def test_repeated_rows_are_scored_one_by_one(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "b c")], "doc_id long, text string")
    found = ngrams.score_texts(rows, F.lit(None).cast("boolean") | F.lit(True)).collect()
    assert sorted((r.doc_id, r.n_tokens, r.train_tokens) for r in found) == [(1, 3, 9), (1, 3, 9), (2, 3, 9)]
