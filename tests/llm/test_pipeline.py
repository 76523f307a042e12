"""The corpus pipeline keeps one copy of every text, whatever is missing or repeated."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts():
    """Twenty texts of words made up for the test, too different to be near duplicates."""
    rng = random.Random(11)
    return [" ".join(rng.choice("abcdefgh") + rng.choice("aeiou") + rng.choice("klmnrst") + str(rng.randrange(9)) for _ in range(80)) for _ in range(20)]


def up_to_passages(spark, docs):
    """Run the stages that drop documents or parts of them."""
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
    return docs


@pytest.mark.parametrize("labels", [["en", None], [None, None]])
def test_one_copy_of_each_text_survives(spark, texts, labels):
    rows = [(i, t, labels[i % 2], "a", None) for i, t in enumerate(texts)]
    rows += rows[3:6] + rows[5:6]  # repeated rows
    rows += [(None, texts[4], None, None, None), (None, "without id " + texts[4][::-1], None, None, None)]
    rows += [(None, "without id " + texts[4][::-1], None, None, None), (70, texts[7], None, "b", 1), (80, None, None, None, None), (81, " 12 !", "en", None, None)]
    kept = up_to_passages(spark, spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(r.text for r in kept) == sorted([*texts, "without id " + texts[4][::-1]])
    assert sorted((r.doc_id for r in kept if r.doc_id is not None)) == list(range(20))
    assert all(r.lang for r in kept)


def test_empty_table(spark):
    assert up_to_passages(spark, spark.createDataFrame([], SCHEMA)).count() == 0
