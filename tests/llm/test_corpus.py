"""The corpus operators against plain Python on small tables that the tests make up, odd rows included."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from silverline.llm import bpe, bytestrings, html, language, minhash, mixture, passages, sharding, vectorgraph, vectors, vptree
from silverline.llm.components import components

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, text_length long, hashes string"


def words(rng, n):
    return [rng.choice("abcdefgh") + rng.choice("aeiou") + rng.choice("klmnrst") + rng.choice(["", "er", "ing"]) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: exact and near copies, a shared passage, repeats within one text, and odd rows."""
    rng = random.Random(5)
    base, passage = words(rng, 200), words(rng, 60)
    found = [None, "", " \n\t", "word", "Two words", "x" * 5000, "é ü 日本   one", "ab " * 120, "12 34 !!"]
    found += [" ".join(base)] * 3
    for _ in range(12):
        own = list(base)
        for at in rng.sample(range(200), rng.randint(1, 12)):
            own[at] = words(rng, 1)[0]
        found.append(" ".join(own))
    for n in (10, 40, 80):
        found.append("  ".join([*words(rng, n), *passage, *words(rng, n)]))
    found += [" ".join(words(rng, n)) for n in (3, 34, 35, 36, 300, 3000)]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, ["en", "fr", None][i % 3], [None, "a", "b"][i % 3], None, 1, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_components_of_a_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {tuple(r) for r in components(chain).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_near_duplicates_match_all_pairs(documents, texts, empty):
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().replace("É", "é").split() if i != 6 else "é ü 日本   one".split(" ")
        sets[i] = {tuple(w[j : j + 3]) for j in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: tuple(r)[1:] for r in minhash.near_duplicates(documents).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in texts}
    assert minhash.near_duplicates(empty).count() == 0


def test_short_near_duplicates_match_all_pairs(spark):
    rng = random.Random(8)
    rows = []
    for n in range(5, 16):
        for _ in range(30):
            own = words(rng, n)
            rows += [" ".join(own), " ".join(own[1:]), " ".join(own[:-1])]
    sets = [{tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} for w in map(str.split, rows)]
    group = list(range(len(rows)))
    for _ in range(3):
        for a in range(0, len(rows), 3):  # only the three texts made from the same words can link
            for i, j in ((a, a + 1), (a, a + 2), (a + 1, a + 2)):
                if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in minhash.near_duplicates(table, threshold=0.8, shingle=5).collect()}
    assert got == dict(enumerate(group))


def test_pairs_whose_member_hashes_have_equal_sums_both_link(spark):
    rng = random.Random(9)
    rows = []
    for pair in ((4649, 5480), (986, 3270)):  # the sums of their hashes agree to 40 bits
        own = words(rng, 100)
        rows += [(pair[0], " ".join(own)), (pair[1], " ".join(own[1:]))]
    got = {r["doc_id"]: r["component_id"] for r in minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {4649: 4649, 5480: 4649, 986: 986, 3270: 986}


def test_repeated_passages_match_all_windows(documents, texts, empty):
    found = {i: (t or "").encode().split() for i, t in texts.items()}
    seen = collections.Counter(tuple(w[j : j + 35]) for w in found.values() for j in range(len(w) - 34))
    got = {r["doc_id"]: r for r in passages.remove_repeated_passages(documents).collect()}
    for i, w in found.items():
        gone = {k for j in range(len(w) - 34) if seen[tuple(w[j : j + 35])] > 1 for k in range(j, j + 35)}
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(w), len(gone))
        assert (got[i]["text"] or "").encode().split() == [x for k, x in enumerate(w) if k not in gone]
    assert passages.remove_repeated_passages(empty).count() == 0


def test_repeated_bytes_match_all_strings(documents, texts, empty):
    got = {r["doc_id"]: tuple(r)[1:] for r in bytestrings.remove_repeated_bytes(documents).collect()}
    seen: set[bytes] = set()
    for i, t in sorted(texts.items()):
        b = (t or "").encode()
        own = [b[j : j + 50] for j in range(len(b) - 49)]
        gone = bytearray(len(b))
        for j, s in enumerate(own):
            if s in seen:
                gone[j : j + 50] = b"\1" * 50
        seen.update(own)
        spans = sum(1 for j, g in enumerate(gone) if g and not (j and gone[j - 1]))
        assert got[i] == (len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone) if not g))
    assert bytestrings.remove_repeated_bytes(empty).count() == 0


def test_repeated_bytes_of_odd_rows(spark):
    a, long = "".join(random.Random(8).choices("abcdef", k=70)), "".join(random.Random(9).choices("ghijklm", k=2_500_000))
    rows = [(1, a, 1), (1, a, 2), (2, a, 3), (None, a, 4), (None, a[:49], 5), (5, long, 6), (6, "n" * 10 + long[-60:], 7), (7, long, 8)]
    table = spark.createDataFrame(rows, "doc_id long, text string, block long").repartition(2)
    got = sorted((r["doc_id"] or 99, r["n_bytes"], r["n_removed"], r["n_spans"]) for r in bytestrings.remove_repeated_bytes(table).collect())
    # Rows with equal ids don't count against each other; a null id comes last.
    assert got == [(1, 70, 0, 0), (1, 70, 0, 0), (2, 70, 70, 1), (5, 2_500_000, 0, 0), (6, 70, 60, 1), (7, 2_500_000, 2_500_000, 1), (99, 49, 0, 0), (99, 70, 70, 1)]


def test_suffix_buckets_match_slices():
    data = np.frombuffer(bytes(random.Random(3).choices(b"ab", k=3000)) + b"a" * 300, np.uint8)
    bucket = bytestrings.suffix_buckets(data, 50)
    padded = data.tobytes() + b"\0" * 50
    assert len({(int(b), padded[i : i + 50]) for i, b in enumerate(bucket)}) == len(set(bucket.tolist())) == len({padded[i : i + 50] for i in range(len(data))})


def test_tokens_match_a_reference_encoder(documents, texts, empty):
    tokenizer = bpe.Tokenizer()
    ranks = {t: i for i, t in enumerate(tokenizer.vocabulary.tokens)}
    other = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in tokenizer.decode(tokenizer.encode(documents)).collect():
        text = texts[r["doc_id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == other.encode_ordinary(text)
        assert r["decoded"] == text.encode() and r["n_tokens"] == len(r["ids"]) // 4
    assert tokenizer.encode(empty).count() == 0
    assert all(tokenizer.vocabulary.rank(t) == i for t, i in ranks.items())


def test_languages_of_held_out_texts(spark, documents, empty):
    # Made-up languages: each has its own syllables.
    rng = random.Random(1)
    rows = [(i, " ".join("".join(rng.choices(["sch", "ung", "ein"] if i % 2 else ["tion", "eau", "les"], k=3)) for _ in range(20)), "de" if i % 2 else "fr") for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(table, F.col("doc_id") < 100)
    got = language.identify(table.where("doc_id >= 100"), model).collect()
    assert all(r["lang"] == r["lang_pred"] and 0.5 < r["score"] <= 1 for r in got)
    odd = {r["doc_id"]: r["lang_pred"] for r in language.identify(documents, model).collect()}
    assert [odd[i] for i in (0, 1, 2, 8)] == ["und"] * 4 and odd[6] != "und"
    assert language.train(empty, F.lit(True)) is None and language.identify(documents, None).where("lang_pred != 'und'").count() == 0


def test_mixture_targets_and_nesting(spark):
    rng = random.Random(2)
    sizes = spark.createDataFrame([(i, ["a", "b", "c", None][i % 4], rng.randint(0, 50) * (1 + 3 * (i % 4 == 0))) for i in range(4000)], "doc_id long, source string, size long").cache()
    taken = {}
    for share in (0.5, 1.0, 1.5):
        rows = mixture.mix(sizes, mixture.targets(sizes, share=share)).collect()
        taken[share] = {r["doc_id"]: r["copies"] for r in rows}
        total = collections.Counter()
        for r in rows:
            total[r["source"]] += r["copies"] * r["size"]
        target = {r["source"]: (r["target"], r["source_size"]) for r in rows}
        assert all(abs(total[s] - t) <= 200 and t <= 2 * n for s, (t, n) in target.items())
        assert abs(sum(t for t, _ in target.values()) - share * sum(n for _, n in target.values())) < 1e-3
    assert all(taken[0.5][i] <= taken[1.0][i] <= taken[1.5][i] <= 2 for i in taken[0.5])
    assert mixture.mix(sizes.limit(0), mixture.targets(sizes.limit(0))).count() == 0


def test_shards_are_balanced_and_keep_groups(spark):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), (F.col("id") % 900).alias("same"), (F.col("id") % 97 + 8).alias("size"))
    got = sharding.number_slots(sharding.assign_shards(rows, "same", "size", 7), "doc_id").toPandas()
    load = got.groupby("shard")["size"].sum()
    assert load.max() - load.min() < 0.02 * load.mean() and (got.groupby("same").shard.nunique() == 1).all()
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard").slot)
    assert sharding.number_slots(sharding.assign_shards(rows.limit(0), "same", "size", 7), "doc_id").count() == 0


@pytest.fixture(scope="module")
def embeddings(spark):
    """Made-up vectors: spread ones, a close group, copies, and ones that can't be compared."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(700, 16))
    x[600:] = x[0] + 0.1 * rng.normal(size=(100, 16))
    x[590:600] = x[1] * 2
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 16), (902, [None] + [1.0] * 15), (903, [float("nan")] * 16), (904, [1.0])]
    return x, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_nearest_vectors_match_all_distances(embeddings):
    x, table = embeddings
    usable = vectors.usable_vectors(table)
    assert usable.count() == 700
    got = collections.defaultdict(list)
    for r in vptree.nearest_vectors(usable.where("id % 50 = 0"), usable, relax=1.0).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    for i in range(0, 700, 50):
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        best = [j for j in np.lexsort((np.arange(700), d)) if j != i][:10]
        assert [v for v, _ in got[i]] == best and np.allclose([s for _, s in got[i]], d[best])


def test_near_duplicate_vectors_match_all_cosines(embeddings):
    x, table = embeddings
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    got = {r["id"]: (r["n_links"], r["component"]) for r in vectorgraph.near_duplicate_vectors(vectors.usable_vectors(table)).collect()}
    for i in range(700):
        reach, todo = {i}, [i]
        while todo:
            new = set(np.flatnonzero(near[todo.pop()]).tolist()) - reach
            reach |= new
            todo += new
        assert got[i] == (near[i].sum() - 1, min(reach))
    assert vectorgraph.near_duplicate_vectors(vectors.usable_vectors(table.limit(0))).count() == 0


@pytest.mark.parametrize(
    "page, text",
    [
        (None, ""),
        ("", ""),
        ("<article><h1>A &amp; B</h1><p>One\n <b>two</b><br>three<p>Be.</article><footer>no</footer>", "A & B\n\nOne two three\n\nBe."),
        ("<nav>Home</nav><div class='ad'>Buy</div><main><p>Text</p><section id=comments><p>First!</p></section></main>", "Text"),
        ("<div class=menu>Home</div><div><h2>Title</h2><p>" + "long text " * 20 + "</p><p>End.</p></div><div>x</div>".replace("<div>x</div>", ""), "Title\n\n" + "long text " * 19 + "long text\n\nEnd."),
        ("<script>var a='<p>no</p>'</script><!-- <p>no</p> -->", ""),
    ],
)
def test_main_text(page, text):
    assert html.main_text(page) == text


BODY = "<p>" + "long text " * 20 + "</p>"
BODY_TEXT = "long text " * 19 + "long text"


@pytest.mark.parametrize("around", ["<aside>{}</aside>", "<div class=sidebar>{}</div>", "<nav>{}</nav>"])
def test_a_teaser_article_does_not_hide_the_body(around):
    teaser = around.format("<article><h3>Other story</h3><p>Read what else happened.</p></article>")
    assert html.main_text(f"<div>{BODY * 3}</div>{teaser}") == "\n\n".join([BODY_TEXT] * 3)
    # Outside a sidebar the teaser may be text of the page, but the body stays.
    assert BODY_TEXT in html.main_text(f"<article>Other story</article><div>{BODY * 3}</div>")


@pytest.mark.parametrize("wrapper", ["form", "div class='content has-sidebar'", "div id=no-comments", "div class='layout sidebar-right'"])
def test_a_wrapper_does_not_empty_the_page(wrapper):
    page = f"<nav>Home</nav><{wrapper}>{BODY * 2}</{wrapper.split()[0]}><footer>{BODY}</footer>"
    assert html.main_text(page) == f"{BODY_TEXT}\n\n{BODY_TEXT}"


def test_long_comments_are_not_the_article():
    assert html.main_text(f"<div>{BODY}</div><div id=comments>{BODY * 5}</div>") == BODY_TEXT


@pytest.mark.parametrize("element", ["article", "div"])
def test_short_blocks_and_short_pages_are_kept(element):
    lines = [f"Line {i}" for i in range(9)]
    verse = "".join(f"<li>{x}</li>" for x in lines)
    assert html.main_text(f"<{element}>{BODY}<ul>{verse}</ul>{BODY}</{element}>").split("\n\n") == [BODY_TEXT, *lines, BODY_TEXT]
    assert html.main_text(f"<nav>Home</nav><{element}><p>Short.</p></{element}>") == "Short."


def test_pipeline_runs_whole_on_odd_rows(spark, documents, tmp_path):
    # A null id, which several stages must carry along.
    rows = documents.unionByName(documents.where("doc_id = 3").withColumn("doc_id", F.lit(None).cast("long")).withColumn("text", F.lit("No id but words")))
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path))
    assert 0 < got.count() and {"doc_id", "n_tokens", "ids"} == set(got.columns)
