"""The corpus jobs over a folder of small made-up tables, against plain Python."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken

from silverline.llm import bpe, jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)

    def words(n):
        return [rng.choice("bcdfgklmnprst") + rng.choice("aeiou") + rng.choice("lmnrst") + rng.choice(["", "o", "ing"]) for _ in range(n)]

    shared = words(50)
    found = [None, "", "  ", "short", "short", "é ü 日本 one", "x" * 120, "x" * 49]
    for n in (20, 60, 90):
        found.append(" ".join(words(n) + shared + words(n)))
    found += [found[-1]] * 3 + [found[-1] + " more"]
    found += [" ".join(words(rng.randint(1, 120))) for _ in range(60)]
    return dict(enumerate(found, start=3))


@pytest.fixture(scope="module")
def root(spark, texts, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    rows = [(i, t, ["en", None][i % 2], [None, "a", "b", "c"][min(i % 7, 3)]) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3).write.parquet(f"{path}/documents.parquet")
    return str(path)


def sha(data):
    return hashlib.sha256(data).hexdigest()


def rows_of(frame, texts):
    found = frame.collect()
    assert sorted(r["doc_id"] for r in found) == sorted(texts)
    return {r["doc_id"]: r for r in found}


def test_tokens(spark, root, texts):
    ranks = {t: i for i, t in enumerate(bpe.Tokenizer().vocabulary.tokens)}
    other = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for i, row in rows_of(jobs.token_round_trip(spark, root), texts).items():
        ids = other.encode_ordinary(texts[i] or "")
        assert tuple(row) == (i, len(ids), sha(np.array(ids, "<u4").tobytes()), sha((texts[i] or "").encode()))


def test_earlier_bytes(spark, root, texts):
    seen: set[bytes] = set()
    got = rows_of(jobs.documents_without_earlier_bytes(spark, root), texts)
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        own = [data[j : j + 50] for j in range(len(data) - 49)]
        for j, string in enumerate(own):
            if string in seen:
                gone[j : j + 50] = b"\1" * 50
        seen.update(own)
        runs = len(re.findall(b"\1+", gone))
        assert tuple(got[i]) == (i, len(data), sum(gone), runs, sha(bytes(b for b, g in zip(data, gone) if not g)))


def test_repeated_passages(spark, root, texts):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    windows = Counter(tuple(w[j : j + 35]) for w in words.values() for j in range(len(w) - 34))
    for i, row in rows_of(jobs.documents_without_repeats(spark, root), texts).items():
        gone = {k for j in range(len(words[i]) - 34) if windows[tuple(words[i][j : j + 35])] > 1 for k in range(j, j + 35)}
        kept = " ".join(w for k, w in enumerate(words[i]) if k not in gone)
        assert tuple(row) == (i, len(words[i]), len(gone), sha(kept.encode()))


def test_near_duplicates(spark, root, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j : j + 3]) for j in range(max(1, len(words) - 2))} if words else set()
    least = {i: i for i in texts}
    for _ in texts:  # smallest id reachable
        for i in texts:
            for j in texts:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                    least[i] = min(least[i], least[j])
        if all(least[least[i]] == least[i] for i in texts):
            break
    for i, row in rows_of(jobs.near_duplicate_documents(spark, root), texts).items():
        assert (row["n_shingles"], row["component_id"], row["kept"]) == (len(sets[i]), least[i], least[i] == i)


def test_shards(spark, root, texts):
    got = rows_of(jobs.balanced_shards(spark, root), texts)
    shard_of, slots, sizes = {}, {}, Counter()
    for i, row in got.items():
        data = (texts[i] or "").encode()
        assert (row["size"], row["text_crc32"], row["law"], row["grown_shard"]) == (len(data) + 8, zlib.crc32(data), "bytes", None)
        assert shard_of.setdefault(data, row["shard"]) == row["shard"] and 0 <= row["shard"] < 24
        slots.setdefault(row["shard"], []).append(row["slot"])
        sizes[row["shard"]] += row["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    groups = Counter()
    for text in texts.values():
        groups[text or ""] += len((text or "").encode()) + 8
    assert max(sizes.values()) <= max(max(groups.values()), 4 / 3 * sum(sizes.values()) / 24 + 8)


def test_mixture(spark, root, texts):
    got = rows_of(jobs.source_mixture(spark, root), texts)
    taken, sources = Counter(), {}
    for i, row in got.items():
        size = len(WORD.findall(texts[i] or ""))
        assert row["size"] == size and 0 <= row["taken"] <= 2 * size
        taken[row["source"]] += row["taken"]
        sources.setdefault(row["source"], set()).add((row["source_size"], row["target"]))
    totals = Counter()
    for row in got.values():
        totals[row["source"]] += row["size"]
    assert all(s == {(totals[name], next(iter(s))[1])} for name, s in sources.items())
    targets = {name: next(iter(s))[1] for name, s in sources.items()}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(totals.values()))
    assert all(targets[s] <= 2 * totals[s] + 1e-6 and abs(taken[s] - targets[s]) <= 240 for s in targets)
    assert {tuple(r) for r in jobs.source_mixture(spark, root).collect()} == {tuple(r) for r in got.values()}


def test_languages_and_model_scores_hold_documents_out(spark, root, texts):
    for i, row in rows_of(jobs.document_languages(spark, root), texts).items():
        letters = any(c.isalpha() for c in texts[i] or "")
        assert row["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1) and row["lang_pred"] == ("en" if letters else "und") and 0 <= row["score"] <= 1
    tokens = {i: [w.lower() for w in WORD.findall(t or "")] + [None] for i, t in texts.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(w for i, ws in tokens.items() if not held_out[i] for w in ws)
    total = sum(counts.values())
    for i, row in rows_of(jobs.language_model_scores(spark, root), texts).items():
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[i])
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (held_out[i], len(tokens[i]), sum(counts[w] > 0 for w in tokens[i]), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0
