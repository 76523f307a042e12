import hashlib
import random

import numpy as np
import pytest

from silverline.llm import trie


def plain_trie(turns, conversations):
    """Nodes of the trie from a dictionary of all prefixes."""
    paths = {c: [] for c in conversations}
    for conv, _, role, text in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0, t[2] or "")):
        paths.setdefault(conv, []).append((role or "", text or ""))
    members = {}
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(node))
        rows.append(
            (
                min(convs),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(convs),
                sum(len(n) == len(node) + 1 for n in below),
                sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below) for n in below),
                sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return sorted(rows, key=str)


def some_turns(seed):
    # Turns made up for the test: few different ones, so that openings are shared.
    rng = random.Random(seed)
    turns = []
    for conv in rng.sample(range(30_000), 80):
        first = rng.choice([None, 0, 3])
        for n in range(rng.choice([1, 2, 3, 3, 9])):
            turns.append((conv, first if n == 0 else n + 4, rng.choice(["user", "bot"]) if n else None, rng.choice(["a", "ñandú", "", None]) if n != 1 else "same"))
    return turns


@pytest.mark.parametrize("shard_steps", [trie.SHARD_STEPS, 20])
def test_trie_equals_all_prefixes(spark, monkeypatch, shard_steps):
    monkeypatch.setattr(trie, "SHARD_STEPS", shard_steps)
    turns = some_turns(1) + [(50_000 + c, 1, "user", "copy " * 100) for c in range(150)]
    rows = spark.createDataFrame([(*t, 1, "x") for t in turns], "conv_id long, turn long, role string, text string, depth int, node string").repartition(4)
    more = spark.createDataFrame([(70_000,), (50_001,)], "conv_id long")
    found = trie.prefix_trie(rows, more)
    assert sorted(map(tuple, found.collect()), key=str) == plain_trie(turns, [70_000])


def test_repeated_turns_and_empty_tables(spark):
    turns = [(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    assert sorted(map(tuple, trie.prefix_trie(rows).collect()), key=str) == plain_trie(turns, [])
    assert trie.prefix_trie(rows.limit(0)).count() == 0


def test_slots_are_minimal_and_verified():
    keys = np.zeros(5000, trie._HALVES)
    keys["a"], keys["b"] = np.arange(5000) // 2, np.arange(5000) % 2
    slots = trie.NodeSlots(keys)
    assert sorted(slots.of(keys)) == list(range(5000))
    absent = keys[:1].copy()
    absent["b"] = 99
    with pytest.raises(KeyError):
        slots.of(absent)
