"""Remove passages of words that occur more than once in a corpus.

Difference-cover anchors: windows somewhat shorter than a passage are hashed
only where the word's place, modulo a period, is in a difference cover. For any
two places there is a shift below the period that brings both into the cover,
so two equal passages share an anchor at the same shift. Only around anchors
that repeat are passages then extended to full length and compared whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.groups import with_lookup
from silverline.llm.repeats import ASKED, among, ask, home_of, homes, lookup_of, repeated
from silverline.llm.texthash import RangeHash, Words, slices

#: Perfect difference sets by period: every difference occurs just once.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}


def _period(window: int) -> int:
    return max(p for p in COVERS if p <= max(1, 0.6 * window))


def _anchors(words: Words, sums: RangeHash, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every anchor."""
    period = _period(window)
    size = window - period + 1
    starts = words.windows(size)
    starts = starts[np.isin((starts - words.first[words.row[starts]]) % period, COVERS[period])]
    return starts, sums.of(starts, starts + size)


def _plausible(words: Words, sums: RangeHash, window: int, lookup: np.ndarray) -> np.ndarray:
    """First words of the windows that hold an anchor that repeats."""
    starts, hashes = _anchors(words, sums, window)
    repeats = np.zeros(len(words.row) + 1, np.int64)
    repeats[starts[among(hashes, lookup)] + 1] = 1
    repeats = np.cumsum(repeats)
    windows = words.windows(window)
    return windows[repeats[windows + _period(window)] > repeats[windows]]


def remove_repeated_passages(documents: DataFrame, window: int = 35, keep: tuple[str, ...] = (), key: str = "doc_id") -> DataFrame:
    """Cut every word covered by ``window`` consecutive words that also start elsewhere.

    Elsewhere may be the same text; every occurrence is cut, judged on the
    texts as given. Returns ``key``, the columns in ``keep``, text, n_words and
    n_removed. A text that loses nothing is returned as it was; what is left of
    any other is joined by single spaces. Null, empty and shorter texts lose
    nothing. One row comes out for each row; a repeated row is a repetition.
    """
    count = homes(documents)
    documents = documents.select(home_of(key, count).alias("home"), key, *keep, "text")

    def asked(parts: Iterator[pa.RecordBatch], lookup: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        for whole in parts:
            homes_, texts, found, before = [], [], [], 0
            for batch, data, offsets in slices(iter([whole])):
                words = Words(data, offsets)
                sums = RangeHash(words.hashes())
                if lookup is None:
                    starts, hashes = _anchors(words, sums, window)
                else:
                    starts = _plausible(words, sums, window, lookup)
                    hashes = sums.of(starts, starts + window)
                row = words.row[starts]
                homes_.append(batch.column("home").to_numpy()[row] if lookup is None else np.full(len(row), batch.column("home_")[0].as_py()))
                texts.append(row + before)
                found.append(hashes)
                before += batch.num_rows
            if before:
                yield ask(np.concatenate(homes_), np.concatenate(texts), np.concatenate(found), count, inside=True)

    anchors = repeated(documents.select("home", "text").mapInArrow(lambda batches: asked(batches, None), ASKED))
    passages = repeated(
        with_lookup(documents.select("home", F.col("home").alias("home_"), "text"), anchors, "home", lambda found, rows: asked(rows, lookup_of(found)), ASKED)
    )

    def cut(found: Iterator[pa.RecordBatch], rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = lookup_of(found)
        for batch, data, offsets in slices(rows):
            words = Words(data, offsets)
            windows = words.windows(window) if len(lookup) else np.zeros(0, np.int64)
            windows = windows[among(RangeHash(words.hashes()).of(windows, windows + window), lookup)] if len(windows) else windows
            edges = np.zeros(len(words.row) + 1, np.int64)
            np.add.at(edges, windows, 1)
            np.add.at(edges, windows + window, -1)
            gone = np.cumsum(edges[:-1]) > 0
            n_words = np.diff(words.first)
            n_removed = np.bincount(words.row[gone], minlength=batch.num_rows)
            texts = batch.column("text").to_pylist()
            for i in np.flatnonzero(n_removed):
                kept = np.flatnonzero(~gone[words.first[i] : words.first[i + 1]]) + words.first[i]
                texts[i] = b" ".join(data[words.start[w] : words.end[w]].tobytes() for w in kept).decode()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(n_words.astype(np.int64)), pa.array(n_removed.astype(np.int64))],
                [*batch.schema.names[:-1], "text", "n_words", "n_removed"],
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema[1:])
    return with_lookup(documents, passages, "home", cut, f"{fields}, n_words long, n_removed long")
