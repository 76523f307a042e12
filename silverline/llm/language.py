"""Language identification with a string kernel.

The kernel counts the n-grams that two texts share, whatever their number of
occurrences, scaled by how many each text has, and blends the lengths 1 to 4.
A ridge regression for each language against the rest is fitted on the kernel's
values at a few landmark texts (Nystroem's approximation). As the kernel is a
product of presence vectors, landmarks and regression fold into one matrix,
and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.llm.texthash import lower_ascii, slices

#: Labelled texts used for each language, about, and how many of them are landmarks.
SAMPLED, LANDMARKS = 400, 60

#: Slots for hashed n-grams of each length.
SLOTS = (256, 1 << 13, 1 << 14, 1 << 14)
_FIRST = np.concatenate([[0], np.cumsum(SLOTS)])
WIDTH = int(_FIRST[-1])

#: Texts whose presence vectors are held at a time.
ROWS = 64

UNKNOWN = "und"

_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[:128][~np.array([chr(c).isalpha() for c in range(128)])] = 32


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which hashed n-grams each text has, as rows of 0 and 1.

    ASCII letters are lower-cased; runs of other ASCII characters count as one space.
    """
    codes = _LETTERS[lower_ascii(data)]
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32) | (row[1:] != row[:-1])
    codes, row = codes[keep].astype(np.uint32), row[keep]
    found = np.zeros((len(offsets) - 1, WIDTH), np.uint8)
    gram = np.zeros(len(codes), np.uint32)
    for n, slots in enumerate(SLOTS, 1):
        gram = gram[: len(codes) - n + 1] * np.uint32(256) + codes[n - 1 :]
        if not len(gram):
            break
        bits = np.uint32(32 - int(slots).bit_length() + 1)
        slot = gram if n == 1 else (gram * np.uint32(0x9E3779B1)) >> bits
        same = row[: len(gram)] == row[n - 1 :]
        found.reshape(-1)[row[: len(gram)][same] * WIDTH + _FIRST[n - 1] + slot[same]] = 1
    return found


def scaled(found: np.ndarray) -> np.ndarray:
    """Presence vectors whose products are the blended kernel (0 to 1)."""
    counts = np.add.reduceat(found, _FIRST[:-1], axis=1, dtype=np.float32)
    scale = 1 / np.sqrt(np.maximum(counts, 1) * len(SLOTS))
    return found * np.repeat(scale, SLOTS, axis=1)


class LanguageModel:
    def __init__(self, languages: list[str], weights: np.ndarray):
        self.languages, self.weights = languages, weights

    @classmethod
    def fit(cls, found: np.ndarray, labels: list[str], ridge: float = 1e-2) -> LanguageModel:
        """Fit on presence vectors packed to bits; the first LANDMARKS texts of each language are landmarks."""
        languages = sorted(set(labels))
        known = np.array(labels)
        marks = scaled(np.unpackbits(found[np.sort(np.concatenate([np.flatnonzero(known == lang)[:LANDMARKS] for lang in languages]))], axis=1))
        kernel = np.vstack([scaled(np.unpackbits(found[at : at + ROWS], axis=1)) @ marks.T for at in range(0, len(found), ROWS)])
        values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
        good = values > 1e-6 * values[-1]
        root = vectors[:, good] / np.sqrt(values[good])
        features = np.column_stack([kernel @ root, np.ones(len(kernel))])
        signs = np.where(known[:, None] == np.array(languages), 1.0, -1.0)
        # Each language weighs the same against the rest, however many texts it has.
        fitted = []
        for k in range(len(languages)):
            own = signs[:, k] > 0
            weight = np.where(own, 0.5 / max(1, own.sum()), 0.5 / max(1, (~own).sum())) * len(kernel)
            gram = (features * weight[:, None]).T @ features
            fitted.append(np.linalg.solve(gram + ridge * np.eye(len(gram)), features.T @ (weight * signs[:, k])))
        fitted = np.array(fitted).T
        return cls(languages, np.vstack([marks.T @ (root @ fitted[:-1]), fitted[-1:]]).astype(np.float32))

    def scores(self, found: np.ndarray) -> np.ndarray:
        """A score from 0 to 1 for each text and language."""
        return np.clip((scaled(found) @ self.weights[:-1] + self.weights[-1] + 1) / 2, 0, 1)


def train(documents: DataFrame, learn: Column, sampled: int = SAMPLED) -> LanguageModel | None:
    """Fit on about ``sampled`` texts of each value of ``lang`` among rows where ``learn`` holds.

    The texts are chosen by a hash of the id; only their presence vectors
    reach the driver. None if no row has both a text and a language.
    """
    labelled = documents.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    place = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1 << 30)) / (1 << 30)
    share = F.create_map(*[x for lang, n in counts.items() for x in (F.lit(lang), F.lit(sampled / n))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            found = np.packbits(presence(*part[1:]), axis=1)
            yield pa.RecordBatch.from_arrays([part[0].column("doc_id"), part[0].column("lang"), pa.array([f.tobytes() for f in found], pa.binary())], ["doc_id", "lang", "found"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = sorted(labelled.where(place < share[F.col("lang")]).mapInArrow(run, f"doc_id {kind}, lang string, found binary").collect(), key=lambda r: (r["doc_id"] is None, r["doc_id"], r["found"]))
    if not rows:
        return None
    return LanguageModel.fit(np.array([np.frombuffer(r["found"], np.uint8) for r in rows]), [r["lang"] for r in rows])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch, data, offsets in slices(batches):
        for at in range(0, batch.num_rows, ROWS):
            own = offsets[at : at + ROWS + 1]
            yield batch.slice(at, ROWS), data[own[0] : own[-1]], own - own[0]


def identify(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, from its text alone.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text without a model. Existing columns of these names are replaced.
    """
    documents = documents.drop("lang_pred", "score")
    if model is None:
        return documents.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
    names = np.array(model.languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in _parts(batches):
            scores = model.scores(presence(data, offsets))
            best = scores.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[best]), pa.array(scores[np.arange(len(best)), best].astype(float))], [*batch.schema.names, "lang_pred", "score"]
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    scored = documents.mapInArrow(run, f"{fields}, lang_pred string, score double")
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return scored.withColumn("lang_pred", F.when(letters, F.col("lang_pred")).otherwise(UNKNOWN)).withColumn("score", F.when(letters, F.col("score")).otherwise(0.0))
