"""Languages of texts, from kernels on character n-grams.

Two texts are as alike as their sets of n-grams of one to three bytes: the kernel counts the n-grams
that both hold, divided by the root of the product of their numbers. Case, digits and ASCII marks do
not count. A few landmark texts stand in for the whole training set (Nystroem's method): a text is
described by its kernel values with the landmarks, and a ridge regression for each language against all
others gives its scores. Both are products of matrices over a batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.llm.pieces import ragged
from tablesync.llm.words import Texts, text_slices

#: N-grams are told apart by this many bits of a hash.
BITS = 12
#: Labelled documents of each language that a model learns from, at most, and landmarks among them.
TRAINING_ROWS, LANDMARKS = 400, 48
#: Longer texts are scored in pieces of about this many bytes, so that their length does not count.
PIECE_BYTES = 4096
UNKNOWN = "und"

_FOLD = np.full(256, 0x20, np.uint32)
_FOLD[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[0x80:] = np.arange(0x80, 0x100)


def ngram_presence(texts: Texts, bits: int = BITS) -> np.ndarray:
    """One row per text: whether it holds an n-gram of each hash, for n of 1, 2 and 3."""
    width = 3 << bits
    present = np.zeros(len(texts) * width + 1, bool)  # the last cell takes n-grams that run into the next text
    letters = _FOLD[texts.data]
    row = np.repeat(np.arange(len(texts), dtype=np.int64) * width, np.diff(texts.offsets))
    gram = letters
    for k in range(3):
        if k:
            gram = (gram[:-1] << np.uint32(8)) | letters[k:]
        at = row[:len(gram)] + ((gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits))
        for back in range(1, k + 1):
            over = texts.offsets[1:-1] - back
            at[over[(over >= 0) & (over < len(at))]] = len(present) - 1
        present[at] = True
        row += 1 << bits
    return present[:-1].reshape(len(texts), width)


def _unit(present: np.ndarray) -> np.ndarray:
    return present / np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1)).astype(np.float32)


@dataclass
class LanguageModel:
    """``landmarks`` (texts x n-grams) and ``weights`` (landmarks x languages)."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, present: np.ndarray) -> np.ndarray:
        """For each text and language about 1 for texts in it, about 0 for others."""
        return np.clip(_unit(present) @ self.landmarks.T @ self.weights, 0, 1)


def fit_languages(present: np.ndarray, labels: list[str], landmarks: int = LANDMARKS, ridge: float = 1e-3) -> LanguageModel:
    """Fit on presence rows and their languages; the first ``landmarks`` rows of each language are landmarks."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((1, present.shape[1]), np.float32), np.zeros((1, 0), np.float32))
    at = np.array([languages.index(x) for x in labels])
    chosen = np.concatenate([np.flatnonzero(at == k)[:landmarks] for k in range(len(languages))])
    rows = _unit(present)
    marks = rows[chosen]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    whiten = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
    described = (rows @ marks.T) @ whiten
    targets = (at[:, None] == np.arange(len(languages))).astype(float)
    balance = 1 / np.bincount(at)[at][:, None]  # every language weighs the same
    inner = described.T @ (described * balance) + ridge * np.eye(whiten.shape[1])
    solved = np.linalg.solve(inner, described.T @ (targets * balance))
    return LanguageModel(languages, marks.astype(np.float32), (whiten @ solved).astype(np.float32))


def _observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_slices(batches):
        packed = np.packbits(ngram_presence(texts), axis=1)
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([x.tobytes() for x in packed], pa.binary())], ["lang", "grams"])


def train_languages(docs: DataFrame, most: int = TRAINING_ROWS, landmarks: int = LANDMARKS) -> LanguageModel:
    """Learn from ``docs`` with doc_id, text and lang.

    Of each language, up to ``most`` documents with the lowest hashes of their ids are taken; only their
    packed n-gram bits (3 kB each) reach the driver. Their ids are sent to all tasks, so that no text is shuffled. Documents without text, letters or lang are ignored.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.where(F.col("lang").isNotNull() & has_letters(F.col("text"))).select("doc_id", "lang")
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= most))
    rows = (docs.select("doc_id", F.lower("text").alias("text"), "lang").join(F.broadcast(chosen), ["doc_id", "lang"])
            .select("place", "lang", "text").repartition("place").sortWithinPartitions("place").select("lang", "text")
            .mapInArrow(_observe, "lang string, grams binary").toPandas().drop_duplicates())
    # Sorted by their bits, which are as good as random, the same documents give the same model.
    rows = rows.sort_values(["lang", "grams"])
    grams = np.frombuffer(b"".join(rows["grams"]), np.uint8).reshape(len(rows), (3 << BITS) // 8)
    return fit_languages(np.unpackbits(grams, axis=1).astype(np.float32), list(rows["lang"]), landmarks)


def has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def average_scores(model: LanguageModel, texts: Texts, rows: np.ndarray) -> np.ndarray:
    """Scores of the texts in ``rows``, each the average over all its consecutive pieces by their length."""
    sizes = np.diff(texts.offsets)[rows]
    pieces = -(-sizes // PIECE_BYTES)
    owner = np.repeat(np.arange(len(rows)), pieces)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts, ends = (texts.offsets[rows][owner] + sizes[owner] * (place + k) // pieces[owner] for k in (0, 1))
    total = np.zeros((len(rows), len(model.languages)))
    for at in range(0, len(owner), 256):
        own = slice(at, at + 256)
        data = texts.data[ragged(starts[own], (ends - starts)[own])]
        part = Texts(data, np.concatenate([[0], np.cumsum((ends - starts)[own])]))
        np.add.at(total, owner[own], model.scores(ngram_presence(part)) * (ends - starts)[own, None])
    return total / sizes[:, None]


def predict_languages(docs: DataFrame, model: LanguageModel, carry: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from the text alone.

    A text that is null or has no letter is of language ``und`` with score 0, as is every text for a
    model without languages. ``carry`` names the columns to return (all by default); columns with one of
    the new names are replaced.
    """
    added = ["lang_pred", "score"]
    docs = docs.drop(*(c for c in docs.columns if c in added))
    carry = [c for c in docs.columns if carry is None or c in carry]
    names = pa.array([*model.languages, UNKNOWN], pa.string())

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "__lower"):
            best, score = np.full(len(texts), len(model.languages)), np.zeros(len(texts))
            known = np.flatnonzero(batch.column("__letters").to_numpy(zero_copy_only=False)) if model.languages else []
            if len(known):
                average = average_scores(model, texts, known)
                best[known], score[known] = average.argmax(axis=1), average.max(axis=1)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carry), names.take(pa.array(best)), pa.array(score)], [*carry, *added])

    fields = "".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}, " for f in docs.schema.fields if f.name in carry)
    return (docs.select(*carry, F.lower("text").alias("__lower"), has_letters(F.col("text")).alias("__letters"))
            .mapInArrow(predict, f"{fields}lang_pred string, score double"))
