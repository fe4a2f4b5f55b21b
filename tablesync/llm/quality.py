"""Quality of texts: exact statistics, fixed rules, and boosted trees trained on labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.trees import Trees, fit_trees
from tablesync.llm.words import IS_SPACE, Texts, span_hashes, text_slices, window_hashes, word_spans

#: Whole-number statistics of a text; :func:`text_statistics` returns them in this order.
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_digits", "n_marks", "n_lines"]

#: Labelled documents that the trees are trained on, at most.
TRAINING_ROWS = 20_000

#: Whether the verdict may only rise (1) or fall (-1) with a feature of :func:`features`.
RISING = np.array([0, 0, -1, -1, -1, -1, 0, -1, 0])


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(characters.encode(), np.uint8)] = True
    return table


_SYMBOLS = _bytes("#*$%&|<>")
_UPPER = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _bytes("0123456789")
_MARKS = _bytes("!?")


def _per_text(first: np.ndarray, flags: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(sums[first])


def _repeated_words(words: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """For each text, its words that stand in a window of ``size`` words found twice or more in it."""
    hashes, at = window_hashes(words, first, size)
    owner = np.searchsorted(first, at, "right") - 1
    order = np.lexsort((hashes, owner))
    same = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    again = np.zeros(len(at), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    change = np.zeros(len(words) + 1, np.int64)
    change[at[again]] += 1
    np.subtract.at(change, at[again] + size, 1)
    return _per_text(first, np.cumsum(change)[:len(words)] > 0)


def _repeated_lines(texts: Texts, prefix: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, its lines with a word that equal an earlier line of it, and all its lines with a word."""
    breaks = np.flatnonzero(texts.data == 0x0A)
    begin = np.unique(np.concatenate([texts.offsets[:-1], breaks + 1]))
    begin = begin[begin < len(texts.data)]
    end = np.minimum(np.concatenate([begin[1:], [len(texts.data)]]), len(texts.data))
    ends_in_break = (end > begin) & (texts.data[end - 1] == 0x0A)
    owner = np.searchsorted(texts.offsets, begin, "right") - 1
    wordy = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
    begin, end, owner = begin[wordy], (end - ends_in_break)[wordy], owner[wordy]
    hashes = span_hashes(prefix, begin, end)
    order = np.lexsort((hashes, owner))
    same = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    return np.bincount(owner[order[1:][same]], minlength=len(texts)), np.bincount(owner, minlength=len(texts))


def text_statistics(texts: Texts) -> np.ndarray:
    """One row per text with the columns :data:`STATISTICS`; a null or blank text has zeros."""
    data = texts.data
    starts, ends, first = word_spans(texts)
    prefix = texts.prefix_hashes()
    words = span_hashes(prefix, starts, ends)
    repeated, lines = _repeated_lines(texts, prefix, starts)
    characters = ((data & 0xC0) != 0x80) & ~IS_SPACE[data]
    return np.stack([np.diff(first), texts.per_text(characters), texts.per_text(_SYMBOLS[data]), repeated,
                     _repeated_words(words, first, 5), *(texts.per_text(t[data]) for t in (_UPPER, _DIGITS, _MARKS)), lines], axis=1)


def features(statistics: np.ndarray) -> np.ndarray:
    """Ratios that do not depend on a text's length, and the logarithm of that length."""
    words, chars, symbols, dup_lines, repeats, upper, digits, marks, lines = statistics.astype(float).T
    words, chars, lines = np.maximum(words, 1), np.maximum(chars, 1), np.maximum(lines, 1)
    return np.stack([np.log(words), chars / words, symbols / words, dup_lines / lines, repeats / words, upper / chars,
                     digits / chars, marks / words, words / lines], axis=1)


def base_failed(statistics: np.ndarray) -> np.ndarray:
    """Fixed rules: fewer than 10 words, or more than a fifth of the words in repeated passages."""
    words, repeats = statistics[:, 0], statistics[:, STATISTICS.index("n_repeat_words")]
    return (words < 10) | (100 * repeats > 20 * words)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_slices(batches):
        numbers = text_statistics(texts)
        yield pa.RecordBatch.from_arrays([batch.column("label"), *(pa.array(x) for x in numbers.T)], ["label", *STATISTICS])


def train_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> Trees:
    """Trees from the labelled documents: ``labels`` holds doc_id and quality (1 good, 0 poor).

    Of more than ``most`` labelled documents, those with the lowest hashes of their ids are taken.
    Labels without a document, null labels and null ids are ignored. Only statistics reach the driver.
    """
    sample = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(F.col("label").cast("double").alias("label"), "text")
            .mapInArrow(_measure, "label double, " + ", ".join(f"{x} long" for x in STATISTICS)).toPandas())
    # Rows arrive in any order; sorted, the same rows give the same trees.
    rows = rows.sort_values(list(rows.columns))
    return fit_trees(features(rows[STATISTICS].to_numpy()), rows["label"].to_numpy(), RISING)


def judge_quality(docs: DataFrame, trees: Trees, least: float = 0.5, carry: list[str] | None = None) -> DataFrame:
    """``docs`` with :data:`STATISTICS`, ``base_failed``, the trees' ``quality_score`` and ``kept``.

    A document is kept if it passes the fixed rules and scores ``least`` or more. A null text counts as
    empty and fails. ``carry`` names the columns of ``docs`` to return (all by default); those with one
    of the new names are replaced.
    """
    added = [*STATISTICS, "base_failed", "quality_score", "kept"]
    docs = docs.drop(*(c for c in docs.columns if c in added))
    carry = [c for c in docs.columns if carry is None or c in carry]
    schema = ", ".join([*(f"{x} long" for x in STATISTICS), "base_failed boolean", "quality_score double", "kept boolean"])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            numbers = text_statistics(texts)
            failed, score = base_failed(numbers), trees.score(features(numbers))
            columns = [*(pa.array(x) for x in numbers.T), pa.array(failed), pa.array(score), pa.array(~failed & (score >= least))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carry), *columns], [*carry, *added])

    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name in carry)
    return docs.select(*dict.fromkeys([*carry, "text"])).mapInArrow(judge, f"{fields}, {schema}")
