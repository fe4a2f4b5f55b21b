"""Alignment of two tokenizers: which tokens cover the same bytes of a text, and how often over all texts.

A text is cut into groups at the bytes where tokens of both vocabularies end. To find them, every token points to the
overlapping token that reaches farthest to the right. Following pointers from any token ends at the last token of its
group, and replacing each pointer by its target's pointer gets there in a number of steps that grows with the
logarithm of the longest group.

Neither vocabulary joins characters across the start of a run of spaces, so a text's tokens are those of its words
(each with the spaces before it). Each distinct word of a slice is encoded and aligned once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.llm.merges import Merges
from tablesync.llm.pieces import ragged
from tablesync.llm.words import Texts, span_hashes, text_slices
from tablesync.session import materialize

_SPACE = 0x20


def spaced_words(texts: Texts) -> tuple[Texts, np.ndarray, np.ndarray]:
    """All texts with a space before each that is not empty; where their words start; and each text's first word.

    A word starts at a space after a character that is not white space. Spaces at the end of a text belong to its last word.
    """
    sizes = np.diff(texts.offsets)
    shift = np.cumsum(sizes > 0)
    data = np.full(len(texts.data) + (shift[-1] if len(shift) else 0), _SPACE, np.uint8)
    data[np.arange(len(texts.data)) + np.repeat(shift, sizes)] = texts.data
    bounds = texts.offsets + np.concatenate([[0], shift])
    last, second = np.full(len(data), _SPACE, np.uint8), np.full(len(data), _SPACE, np.uint8)
    last[1:], second[2:] = data[:-1], data[:-2]
    # White space beyond ASCII ends in these bytes; a few other characters do too, and then a word is longer.
    wide = (np.isin(second, (0x80, 0x81, 0x9A)) & (last >= 0x80)) | ((second == 0xC2) & np.isin(last, (0x85, 0xA0)))
    begins = (data == _SPACE) & (last > _SPACE) & ~wide
    filled = np.flatnonzero(sizes > 0)
    begins[bounds[filled]] = True
    starts = np.flatnonzero(begins)
    latest = np.searchsorted(starts, bounds[filled + 1]) - 1
    trailing = latest[(data[bounds[filled + 1] - 1] == _SPACE) & (starts[latest] > bounds[filled])]
    starts = np.delete(starts, trailing)
    return Texts(data, bounds), starts, np.searchsorted(starts, bounds)


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For tokens of two vocabularies that cover the same bytes: the last ``b`` token of the group of every ``b`` token.

    The arguments are the tokens' end bytes in ascending order, and end at the same byte.
    """
    own = np.arange(len(ends_b)) + len(ends_a)
    right_of_a = np.searchsorted(ends_b, ends_a) + len(ends_a)
    right_of_b = np.searchsorted(ends_a, ends_b)
    right_of_b = np.where(ends_a[right_of_b] > ends_b, right_of_b, own) if len(ends_a) else own
    target = np.concatenate([right_of_a, right_of_b])
    while True:
        farther = target[target]
        if (farther == target).all():
            return target[len(ends_a):] - len(ends_a)
        target = farther


class Vocabularies:
    """Two tokenizers and the bytes of their tokens: byte-level merges, and pieces with a mark for the space."""

    def __init__(self, merges: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import pre_tokenizers

        self.a, self.b = Merges(merges, added=False), SentencePieceProcessor(model_proto=pieces)
        # Byte-level vocabularies write printable Latin-1 characters as themselves, other bytes from U+0100 on in order.
        alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
        byte_of = {c: ord(c) for c in alphabet if ord(c) < 256}
        byte_of |= dict(zip((c for c in alphabet if c not in byte_of), sorted(set(range(256)) - set(byte_of.values()))))
        self.bytes_a = self._table([bytes(byte_of.get(c, 0) for c in text) for text in self.a.tokens])
        texts = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = self._table([bytes([int(text[3:-1], 16)]) if self.b.is_byte(i) else text.replace("▁", " ").encode()
                                    for i, text in enumerate(texts)])

    @staticmethod
    def _table(raw: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], np.cumsum([len(x) for x in raw])])

    def encode(self, words: list[str]) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """For both vocabularies the ids of all words, one after another, and their number in each. Words begin with a space."""
        b = self.b.encode([word[1:] for word in words], num_threads=1)  # which puts a space before each
        return self._merged(words), (np.fromiter(chain.from_iterable(b), np.int64), np.array([len(ids) for ids in b], np.int64))

    def _merged(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words that end in white space, as at the end of a text, are encoded one by one."""
        alone = [i for i, word in enumerate(words) if word[-1:].isspace()]
        if not alone:
            return self.a.encode_words(words, between="")
        others = np.setdiff1d(np.arange(len(words)), alone)
        found = [self.a.encode_words([words[i] for i in others], between=""), *(self.a.encode_words([words[i]], between="") for i in alone)]
        order, counts = np.concatenate([others, alone]), np.concatenate([n for _, n in found])
        back = np.argsort(order)
        return np.concatenate([ids for ids, _ in found])[ragged((np.cumsum(counts) - counts)[back], counts[back])], counts[back]


def _spelled_alike(table: tuple[np.ndarray, np.ndarray], ids: np.ndarray, counts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Whether the bytes of each word's tokens have the wanted hash."""
    data, offsets = table
    sizes = np.diff(offsets)[ids]
    ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(counts)]
    text = Texts(data[ragged(offsets[ids], sizes)], np.concatenate([[0], ends]))
    return span_hashes(text.prefix_hashes(), text.offsets[:-1], text.offsets[1:]) == wanted


class AlignedWords:
    """Distinct words with their tokens, groups and links; a word that either vocabulary spells otherwise is not ``valid``."""

    def __init__(self, tokenizers: Vocabularies, words: list[str], hashes: np.ndarray):
        encoded, self.valid = tokenizers.encode(words), np.ones(len(words), bool)
        for table, (ids, counts) in zip((tokenizers.bytes_a, tokenizers.bytes_b), encoded):
            self.valid &= _spelled_alike(table, ids, counts, hashes)
        (a, self.n_a), (b, self.n_b) = ((ids[np.repeat(self.valid, counts)], counts * self.valid) for ids, counts in encoded)
        ends_a, ends_b = (np.cumsum(np.diff(table[1])[ids]) for table, ids in ((tokenizers.bytes_a, a), (tokenizers.bytes_b, b)))
        last = np.unique(group_ends(ends_a, ends_b))
        to_a, to_b = np.searchsorted(ends_a, ends_b[last]) + 1, last + 1
        names_a, names_b = (list(map(str, ids.tolist())) for ids in (a, b))
        groups, at_a, at_b = [], 0, 0
        for end_a, end_b in zip(to_a.tolist(), to_b.tolist()):
            groups.append(",".join(names_a[at_a:end_a]) + "|" + ",".join(names_b[at_b:end_b]))
            at_a, at_b = end_a, end_b
        cuts = np.searchsorted(to_b, np.concatenate([[0], np.cumsum(self.n_b)]), "right")
        self.n_groups = np.diff(cuts)
        self.groups = [";".join(groups[x:y]) for x, y in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
        # An a token is linked to the b tokens from the one that holds its first byte to the one that holds its last.
        first = np.searchsorted(ends_b, np.concatenate([[0], ends_a[:-1]])[:len(a)], "right")
        links = np.searchsorted(ends_b, ends_a) + 1 - first
        self.links = np.repeat(a, links) << 32 | b[ragged(first, links)]
        self.n_links = np.diff(np.concatenate([[0], np.cumsum(links)])[np.concatenate([[0], np.cumsum(self.n_a)])])


_loaded: dict[int, Vocabularies] = {}


def _vocabularies(merges: str, pieces: bytes) -> Vocabularies:
    """The worker's own copy, which outlives a task."""
    key = hash((merges, pieces))
    if key not in _loaded:
        _loaded[key] = Vocabularies(merges, pieces)
    return _loaded[key]


def _lists(values: np.ndarray | list, kind: pa.DataType) -> pa.Array:
    """A column of one row that holds all values."""
    values = pa.array(values, kind)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


#: Bytes of text that are aligned at a time, and how many such slices share one table of linked ids.
_SLICE_BYTES, _BLOCK = 1 << 20, 16

#: What a slice of texts becomes: its documents; for each, the numbers of its distinct words; for each of these, the
#: numbers of its links among the slice's ``pairs`` of ids. A block of slices ends with a row that only tells how often
#: the block holds each pair of ``a`` and ``b``.
_COLUMNS = {"doc_ids": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups": pa.string(),
            "a": pa.int32(), "b": pa.int32(), "times": pa.int64()}
#: The long ones among a slice's columns are packed, as Spark's readers take several times the memory for lists.
_PACKED = {"n_words": "<i4", "words": "<i4", "word_links": "<i4", "links": "<i4", "pairs": "<i8"}


def _row(block: int, values: dict) -> pa.RecordBatch:
    columns = [_lists(values.get(name, []), kind) for name, kind in _COLUMNS.items()]
    columns += [pa.array([zstandard.compress(values[name].astype(kind).tobytes()) if name in values else None], pa.binary()) for name, kind in _PACKED.items()]
    return pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), *columns], ["block", *_COLUMNS, *_PACKED])


def _aligned_slice(doc_ids: pa.Array, texts: Texts, tokenizers: Vocabularies) -> tuple[dict, np.ndarray]:
    """The columns of a slice, and how often it holds each of its pairs."""
    spaced, starts, first = spaced_words(texts)
    ends = np.append(starts[1:], len(spaced.data))[:len(starts)]
    hashes, at, which = np.unique(span_hashes(spaced.prefix_hashes(), starts, ends), return_index=True, return_inverse=True)
    words = [spaced.data[x:y].tobytes().decode(errors="replace") for x, y in zip(starts[at].tolist(), ends[at].tolist())]
    aligned = AlignedWords(tokenizers, words, hashes)
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(texts)), counts)
    broken = np.zeros(len(texts), bool)
    broken[owner[~aligned.valid[which]]] = True
    which, owner = which[~broken[owner]], owner[~broken[owner]]
    counts = counts * ~broken
    total = lambda numbers: np.bincount(owner, numbers[which], len(texts)).astype(np.int64)
    names, bounds = [aligned.groups[i] for i in which.tolist()], np.concatenate([[0], np.cumsum(counts)]).tolist()
    pairs, link = np.unique(aligned.links, return_inverse=True)
    times = np.bincount(link, np.repeat(np.bincount(which, minlength=len(words)), aligned.n_links), len(pairs)).astype(np.int64)
    return {"doc_ids": doc_ids, "n_a": total(aligned.n_a), "n_b": total(aligned.n_b), "n_groups": total(aligned.n_groups),
            "n_links": total(aligned.n_links), "groups": [";".join(names[x:y]) for x, y in zip(bounds[:-1], bounds[1:])],
            "n_words": counts, "words": which, "word_links": aligned.n_links, "links": link, "pairs": pairs}, times


def _block_totals(slices: list[tuple[np.ndarray, np.ndarray]]) -> dict:
    pairs, at = np.unique(np.concatenate([pairs for pairs, _ in slices]), return_inverse=True)
    times = np.bincount(at, np.concatenate([times for _, times in slices]), len(pairs)).astype(np.int64)
    return {"a": pairs >> 32, "b": pairs & 0xFFFFFFFF, "times": times}


def align_tokenizers(spark: SparkSession, docs: DataFrame, merges_path: str, pieces_path: str,
                     keep: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """One row per document, with its tokens in both vocabularies, its groups, and how common its links are.

    ``merges_path`` names a byte-level tokenizer file (a), which gets a space before each text; ``pieces_path`` a
    SentencePiece model (b), which adds that space itself. Both are read once here. Strings of special tokens are
    plain text. ``n_a``, ``n_b`` and ``n_groups`` count tokens and groups; ``groups`` lists each group's a ids and b ids,
    as ``1,2|3;4|5,6``. ``n_links`` counts pairs of an a token and a b token that share bytes. Over all documents, a pair
    of ids is linked some number of times: ``count_sum`` adds up this number over the document's links, and ``n_best``
    counts the links whose number is the highest for their b id, ties included.

    A text that is null or empty, or whose tokens in one vocabulary spell other bytes, has zeros and no groups.
    ``keep`` says what is kept of ``groups`` (such as a hash), which is longer than the text. Repeated rows are rows of
    their own. Links are counted in blocks of about 16 megabytes of text before they are shuffled.
    """
    with open(merges_path, encoding="utf-8") as file:
        merges = file.read()
    with open(pieces_path, "rb") as file:
        pieces = file.read()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, block, slices = _vocabularies(merges, pieces), TaskContext.get().partitionId() << 32, []
        for batch, texts in text_slices(batches, most=_SLICE_BYTES):
            values, times = _aligned_slice(batch.column("doc_id"), texts, tokenizers)
            yield _row(block, values)
            slices.append((values["pairs"], times))
            if len(slices) == _BLOCK:
                yield _row(block, _block_totals(slices))
                block, slices = block + 1, []
        if slices:
            yield _row(block, _block_totals(slices))

    kinds = {pa.int64(): "long", pa.int32(): "int", pa.string(): "string"}
    schema = "block long, " + ", ".join(f"{name} array<{kinds[kind]}>" for name, kind in _COLUMNS.items())
    schema += "".join(f", {name} binary" for name in _PACKED)
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(align, schema)
            .withColumn("groups", F.transform("groups", keep)))
    rows = materialize(rows, spark, "aligned")

    pairs = rows.select("block", F.inline(F.arrays_zip("a", "b", "times")))
    # A b id has at most as many partners as vocabulary a has tokens.
    by_b = Window.partitionBy("b")
    common = (pairs.groupBy("a", "b").agg(F.sum("times").alias("count"))
              .select("a", "b", "count", (F.col("count") == F.max("count").over(by_b)).alias("best")))
    scores = pairs.join(common, ["a", "b"]).select("block", "a", "b", "count", "best")
    shown = ["n_a", "n_b", "n_groups", "n_links", "groups"]
    names = ["doc_id", *shown, "n_best", "count_sum"]

    def score(slices: pa.Table, scores: pa.Table) -> pa.Table:
        keys = scores["a"].to_numpy().astype(np.int64) << 32 | scores["b"].to_numpy()
        order = np.argsort(keys)
        keys, found = keys[order], [scores[name].to_numpy()[order].astype(np.int64) for name in ("best", "count")]
        parts = []
        for row in range(slices.num_rows):
            own = {name: slices[name][row].values for name in ("doc_ids", *shown)}
            numbers = {name: np.frombuffer(zstandard.decompress(slices[name][row].as_buffer()), kind) for name, kind in _PACKED.items()}
            at = np.searchsorted(keys, numbers["pairs"])[numbers["links"]]
            sums = [_sums(_sums(values[at], numbers["word_links"])[numbers["words"]], numbers["n_words"]) for values in found]
            parts.append(pa.Table.from_arrays([own["doc_ids"], *(own[name] for name in shown), *map(pa.array, sums)], names))
        return pa.concat_tables(parts)

    kept = rows.schema["groups"].dataType.elementType.simpleString()
    slices = rows.where(F.size("doc_ids") > 0).select(
        F.col("block").alias("of_block"), "doc_ids", *shown, *_PACKED)
    return slices.groupBy("of_block").cogroup(scores.groupBy("block")).applyInArrow(
        score, f"doc_id long, n_a long, n_b long, n_groups long, n_links long, groups {kept}, n_best long, count_sum long")


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of whole numbers."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], np.cumsum(sizes)])])
