"""Token counts of the parts of a text, from one encoding of the whole.

Counting each field or section by itself gives other tokens than the whole text has, as tokens run
across the boundaries. Here a document is encoded once; its tokens' character spans are joined to the
parts' spans, and a token that lies in several parts counts for the one that holds most of its
characters, for the first of them if several do. Counts of the parts thus sum to that of the whole.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.words import SLICE_BYTES, Texts

#: How the vocabulary's rank files split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Runs of white space so long that the splitting pattern would run out of memory; a run's last character may belong to
#: the token after it, all others are one piece of their own.
_LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")


def encode_whole(text: str, encoding, unsplit) -> np.ndarray:
    """Token ids of a text; ``unsplit`` has the vocabulary of ``encoding`` and takes any text as one piece."""
    ids, at = [], 0
    for blank in _LONG_BLANK.finditer(text):
        end = blank.end() - (blank.end() < len(text))
        ids += [encoding.encode_to_numpy(text[at:blank.start()], disallowed_special=()), unsplit.encode_to_numpy(text[blank.start():end], disallowed_special=())]
        at = end
    return np.concatenate([*ids, encoding.encode_to_numpy(text[at:], disallowed_special=())])


def lines(text: Column) -> Column:
    """The lines of a text, each with its line break; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), r"(?<=\n)")


def parts_of_tokens(starts: np.ndarray, ends: np.ndarray, parts: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """The part that each token counts for.

    ``starts`` and ``ends`` are the tokens' byte spans, ``parts`` the first byte of every part and one
    more bound at the end, ``characters`` the number of characters that begin before each byte.
    """
    first = np.searchsorted(parts, starts, "right") - 1
    over = np.flatnonzero(ends > parts[first + 1])
    first_over, best, most = first[over].copy(), first[over].copy(), np.full(len(over), -1)
    at, k = np.arange(len(over)), 0
    while len(at):
        part = first_over[at] + k
        low, high = np.maximum(starts[over[at]], parts[part]), np.minimum(ends[over[at]], parts[part + 1])
        held = characters[high] - characters[low]
        more = held > most[at]
        best[at[more]], most[at[more]] = part[more], held[more]
        k += 1
        at = at[ends[over[at]] > parts[part + 1]]
    first[over] = best
    return first


def part_slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, Texts]]:
    """Slices of batches with a column of lists of strings: the rows, their first part (one more at the end), the parts."""
    for batch in batches:
        lists = batch.column(column)
        bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
        flat = lists.flatten().cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset:flat.offset + len(flat) + 1] if len(flat) else np.zeros(1, np.int64)
        data = np.frombuffer(flat.buffers()[2], np.uint8) if len(flat) and flat.buffers()[2] is not None else np.zeros(0, np.uint8)
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets[bounds], offsets[bounds[at]] + SLICE_BYTES, "right")) - 1)
            own = offsets[bounds[at]:bounds[to] + 1]
            yield batch.slice(at, to - at), bounds[at:to + 1] - bounds[at], Texts(data[own[0]:own[-1]], own - own[0])
            at = to


def token_counts(docs: DataFrame, ranks_path: str, parts: Column, pattern: str = SPLIT) -> DataFrame:
    """One row for each part of each document: doc_id, ``part`` (from 0), ``start``, ``end`` and ``n_tokens``.

    ``parts`` is an array of strings: fields, or sections such as :func:`lines`. The document's text is
    their concatenation; ``start`` and ``end`` are positions in it, in characters. A null part is empty;
    an empty part has no tokens; a document whose array is null or empty has no row. ``ranks_path``
    names a file of byte-level merge ranks, which is read once here and sent to the executors. ``pattern`` must split white
    space as :data:`SPLIT` does; runs of it of any length are counted.
    """
    with open(ranks_path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        unsplit = tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        for batch, first, texts in part_slices(batches, "parts"):
            raw = texts.data.tobytes()
            bounds = texts.offsets[first].tolist()
            ids = [encode_whole(raw[a:b].decode(), encoding, unsplit) for a, b in zip(bounds[:-1], bounds[1:])]
            ends = np.cumsum(sizes[np.concatenate([*ids, np.zeros(0, np.uint32)])])
            starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
            characters = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
            # Of parts that begin at the same byte only the last one can hold tokens.
            counts = np.bincount(parts_of_tokens(starts, ends, texts.offsets, characters), minlength=len(texts))
            per_row = np.diff(first)
            owner = np.repeat(np.arange(len(per_row)), per_row)
            at = characters[texts.offsets]
            base = at[first[:-1]][owner]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner)), pa.array(np.arange(len(texts)) - first[:-1][owner], pa.int64()),
                 pa.array(at[:-1] - base), pa.array(at[1:] - base), pa.array(counts)],
                ["doc_id", "part", "start", "end", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), parts.alias("parts"))
            .mapInArrow(count, "doc_id long, part long, start long, end long, n_tokens long"))
