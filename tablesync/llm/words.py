"""Words, lines and their hashes for many texts at once, as numpy arrays over UTF-8 bytes.

A word is a run of characters other than space and the control characters tab to carriage return.
All of these are single bytes in UTF-8, so words are found on bytes without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at a time; arrays over them take about 60 times as much memory.
SLICE_BYTES = 2 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes every output bit with even odds."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power(name: str, size: int) -> np.ndarray:
    if len(_powers[name]) < size:
        base = _BASE if name == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[name][:size]


@dataclass
class Texts:
    """UTF-8 bytes of consecutive texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def bounds(self, positions: np.ndarray) -> np.ndarray:
        """For sorted byte positions, the first one at or after each text's start, and their number."""
        return np.searchsorted(positions, self.offsets)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """The number of set flags (one per byte) in each text."""
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(sums[self.offsets])

    def prefix_hashes(self) -> np.ndarray:
        """Running sums from which :func:`span_hashes` gets the hash of any span of bytes."""
        terms = _BYTE_VALUES[self.data]
        terms *= _power("up", max(1, len(terms)))[: len(terms)]
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of spans of bytes; equal spans have equal hashes wherever they stand."""
    return mixed((prefix[ends] - prefix[starts]) * _power("down", len(prefix))[starts])


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Arrow batches in slices of about ``most`` bytes of text (one row at least); null texts are empty."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_binary())
        if texts.null_count:
            texts = texts.fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
            own = offsets[at:to + 1]
            yield batch.slice(at, to - at), Texts(data[own[0]:own[-1]], own - own[0])
            at = to


def word_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (one more at the end)."""
    word = ~IS_SPACE[texts.data]
    edges = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(word))]
    before = np.zeros(len(word), bool)
    before[1:] = word[:-1]
    before[edges] = False
    after = np.zeros(len(word), bool)
    after[:-1] = word[1:]
    after[edges - 1] = False
    starts = np.flatnonzero(word & ~before)
    return starts, np.flatnonzero(word & ~after) + 1, texts.bounds(starts)


def window_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` consecutive words within a text, and each one's first word."""
    if len(words) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    n = len(words) - size + 1
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += words[k:k + n] * np.uint64(pow(_BASE, k + 1, 1 << 64))
    whole = np.ones(n + size, bool)
    for k in range(1, size):  # windows that begin up to size - 1 words before the next text reach into it
        at = first[1:] - k
        whole[at[(at >= 0) & (at < n)]] = False
    at = np.flatnonzero(whole[:n])
    return mixed(total[at]), at


def shingles(texts: Texts, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's word shingles, with repeats, and the number of each one's text.

    A text with fewer than ``size`` words, but one at least, has one shingle of all its words.
    """
    starts, ends, first = word_spans(texts)
    words = span_hashes(texts.prefix_hashes(), starts, ends)
    hashes, at = window_hashes(words, first, size)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    count = np.diff(first)
    short = np.flatnonzero((count > 0) & (count < size))
    total = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        has = count[short] > k
        total[has] += words[first[short[has]] + k] * np.uint64(pow(_BASE, k + 1, 1 << 64))
    return np.concatenate([hashes, mixed(total)]), np.concatenate([owner[at], short])
