"""Text to vocabulary pieces and back: the likeliest segmentation under a unigram model.

Every piece has a log probability, and a text becomes the sequence of pieces with the highest sum. A
space belongs to the piece after it, and a text is encoded as if a space stood before it. Characters
that no piece covers become one piece for each of their bytes, so that decoding returns exactly the
text that was encoded, whatever it holds.

As pieces hold spaces only at their start, the best path through a text is made of the best paths
through its words. Each distinct word of a slice is solved once, all of them side by side.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame

from tablesync.llm.trie import Trie, build_trie
from tablesync.llm.words import Texts, span_hashes, text_slices

_SPACE = 0x20
#: How far the log probability of a byte that no piece covers lies below that of the rarest piece.
_FALLBACK = 10.0


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of runs that begin at ``starts``, one run after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


@dataclass
class Vocabulary:
    """Pieces in a trie, their log probabilities, the ids of the 256 byte pieces, and all pieces' bytes."""

    trie: Trie
    scores: np.ndarray
    byte_ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one text after another, and their number in each text."""
        sizes = np.diff(texts.offsets)
        shift = np.cumsum(sizes > 0)
        data = np.full(len(texts.data) + (shift[-1] if len(shift) else 0), _SPACE, np.uint8)
        data[np.arange(len(texts.data)) + np.repeat(shift, sizes)] = texts.data
        space = data == _SPACE
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        bounds = texts.offsets + np.concatenate([[0], shift])
        begins[bounds[:-1][sizes > 0]] = True
        starts = np.flatnonzero(begins)
        ends = np.concatenate([starts[1:], [len(data)]])
        hashes = span_hashes(Texts(data, bounds).prefix_hashes(), starts, ends)
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        lengths = (ends - starts)[first]
        ids, counts = self._best_paths(data[ragged(starts[first], lengths)], lengths)
        heads = np.cumsum(counts) - counts
        tokens = np.concatenate([[0], np.cumsum(counts[which])])
        return ids[ragged(heads[which], counts[which])], np.diff(tokens[np.searchsorted(starts, bounds)])

    def _best_paths(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Viterbi over all words at once: ids of each word's best path, and their number."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(lengths), np.int64)
        begin = np.cumsum(lengths) - lengths
        word = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        depth = np.arange(len(data), dtype=np.int32) - begin.astype(np.int32)[word]
        left = lengths.astype(np.int32)[word] - depth
        at, nodes, length = np.arange(len(data), dtype=np.int32), np.zeros(len(data), np.int32), 0
        found = []
        while len(at):
            nodes, live = self.trie.step(nodes, data[at + length])
            length += 1
            entry = self.trie.entry[nodes]
            if length == 1:
                entry = np.where(live & (entry >= 0), entry, self.byte_ids[data])
                found.append((at, at + 1, entry))
            else:
                hit = np.flatnonzero(live & (entry >= 0))
                found.append((at[hit], at[hit] + length, entry[hit]))
            live = np.flatnonzero(live & (left[at] > length))
            at, nodes = at[live], nodes[live]
        source, target, piece = (np.concatenate(x) for x in zip(*found))
        level = depth[source]
        order = np.argsort(level.astype(np.uint16) if lengths.max() < 1 << 16 else level, kind="stable")
        source, target, piece = source[order], target[order], piece[order]
        shift = word[source]  # one more place for each word's end
        source, target, score = source + shift, target + shift, self.scores[piece]
        home = begin + np.arange(len(lengths))
        best = np.full(len(data) + len(lengths), -np.inf)
        came = np.zeros(len(best), np.int64)
        best[home] = 0
        steps = np.concatenate([[0], np.cumsum(np.bincount(level))])
        for low, high in zip(steps[:-1], steps[1:]):
            # Pieces from one place end at different places, so no two of these compete.
            sums, to = best[source[low:high]] + score[low:high], target[low:high]
            better = np.flatnonzero(sums > best[to])
            best[to[better]] = sums[better]
            came[to[better]] = low + better
        place, own, paths = home + lengths, np.arange(len(lengths)), []
        counts = np.zeros(len(lengths), np.int64)
        while len(own):
            edge = came[place]
            paths.append((own, piece[edge]))
            counts[own] += 1
            place = source[edge]
            more = place > home[own]
            place, own = place[more], own[more]
        ids, last = np.empty(counts.sum(), np.int32), np.cumsum(counts) - 1
        for back, (own, pieces) in enumerate(paths):
            ids[last[own] - back] = pieces
        return ids, counts

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts and their number in each; the space before a text is taken off."""
        sizes = np.diff(self.offsets)[ids]
        data = self.data[ragged(self.offsets[ids], sizes)]
        lengths = np.diff(np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])])
        starts = np.cumsum(lengths) - lengths
        spaced = lengths > 0
        spaced[spaced] = data[starts[spaced]] == _SPACE
        keep = np.ones(len(data), bool)
        keep[starts[spaced]] = False
        return data[keep], lengths - spaced


def load_vocabulary(path: str, ranked: bool = True) -> Vocabulary:
    """Read a SentencePiece model file.

    ``ranked`` says that the model's scores are merge ranks, not log probabilities; piece number r of
    the ranking then gets the logarithm of its share under Zipf's law. The vocabulary needs all 256 byte
    pieces, and none of its pieces may hold a space after another character.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    usual = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    texts = {i: model.id_to_piece(i).replace("▁", " ") for i in usual}
    if any(re.search(r"[^ ] ", text) for text in texts.values()):
        raise ValueError("a piece holds a space after another character")
    scores = np.zeros(len(ids))
    scores[usual] = [model.get_score(i) for i in usual]
    if ranked:
        order = sorted(usual, key=lambda i: (-scores[i], i))
        shares = 1 / np.arange(2, len(order) + 2)
        scores[order] = np.log(shares / shares.sum())
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    if not all(model.is_byte(int(i)) for i in byte_ids):
        raise ValueError("the vocabulary lacks byte pieces")
    scores[byte_ids] = scores[usual].min() - _FALLBACK
    raw = {i: text.encode() for i, text in texts.items()} | {int(i): bytes([b]) for b, i in enumerate(byte_ids)}
    parts = [raw.get(i, b"") for i in ids]
    return Vocabulary(build_trie({raw[i]: i for i in usual}), scores, byte_ids, np.frombuffer(b"".join(parts), np.uint8),
                      np.concatenate([[0], np.cumsum([len(x) for x in parts])]))


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, carry: list[str] | None = None) -> DataFrame:
    """``docs`` with ``piece_ids``; a null text is encoded as an empty one, to an empty list.

    ``carry`` names the columns to return (all by default); a column named piece_ids is replaced.
    """
    docs = docs.drop("piece_ids")
    carry = [c for c in docs.columns if carry is None or c in carry]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            ids, counts = vocabulary.encode(texts)
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carry), lists], [*carry, "piece_ids"])

    fields = "".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}, " for f in docs.schema.fields if f.name in carry)
    return docs.select(*dict.fromkeys([*carry, "text"])).mapInArrow(encode, f"{fields}piece_ids array<int>")


def decode_texts(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its ``piece_ids``; null ids give a null text.

    Ids that :func:`encode_texts` did not produce may give broken characters, which are replaced.
    """
    encoded = encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                lists = batch.column("piece_ids")
                counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                data, lengths = vocabulary.decode(lists.flatten().to_numpy(zero_copy_only=False), counts)
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
                texts = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
                try:
                    texts = texts.cast(pa.large_string()).cast(pa.string())
                except pa.ArrowInvalid:
                    texts = pa.array([x.as_py().decode(errors="replace") for x in texts], pa.string())
                texts = pa.compute.if_else(lists.is_valid(), texts, pa.scalar(None, pa.string()))
                yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(decode, f"{fields}, decoded string")
