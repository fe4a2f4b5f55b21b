"""Byte-pair encoding of texts by ranked merges, and decoding.

A tokenizer file names the merges in order of rank. A word starts as one part for each of its bytes; of all
neighbouring parts that a merge joins, the ones of lowest rank are joined first, from the left. Words are short, so a
row of ranks beside the row of parts is all that is needed: look for the lowest rank, take out the boundary there, and
look up the ranks on both sides again. Here that is one step for all distinct words of a slice at once.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame

from tablesync.llm.pieces import ragged
from tablesync.llm.words import span_hashes, text_slices, word_spans

#: Words with more parts than this are merged by :meth:`Merges.merge_long`, as scanning costs the square of their length.
SHORT = 64
#: Encoded words that a worker keeps before it begins anew, some 10 MB, and words that it encodes at a time.
KEPT_WORDS, NEW_WORDS = 300_000, 16_000
#: Ids that are decoded at a time.
_IDS = 1 << 20


class Merges:
    """The merges of a byte-level tokenizer file, given as its JSON text.

    Normalising and splitting text into words is left to the file's own rules. ``added`` says that strings of added
    tokens in a text become these tokens; otherwise they are plain text.
    """

    def __init__(self, spec: str, added: bool = True):
        from tokenizers import Tokenizer, pre_tokenizers

        file, self.rules = json.loads(spec), Tokenizer.from_str(spec)
        model, alphabet = file["model"], pre_tokenizers.ByteLevel.alphabet()
        if model["type"] != "BPE" or any(model.get(x) for x in ("byte_fallback", "ignore_merges", "continuing_subword_prefix", "unk_token", "dropout")):
            raise ValueError("only plain byte-pair encoding is supported")
        self.added = {token["content"]: token["id"] for token in file["added_tokens"]} if added else {}
        if any(re.search(r"\s", text) for text in self.added):
            raise ValueError("an added token holds white space")
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.inner, self.last = (np.zeros(max(map(ord, alphabet)) + 1, np.int64) for _ in range(2))
        for character in alphabet:
            self.inner[ord(character)], self.last[ord(character)] = vocabulary[character], vocabulary[character + suffix]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        left, right = (np.array([vocabulary[pair[k]] for pair in pairs], np.int64) for k in range(2))
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        keys = left << 32 | right
        self.by_pair, self.none = dict(zip(keys.tolist(), range(len(pairs)))), len(pairs)
        ranks = np.argsort(keys, kind="stable")
        self.keys, self.ranks = np.append(keys[ranks], np.iinfo(np.int64).max), np.append(ranks, self.none)
        tokens = {i: text for text, i in [*vocabulary.items(), *((token["content"], token["id"]) for token in file["added_tokens"])]}
        #: The string of every id; ids that the file leaves out have empty ones.
        self.tokens = [tokens.get(i, "") for i in range(max(tokens) + 1)]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge that joins two parts, or ``none``."""
        keys = left << 32 | right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.ranks[at], self.none)

    def merge(self, parts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join the parts of all words as far as merges go: their ids, one word after another, and their number in each."""
        word, ends = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes)
        done = []
        for long in np.flatnonzero(sizes > SHORT).tolist():
            ids = self.merge_long(parts[ends[long] - sizes[long]:ends[long]].tolist())
            done.append((np.full(len(ids), long), np.array(ids, np.int64)))
        short = (sizes <= SHORT)[word]
        parts, word = parts[short], word[short]
        ranks = np.full(len(parts), self.none)
        inside = np.flatnonzero(word[:-1] == word[1:])
        ranks[inside] = self.rank(parts[inside], parts[inside + 1])
        while len(parts):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            lengths = np.diff(np.append(starts, len(parts)))
            # The rank before the place within the word: the least is the first of the lowest rank.
            lowest = np.minimum.reduceat(ranks * SHORT + np.arange(len(parts)) - np.repeat(starts, lengths), starts)
            more = lowest < self.none * SHORT
            if not more.all():
                stay = np.repeat(more, lengths)
                done.append((word[~stay], parts[~stay]))
                at = (np.cumsum(lengths * more) - lengths * more)[more] + lowest[more] % SHORT
                parts, word, ranks = parts[stay], word[stay], ranks[stay]
            else:
                at = starts + lowest % SHORT
            if not len(at):
                break
            parts[at] = self.merged[ranks[at]]
            keep = np.ones(len(parts), bool)
            keep[at + 1] = False
            ranks[at] = self.none
            parts, word, ranks, at = parts[keep], word[keep], ranks[keep], at - np.arange(len(at))
            for left in (at[(at > 0)] - 1, at[at + 1 < len(parts)]):
                left = left[word[left] == word[left + 1]]
                ranks[left] = self.rank(parts[left], parts[left + 1])
        owner, ids = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*done) if done else ((), ())))
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(sizes))

    def merge_long(self, parts: list[int]) -> list[int]:
        """As :meth:`merge` for one word, with the ranks in a heap."""
        known = self.by_pair
        after, before, size = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1)), len(parts)
        heap = [(known[key], i, key) for i, key in enumerate(a << 32 | b for a, b in zip(parts, parts[1:])) if key in known]
        heapq.heapify(heap)
        while heap:
            rank, at, key = heapq.heappop(heap)
            other = after[at]
            if parts[at] < 0 or other >= size or parts[at] << 32 | parts[other] != key:
                continue  # one of the two has been joined since
            parts[at], parts[other], after[at] = int(self.merged[rank]), -1, after[other]
            if after[at] < size:
                before[after[at]] = at
            for left, right in ((before[at], at), (at, after[at])):
                if left >= 0 and right < size and (key := parts[left] << 32 | parts[right]) in known:
                    heapq.heappush(heap, (known[key], left, key))
        return [part for part in parts if part >= 0]

    def pieces(self, words: list[str], between: str) -> tuple[list[str], np.ndarray]:
        """The pieces that the file's rules cut all words into, and the number of each one's word.

        All words are cut in one go, joined by ``between``; no piece may then reach across a word's end.
        """
        plain = [word.isascii() and word.isprintable() for word in words]
        normal = self.rules.normalizer
        if normal:
            # Only words of plain characters surely stay apart when they are normalised together.
            together = iter(normal.normalize_str(" ".join(w for w, p in zip(words, plain) if p)).split(" "))
            words = [next(together) if p else normal.normalize_str(w) for w, p in zip(words, plain)]
        cut = self.rules.pre_tokenizer.pre_tokenize_str(between.join(words))
        ends = np.cumsum(np.array([len(word) for word in words], np.int64) + len(between))
        starts = np.fromiter((span[0] for _, span in cut), np.int64, len(cut))
        return [piece for piece, _ in cut], np.searchsorted(ends, starts, "right")

    def encode_words(self, words: list[str], between: str = " ") -> tuple[np.ndarray, np.ndarray]:
        """Ids of words and their number in each.

        The words are encoded as they are in a text where ``between`` stands between them: a space, which takes a file
        that drops white space and words without any; or nothing, for words that start with a space and end without.
        """
        owner, fixed = np.arange(len(words)), {}
        if self.added and any(token in text for text in ("\n".join(words),) for token in self.added):
            split = re.compile("(" + "|".join(map(re.escape, self.added)) + ")")
            parts = [(i, part) for i, word in enumerate(words) for part in split.split(word) if part]
            fixed = {at: self.added[part] for at, (_, part) in enumerate(parts) if part in self.added}
            owner, words = np.array([i for i, _ in parts]), ["!" if at in fixed else part for at, (_, part) in enumerate(parts)]
        count = int(owner[-1]) + 1 if len(owner) else 0
        pieces, part = self.pieces(words, between)
        sizes = np.array([len(piece) for piece in pieces], np.int64)
        characters = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        symbols, ends = self.inner[characters], np.cumsum(sizes) - 1
        symbols[ends] = self.last[characters[ends]]
        for at, token in fixed.items():
            symbols[ends[np.searchsorted(part, at)]] = token
        ids, counts = self.merge(symbols, sizes)
        return ids, np.bincount(np.repeat(owner[part], counts), minlength=count)


class EncodedWords:
    """Ids of the words met so far, by the hashes of the words: most words of a text have been in earlier ones."""

    def __init__(self):
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def missing(self, hashes: np.ndarray) -> np.ndarray:
        """The places of those of the sorted ``hashes`` that are not here."""
        at = np.searchsorted(self.hashes, hashes)
        return np.flatnonzero(np.append(self.hashes, np.uint64(0))[at] != hashes) if len(self.hashes) else np.arange(len(hashes))

    def add(self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        """Add words that are not here yet: their sorted hashes, ids one word after another, and their number in each."""
        places = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, places, hashes)
        self.starts = np.insert(self.starts, places, len(self.ids) + np.cumsum(counts) - counts)
        self.counts = np.insert(self.counts, places, counts)
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each word start, and their number."""
        at = np.searchsorted(self.hashes, hashes)
        return self.starts[at], self.counts[at].astype(np.int64)


class TokenStrings:
    """Decoding for a tokenizer file without a rule for it: token strings with a space between."""

    def __init__(self, merges: Merges):
        if merges.rules.decoder is not None:
            raise ValueError("the tokenizer has its own rule for decoding")
        raw = [text.encode() + b" " for text in merges.tokens]
        self.data, self.offsets = np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], np.cumsum([len(x) for x in raw])])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts, one after another, and their number in each."""
        sizes = np.diff(self.offsets)[ids]
        data = self.data[ragged(self.offsets[ids], sizes)]
        lengths = np.diff(np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])])
        keep = np.ones(len(data), bool)
        keep[np.cumsum(lengths)[lengths > 0] - 1] = False
        return data[keep], lengths - (lengths > 0)


_loaded: dict[int, Merges] = {}
_encoded: dict[int, EncodedWords] = {}


def _merges(spec: str) -> Merges:
    """The worker's own copy, which outlives a task."""
    key = hash(spec)
    if key not in _loaded:
        _loaded[key] = Merges(spec)
    return _loaded[key]


def _encoded_words(spec: str) -> EncodedWords:
    """The worker's own words, begun anew once there are many."""
    key = hash(spec)
    if key not in _encoded or len(_encoded[key].hashes) > KEPT_WORDS:
        _encoded[key] = EncodedWords()
    return _encoded[key]


def _fields(df: DataFrame, names: list[str]) -> str:
    return "".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}, " for f in df.schema.fields if f.name in names)


def encode_texts(docs: DataFrame, tokenizer_path: str, carry: list[str] | None = None) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of the whole text as little-endian 32-bit integers.

    A null text is encoded as an empty one, to no bytes. Strings of the file's added tokens become these tokens.
    ``carry`` names the columns to return (all by default); a column named token_ids is replaced. ``tokenizer_path``
    is read once here and its content sent to the executors.
    """
    docs = docs.drop("token_ids")
    carry = [c for c in docs.columns if carry is None or c in carry]
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = _merges(spec)
        for batch, texts in text_slices(batches):
            starts, ends, first = word_spans(texts)
            hashes, at, which = np.unique(span_hashes(texts.prefix_hashes(), starts, ends), return_index=True, return_inverse=True)
            known = _encoded_words(spec)
            new = known.missing(hashes)
            for k in range(0, len(new), NEW_WORDS):
                some = new[k:k + NEW_WORDS]
                words = [texts.data[a:b].tobytes().decode(errors="replace") for a, b in zip(starts[at[some]].tolist(), ends[at[some]].tolist())]
                known.add(hashes[some], *merges.encode_words(words))
            begins, counts = known.find(hashes)
            ids = known.ids[ragged(begins[which], counts[which])].astype("<u4")
            offsets = 4 * np.concatenate([[0], np.cumsum(counts[which])])[first]
            packed = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carry), packed], [*carry, "token_ids"])

    return docs.select(*dict.fromkeys([*carry, "text"])).mapInArrow(encode, f"{_fields(docs, carry)}token_ids binary")


def decode_texts(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the token strings of its ``token_ids``; null ids give a null text."""
    encoded = encoded.drop("decoded")
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = TokenStrings(_merges(spec))
        for whole in batches:
            at, ends = 0, np.cumsum(pa.compute.binary_length(whole.column("token_ids")).fill_null(0).to_numpy(zero_copy_only=False) // 4)
            while at < whole.num_rows:
                to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _IDS, "right")))
                batch = whole.slice(at, to - at)
                packed, at = batch.column("token_ids"), to
                raw = [x.as_py() or b"" for x in packed]
                data, lengths = strings.decode(np.frombuffer(b"".join(raw), "<u4"), np.array([len(x) // 4 for x in raw], np.int64))
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                texts = pa.Array.from_buffers(pa.string(), len(raw), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                texts = pa.compute.if_else(packed.is_valid(), texts, pa.scalar(None, pa.string()))
                yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, f"{_fields(encoded, encoded.columns)}decoded string")
