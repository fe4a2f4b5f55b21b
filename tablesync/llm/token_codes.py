"""Token ids of documents in files that give any single token without decoding a block.

Documents stand in ascending order of their ids. A file is Parquet with one row for each block of about two
megabytes of text: the documents' ids, their numbers of tokens, and the codes of all their tokens.

Codes are directly addressable: an id is cut into chunks of eight bits. Level 0 holds the lowest chunk of
every id, level 1 the next chunk of those ids that have one, and so on. A bitmap for each level marks the ids
that continue, and a directory with the number of marks before every 512th bit leads to the place on the next
level. A block of codes is, in little-endian order: the number of levels and each level's number of chunks (32
bits each), then for each level its chunks, its bitmap and its directory (32 bits each).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.llm.pieces import ragged
from tablesync.llm.words import Texts, span_hashes, text_slices, word_spans

_STEP = 512
#: Distinct words whose tokens a Python worker remembers; beyond that it starts anew.
_KNOWN_WORDS = 1 << 21


def pack_ids(ids: np.ndarray) -> bytes:
    """The codes of ids from 0 to 2**32 - 1."""
    rest, levels = ids.astype(np.uint32), []
    while len(rest) or not levels:
        more = rest > 0xFF
        marks = np.packbits(more, bitorder="little")
        before = np.concatenate([[0], np.cumsum(more)])[:len(rest):_STEP].astype("<u4")
        levels.append((len(rest), (rest & np.uint32(0xFF)).astype(np.uint8).tobytes() + marks.tobytes() + before.tobytes()))
        rest = rest[more] >> np.uint32(8)
    return np.array([len(levels), *(size for size, _ in levels)], "<u4").tobytes() + b"".join(data for _, data in levels)


class PackedIds:
    """Codes as written by :func:`pack_ids`; ``packed[i]`` reads one id."""

    def __init__(self, data: bytes):
        count = int(np.frombuffer(data, "<u4", 1)[0])
        at, self.levels = 4 + 4 * count, []
        for size in np.frombuffer(data, "<u4", count, 4).tolist():
            marks, steps = -(-size // 8), -(-size // _STEP)
            self.levels.append((np.frombuffer(data, np.uint8, size, at), np.frombuffer(data, np.uint8, marks, at + size),
                                np.frombuffer(data, "<u4", steps, at + size + marks)))
            at += size + marks + 4 * steps

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        value = 0
        for level, (chunks, marks, before) in enumerate(self.levels):
            value |= int(chunks[i]) << (8 * level)
            if not marks[i >> 3] >> (i & 7) & 1:
                break
            start = i // _STEP * _STEP
            i = int(before[i // _STEP]) + int(np.unpackbits(marks[start >> 3:(i >> 3) + 1], bitorder="little")[:i - start].sum())
        return value

    def all(self) -> np.ndarray:
        """Every id, level by level."""
        values, at = np.zeros(len(self), np.uint32), np.arange(len(self))
        for level, (chunks, marks, _) in enumerate(self.levels):
            values[at] |= chunks.astype(np.uint32) << np.uint32(8 * level)
            at = at[np.unpackbits(marks, bitorder="little")[:len(at)].astype(bool)]
        return values


class WordTokens:
    """Token ids of words, each distinct word encoded once.

    This needs a tokenizer that drops white space and never joins characters across it.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.hashes, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and their number in each."""
        starts, ends, first = word_spans(texts)
        distinct, at, which = np.unique(span_hashes(texts.prefix_hashes(), starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) + len(distinct) > _KNOWN_WORDS:
            self.forget()
        place = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), bool)
        inside = place < len(self.hashes)
        new[inside] = self.hashes[place[inside]] != distinct[inside]
        if new.any():
            self._learn(distinct[new], texts.data, starts[at[new]], ends[at[new]])
            place = np.searchsorted(self.hashes, distinct)
        sizes = self.sizes[place][which]
        sums = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[ragged(self.starts[place][which], sizes)], np.diff(sums[first])

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        words = [data[a:b].tobytes().decode() for a, b in zip(starts.tolist(), ends.tolist())]
        encoded = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        sizes = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words))
        begin = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.array(encoded.ids, np.uint32)])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.starts, self.sizes = (np.insert(a, at, b) for a, b in ((self.hashes, hashes), (self.starts, begin), (self.sizes, sizes)))


_loaded: dict[str, WordTokens] = {}


def _tokens(path: str) -> WordTokens:
    """The worker's own copy, which outlives a task."""
    if path not in _loaded:
        _loaded[path] = WordTokens(path)
    return _loaded[path]


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int) -> None:
    """Encode whole documents and write their ids, each document's followed by ``end_id``, to a new folder.

    A null text has no tokens but the end. Documents with equal ids are ordered by their texts, null ids
    come first. ``tokenizer_path`` names a tokenizer file that every executor can open.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, block = _tokens(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch, texts in text_slices(batches):
            ids, counts = tokens.encode(texts)
            whole = np.full(len(ids) + len(counts), end_id, np.uint32)
            whole[np.arange(len(ids)) + np.repeat(np.arange(len(counts)), counts)] = ids
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "block": pa.array([block], pa.int32()),
                "n_ids": pa.array([len(whole)], pa.int64()), "doc_ids": pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "sizes": pa.array([counts + 1], pa.list_(pa.int64())), "codes": pa.array([pack_ids(whole)], pa.binary())})
            block += 1

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, "part int, block int, n_ids long, doc_ids array<long>, sizes array<long>, codes binary")
     .write.mode("error").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, ``start`` (ids of all documents before it), and its ``ids``."""
    return _read(spark, path, "ids array<long>", lambda ids: pa.array(ids, pa.list_(pa.int64())))


def token_file_digests(spark: SparkSession, path: str) -> DataFrame:
    """As :func:`read_token_files`, with ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian 32-bit integers) for the ids."""
    digest = lambda ids: pa.array([{"n": len(x), "crc": zlib.crc32(x.astype("<u4").tobytes())} for x in ids], pa.struct([("n", pa.int64()), ("crc", pa.int64())]))
    rows = _read(spark, path, "ids struct<n: long, crc: long>", digest)
    return rows.select("doc_id", "start", F.col("ids.n").alias("n_tokens"), F.col("ids.crc").alias("ids_crc32"))


def _read(spark: SparkSession, path: str, field: str, column) -> DataFrame:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                names = ["before", "doc_ids", "sizes", "codes"]
                before, doc_ids, sizes, codes = (batch.column(x)[row] for x in names)
                ends = np.cumsum(sizes.values.to_numpy())
                ids = np.split(PackedIds(codes.as_py()).all(), ends[:-1])
                starts = before.as_py() + ends - sizes.values.to_numpy()
                yield pa.RecordBatch.from_arrays([doc_ids.values, pa.array(starts), column(ids)], ["doc_id", "start", "ids"])

    blocks = spark.read.parquet(path)
    # Blocks are counted within each part first; the order of parts has one row for each.
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    starts = (blocks.select("part", "block", F.coalesce(F.sum("n_ids").over(within), F.lit(0)).alias("inner")).join(parts, "part")
              .select("part", "block", (F.col("inner") + F.col("earlier")).alias("before")))
    return (blocks.select("part", "block", "doc_ids", "sizes", "codes").join(starts, ["part", "block"])
            .select("before", "doc_ids", "sizes", "codes").mapInArrow(decode, f"doc_id long, start long, {field}"))
