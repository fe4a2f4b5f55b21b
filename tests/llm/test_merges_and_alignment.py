"""Byte-pair encoding and tokenizer alignment against the tokenizer libraries. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesync.llm import alignment, merges

SAMPLES = ["the", "running", "naïve", "é", "é", "Straße", "İstanbul", "ΟΔΟΣ", "漢字かな", "👩‍👩‍👧", "don't", "WE'LL", "x1234", "...", "<b>", "a_b", " ", " ",
           "　", "\u0085", "\x00", "\x1c", "▁", "ﬁ", "<|endoftext|>", "<|startoftext|>", "<|end", " ", "  ", "\n", "\r\n", "\t", "́", "à", "ça", "\U0001d518", "�", "'s"]


def odd_texts(count=300):
    rng = random.Random(4)
    made = ["".join(rng.choice(SAMPLES) + rng.choice(["", "", " "]) for _ in range(rng.randrange(1, 25))) for _ in range(count)]
    letters = "".join(rng.choice("abcdefghij") for _ in range(3000))
    return [None, "", " ", "  ", "\n", "a ", " a", "a  b ", "\n a \n\n  b", *made, letters, "a" * 2000, "ab " * 1000, " " * 5000 + "x", made[0], made[0]]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "own", i) for i, t in enumerate(odd_texts())], "doc_id long, text string, decoded string, groups long").repartition(3)


def vocabulary_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_merged_tokens_match_the_tokenizer(documents):
    from tokenizers import Tokenizer

    path = vocabulary_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    encoded = merges.encode_texts(documents, path)
    assert encoded.columns == ["doc_id", "text", "decoded", "groups", "token_ids"]
    rows = merges.decode_texts(encoded, path).collect()
    assert len(rows) == documents.count()
    for row in rows:
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids, row.text
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_words_met_before_are_not_encoded_again():
    with open(vocabulary_file("word_bpe_49k.json"), encoding="utf-8") as file:
        own = merges.Merges(file.read())
    known, words = merges.EncodedWords(), {11: "the", 7: "running", 30: "naïve", 2: "unbelievable", 19: "x1234"}
    for some, new in (([], []), ([7, 30], [7, 30]), ([2, 7, 11, 30], [2, 11]), ([2, 7, 11, 19, 30], [19]), ([7, 19], [])):
        hashes = np.array(some, np.uint64)
        missing = hashes[known.missing(hashes)]
        assert missing.tolist() == new
        if new:
            known.add(missing, *own.encode_words([words[x] for x in new]))
        for x, start, count in zip(some, *known.find(hashes)):
            assert known.ids[start:start + count].tolist() == own.encode_words([words[x]])[0].tolist()


def test_scanning_and_heap_give_the_same_merges():
    with open(vocabulary_file("word_bpe_49k.json"), encoding="utf-8") as file:
        own = merges.Merges(file.read())
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, merges.SHORT + 1, 500)
    parts = own.inner[ord("a") + rng.integers(0, 8, sizes.sum())]
    ids, counts = own.merge(parts, sizes)
    for word, got in zip(np.split(parts, np.cumsum(sizes)[:-1]), np.split(ids, np.cumsum(counts)[:-1])):
        assert own.merge_long(word.tolist()) == got.tolist()


def test_decoding_keeps_null_ids_null(spark):
    rows = spark.createDataFrame([(None,), (bytearray(),), (bytearray(np.array([320], "<u4").tobytes()),)], "token_ids binary")
    decoded = [r.decoded for r in merges.decode_texts(rows, vocabulary_file("word_bpe_49k.json")).collect()]
    assert decoded[:2] == [None, ""] and decoded[2]


def spelled(tokenizer, ids):
    from tokenizers import pre_tokenizers

    alphabet = pre_tokenizers.ByteLevel.alphabet()
    plain = {c: ord(c) for c in alphabet if ord(c) < 256}
    rest = [b for b in range(256) if b not in plain.values()]
    plain |= dict(zip(sorted(c for c in alphabet if ord(c) > 255), rest))
    return [bytes(plain[c] for c in tokenizer.id_to_token(i)) for i in ids]


def aligned_by_hand(text, a, b):
    """Token ids, their spans of bytes, and groups, found byte by byte; None where the tokens spell another text."""
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    raw_a = spelled(a, ids_a)
    raw_b = [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if not b"".join(raw_a) == b"".join(raw_b) == (" " + text).encode():
        return None
    ends = [np.cumsum([len(x) for x in raw]).tolist() for raw in (raw_a, raw_b)]
    groups, cut = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append("|".join(",".join(str(i) for i, e in zip(ids, own) if cut < e <= end) for ids, own in zip((ids_a, ids_b), ends)))
        cut = end
    links, j = [], 0
    spans_a, spans_b = (list(zip([0, *own], own)) for own in ends)
    for i, (start, end) in zip(ids_a, spans_a):
        while spans_b[j][1] <= start:
            j += 1
        k = j
        while k < len(spans_b) and spans_b[k][0] < end:
            links.append((i, ids_b[k]))
            k += 1
    return ids_a, ids_b, groups, links


def test_alignment_matches_a_search_by_bytes(spark, documents):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    paths = vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model")
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    wanted = {r.doc_id: aligned_by_hand(r.text, a, b) if r.text else None for r in documents.collect()}
    assert sum(x is None for x in wanted.values()) < 150
    times = Counter(link for x in wanted.values() if x for link in x[3])
    highest = {}
    for (_, piece), n in times.items():
        highest[piece] = max(n, highest.get(piece, 0))
    rows = alignment.align_tokenizers(spark, documents, *paths).collect()
    assert len(rows) == len(wanted)
    for row in rows:
        if wanted[row.doc_id] is None:
            assert tuple(row)[1:] == (0, 0, 0, 0, "", 0, 0)
            continue
        ids_a, ids_b, groups, links = wanted[row.doc_id]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(ids_a), len(ids_b), len(groups), len(links))
        assert row.groups == ";".join(groups)
        assert (row.n_best, row.count_sum) == (sum(times[x] == highest[x[1]] for x in links), sum(times[x] for x in links))
    hashed = alignment.align_tokenizers(spark, documents, *paths, keep=lambda g: F.sha2(g, 256)).select("doc_id", "groups").collect()
    assert dict(map(tuple, hashed)) == {r.doc_id: hashlib.sha256(r.groups.encode()).hexdigest() for r in rows}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    path = vocabulary_file("word_bpe_49k.json")
    assert merges.decode_texts(merges.encode_texts(none, path), path).collect() == []
    assert alignment.align_tokenizers(spark, none, vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model")).collect() == []
