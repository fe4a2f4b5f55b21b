"""Operators on texts against plain Python on small rows, most of them odd. All texts are made up for the tests."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesync.llm import fingerprints, language, near_duplicates, pieces, quality, token_codes, token_spans
from tablesync.llm.trees import fit_trees

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i % 977}" for i in range(40_000))
TEXTS = [None, "", " \n\t", "one", "a b c d", "naïve ▁ Straße\n漢字 𝔘 x", "same line\nsame line\n\nother <b>", "x " * 40,
         "z" * 5_000, LONG, LONG, "Is it? It is! " * 3 + "\r\n end"]


def rows(spark, texts=TEXTS, **extra):
    """Documents with an extra column and one repeated row."""
    data = [(i, t, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame([*data, data[3]] if len(data) > 3 else data, "doc_id long, text string, n_words string")


def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string")


def test_statistics_match_plain_python(spark):
    trees = fit_trees(np.zeros((0, 9)), np.zeros(0), quality.RISING)
    got = quality.judge_quality(rows(spark), trees).collect()
    assert len(got) == len(TEXTS) + 1
    for row in got:
        text = row.text or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        again = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        lines = Counter(x for x in text.split("\n") if WORD.search(x))
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == sum(lines.values()) - len(lines)
        assert row.kept == (not row.base_failed) == (len(words) >= 10 and 100 * len(again) <= 20 * len(words))


def test_trees_learn_and_keep_to_their_constraints():
    rng = np.random.default_rng(1)
    x = rng.random((2000, 3))
    y = (x[:, 0] + 0.2 * rng.random(2000) < 0.6).astype(float)
    trees = fit_trees(x, y, np.array([-1, 0, 1]))
    assert ((trees.score(x) > 0.5) == y).mean() > 0.9
    for feature, sign in ((0, -1), (2, 1)):
        line = np.repeat(x[:50], 40, axis=0)
        line[:, feature] = np.tile(np.linspace(0, 1, 40), 50)
        assert (sign * np.diff(trees.score(line).reshape(50, 40), axis=1) >= -1e-9).all()


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_decode_to_the_same_text_on_a_best_path(spark, vocabulary):
    by_bytes = {vocabulary.data[a:b].tobytes(): i for i, (a, b) in enumerate(zip(vocabulary.offsets, vocabulary.offsets[1:])) if i > 258}
    got = pieces.decode_texts(pieces.encode_texts(rows(spark), vocabulary), vocabulary).collect()
    for row in got:
        assert row.decoded == (row.text or "")
        raw = (" " + row.text).encode() if row.text else b""
        if len(raw) < 500:
            best = [0.0] + [-np.inf] * len(raw)
            for i in range(len(raw)):
                for j in range(i + 1, min(len(raw), i + 48) + 1):
                    if raw[i:j] in by_bytes or j == i + 1:
                        piece = by_bytes.get(raw[i:j], int(vocabulary.byte_ids[raw[i]]))
                        best[j] = max(best[j], best[i] + vocabulary.scores[piece])
            assert vocabulary.scores[row.piece_ids].sum() == pytest.approx(best[-1])


def test_token_files_match_the_tokenizer(spark, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    token_codes.write_token_files(docs.orderBy(F.desc("doc_id")), path, f"{scratch}/ids", end_id=1)
    got = {r.doc_id: r for r in token_codes.token_file_digests(spark, f"{scratch}/ids").collect()}
    whole = {r.doc_id: r.ids for r in token_codes.read_token_files(spark, f"{scratch}/ids").collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert whole[i] == ids.tolist()
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 5000])
def test_packed_ids_give_any_token(size):
    ids = np.random.default_rng(size).integers(0, 1 << np.array([6, 9, 17, 32])[np.arange(size) % 4], size).astype(np.uint32)
    packed = token_codes.PackedIds(token_codes.pack_ids(ids))
    assert packed.all().tolist() == ids.tolist()
    assert [packed[i] for i in range(size)] == ids.tolist()


def test_token_counts_of_lines_sum_to_the_whole(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    lines = token_spans.token_counts(docs, path, token_spans.lines(F.col("text"))).collect()
    whole = token_spans.token_counts(docs, path, F.array("text")).collect()
    for row in whole:
        own = sorted((r for r in lines if r.doc_id == row.doc_id), key=lambda r: r.part)
        assert sum(r.n_tokens for r in own) == row.n_tokens
        assert [TEXTS[row.doc_id][r.start:r.end] for r in own] == re.split(r"(?<=\n)", TEXTS[row.doc_id]) if TEXTS[row.doc_id] else True


def test_tokens_across_boundaries_count_for_the_larger_part():
    parts, characters = np.array([0, 2, 2, 5, 9]), np.arange(10)
    spans = np.array([[0, 2], [1, 4], [1, 3], [4, 9]])
    assert token_spans.parts_of_tokens(spans[:, 0], spans[:, 1], parts, characters).tolist() == [0, 2, 0, 3]


def test_languages_of_made_up_words(spark):
    rng = np.random.default_rng(3)
    word = {"aa": "kalo mine tura sevi".split(), "bb": "schr pft ung lich zt".split()}
    text = lambda lang: " ".join("".join(rng.choice(word[lang], 2)) for _ in range(30))
    docs = spark.createDataFrame([(i, text(lang := ["aa", "bb"][i % 2]), lang) for i in range(120)], "doc_id long, text string, lang string")
    model = language.train_languages(docs.where("doc_id < 80"))
    got = language.predict_languages(docs.where("doc_id >= 80"), model).collect()
    assert len(got) == 40 and all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in got)
    odd = {r.doc_id: r.lang_pred for r in language.predict_languages(rows(spark), model).collect()}
    assert all((odd[i] == "und") == (not re.search(r"[^\W\d_]", t or "")) for i, t in enumerate(TEXTS))
    nothing = language.train_languages(empty(spark))
    assert {r.lang_pred for r in language.predict_languages(rows(spark), nothing).collect()} == {"und"}


def test_near_copies_match_brute_force(spark):
    rng = np.random.default_rng(5)
    base = [f"t{x}" for x in rng.integers(0, 900, 150)]
    texts = [*TEXTS, " ".join(base), " ".join(base)]
    for changes in range(1, 12):
        own = list(base)
        for at in rng.integers(0, 150, changes):
            own[at] = f"new{at}-{changes}"
        texts.append(" ".join(own))
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(spark, rows(spark, texts)).collect()}

    def shingles(text):
        words = WORD.findall(text or "")
        return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()

    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))
    find = lambda i: i if parent[i] == i else find(parent[i])
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sum((sets[i] & sets[j]).values()) >= 0.8 * sum((sets[i] | sets[j]).values()):
                one, two = sorted((find(i), find(j)))
                parent[two] = one
    assert got == {i: find(i) for i in range(len(texts))}
    kept = near_duplicates.one_per_class(spark, rows(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({find(i) for i in range(len(texts))})


def test_links_to_one_member_of_a_large_group(spark):
    """Ten heavier edits are alike to the page alone, not to any of its 10,000 light edits."""
    rng = np.random.default_rng(11)
    page = [f"w{k}" for k in range(204)]

    def edited(name, places):
        return " ".join(f"{name}x{k}" if k in places else word for k, word in enumerate(page))

    light = [edited(f"l{i}", {int(rng.integers(60, 140))}) for i in range(10_000)]
    heavy = [edited(f"h{i}", {10 + i, 30 + i, 160 + i, 180 + i}) for i in range(10)]  # 180 of 220 shingles in common
    docs = rows(spark, [" ".join(page), *light, *heavy])
    classes = near_duplicates.near_duplicate_classes(spark, docs).collect()
    assert len(classes) == len(light) + 12 and {r.class_id for r in classes} == {0}


def test_outlines_tell_long_texts_of_one_origin_apart(spark):
    """60 texts have 586 of 700 shingles in common and are alike to 0.72; one more is a light edit of the first."""
    rng = np.random.default_rng(12)
    items = rng.choice(1 << 32, 586 + 61 * 114, replace=False).astype(np.uint32)
    sets = [np.concatenate([items[:586], own]) for own in items[586:].reshape(61, 114)]
    sets[60] = np.concatenate([sets[0][:-10], sets[60][:10]])
    sets = spark.createDataFrame([(i, x.tobytes()) for i, x in enumerate(sets)], "node long, items binary")
    placed = sets.selectExpr("1L as bucket", "node", "700L as length", "if(node < 30, 0L, node) as class")
    pairs = {(r.a, r.b) for r in near_duplicates._remaining_pairs(spark, placed, sets, 0.8, 61).collect()}
    assert (0, 60) in pairs and len(pairs) <= 20


def test_signatures_estimate_weighted_similarity():
    element = np.concatenate([np.arange(50), np.arange(25, 75)]).astype(np.uint64)
    weight = np.where(element % 5 == 0, 9, 1)
    signature = near_duplicates.dart_signatures(np.repeat([0, 1], 50), element, weight, 2, 8000)
    common, either = weight[25:50].sum(), weight[:50].sum() + weight[75:].sum()
    assert (signature[0] == signature[1]).mean() == pytest.approx(common / either, abs=0.03)


def test_edited_copies_and_close_fingerprints(spark):
    docs = spark.createDataFrame([(20 * i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    got = {r.doc_id // 20: r for r in fingerprints.compare_edited(spark, docs).collect()}
    prints = {i: int(r.fingerprint, 16) for i, r in got.items()}
    for i, text in enumerate(TEXTS):
        text, following = text or "", TEXTS[i - 1] or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[i].n_chars == len(text)
        assert got[i].n_close == sum((p ^ prints[i]).bit_count() <= fingerprints.RADIUS for p in prints.values()) - 1
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
    assert got[9].fingerprint == got[10].fingerprint


def test_close_fingerprints_match_brute_force(spark):
    rng = np.random.default_rng(7)
    prints = [0, 0, (1 << 128) - 1]
    for _ in range(12):
        prints.append(int.from_bytes(rng.bytes(16), "big"))
        prints += [prints[-1] ^ sum(1 << int(k) for k in rng.choice(128, bits, replace=False)) for bits in (1, 4, 9, 10, 11, 12)]
    halves = lambda p: tuple(int.from_bytes(p.to_bytes(16, "big")[k:k + 8], "big", signed=True) for k in (0, 8))
    table = spark.createDataFrame([halves(p) for p in prints], "high long, low long")
    for radius in (1, 3, 4, 10, 11):
        got = {(r.high, r.low): r.n_close for r in fingerprints.close_counts(table, table, radius).collect()}
        assert got == {halves(p): sum((p ^ q).bit_count() <= radius for q in prints) for p in prints}


def test_search_tables_hold_few_rows_for_each_fingerprint(spark):
    table = spark.range(100).selectExpr("xxhash64(id) as high", "xxhash64(id, 1) as low")
    rows, asked, _ = fingerprints.search_tables(table, table.toDF("q_high", "q_low"))
    assert rows.count() == 600 and asked.count() <= 12_000


def test_search_tables_are_not_broadcast(spark):
    table = spark.range(100).selectExpr("xxhash64(id) as high", "xxhash64(id, 1) as low")
    found = fingerprints.close_counts(table, table)
    assert "SortMergeJoin" in (plan := found._jdf.queryExecution().executedPlan().toString()) and "Broadcast" not in plan
    assert found.count() == 100


def test_most_copies_with_one_word_replaced_are_close(spark):
    rng = np.random.default_rng(8)
    texts = []
    for i in range(100):
        own = [f"{'abcdefgh'[:x % 8]}{x}" for x in rng.integers(0, 5000, 200)]
        texts += [" ".join(own), " ".join([*own[:90], f"other{i}", *own[91:]])]
    docs = spark.createDataFrame([(20 * i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert sum(r.n_close == 1 for r in fingerprints.compare_edited(spark, docs).collect()) >= 170


def test_empty_tables_give_empty_results(spark, vocabulary, scratch):
    docs = empty(spark)
    trees = quality.train_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    token_codes.write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), f"{scratch}/none", 1)
    for result in (quality.judge_quality(docs, trees), pieces.encode_texts(docs, vocabulary), near_duplicates.near_duplicate_classes(spark, docs),
                   token_codes.token_file_digests(spark, f"{scratch}/none"), fingerprints.compare_edited(spark, docs)):
        assert result.count() == 0
