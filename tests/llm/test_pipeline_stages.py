"""Stages of the corpus pipeline on odd documents. All texts are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablesync.llm import language, near_duplicates, token_spans, tool_calls
from tests.helpers import rows_of

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, score string, copies string, copy string, class string, row string"


def prose(seed, size=120):
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "river", "stone", "carries", "a", "quiet", "lamp", "over", "green", "hill", "and", "winter"]) + rng.choice("abcdefgh") * rng.randrange(2)
                    for _ in range(size)) + "."


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    own = ("own words", "own score", "own copies", "own copy", "own class", "own row")
    data = [(i, prose(i), "en", "web" if i % 3 else None, *own) for i in range(60)]
    data += [data[5], (7, prose(900), "en", "web", *own), (None, prose(901), "en", "web", *own), (100, None, None, "web", *own), (101, "", "en", None, *own),
             (102, prose(3) + " more", "en", "web", *own), (103, " \n", "en", "web", *own)]
    docs = spark.createDataFrame(data, SCHEMA)
    root = str(tmp_path_factory.mktemp("run"))
    docs.select("doc_id", F.lit(1).alias("quality")).where("doc_id < 60").write.parquet(f"{root}/labels.parquet")
    return docs, root


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_return_whole_rows_and_take_empty_tables(spark, documents, stage):
    docs, root = documents
    got = stage(spark, docs, root)
    assert got.columns == docs.columns
    assert set(rows_of(got)) <= set(rows_of(docs)) and got.where("doc_id = 12").count() >= (stage is not corpus_pipeline.mixed_documents)
    assert stage(spark, docs.limit(0), root).collect() == []


def test_unlike_texts_of_one_id_all_stay(documents, spark):
    docs, root = documents
    got = corpus_pipeline.distinct_documents(spark, docs, root)
    assert got.where("doc_id = 7").count() == 2 and got.where("doc_id = 5").count() == 1
    assert got.where("doc_id in (3, 102)").count() == 1 and got.where("doc_id is null").count() == 1
    assert got.count() == docs.count() - 2
    classes = near_duplicates.near_duplicate_classes(spark, docs).where("doc_id in (3, 102)").collect()
    assert {r.class_id for r in classes} == {3}


def test_language_scores_do_not_fall_with_length(spark):
    others = ["der fluss trägt steine über den hügel", "la rivière porte des pierres vers la colline"]
    data = [(i, prose(i, 300), "en") for i in range(30)] + [(40 + i, (others[i % 2] + " ") * 12, "de" if i % 2 == 0 else "fr") for i in range(20)]
    docs = spark.createDataFrame(data, "doc_id long, text string, lang string")
    long = spark.createDataFrame([(0, prose(77, 500)), (1, prose(78, 200_000))], "doc_id long, text string")
    short_score, long_score = (r.score for r in language.predict_languages(long, language.train_languages(docs)).orderBy("doc_id").collect())
    assert long_score > 0.9 * short_score


@pytest.mark.parametrize("blank", [" " * 2_000_000, "\n" * 1_000_000, " \n\t" * 40_000])
def test_long_blank_runs_are_counted(spark, blank):
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(0, f"one{blank}two"), (1, f"one{blank}")], "doc_id long, text string")
    got = token_spans.token_counts(docs, path, F.array("text")).collect()
    assert len(got) == 2 and all(r.n_tokens > 1 for r in got)


def test_long_blank_runs_give_the_same_tokens():
    import base64
    import os

    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file)}
    plain, unsplit = (tiktoken.Encoding("own", pat_str=p, mergeable_ranks=ranks, special_tokens={}) for p in (token_spans.SPLIT, r"(?s).+"))
    for text in (" " * 60_000, "a" + " " * 60_000 + "b", "a\n" + " \n" * 40_000 + "é", "x" + "\n" * 60_000 + "y" + "　" * 50_000 + " z"):
        assert np.array_equal(token_spans.encode_whole(text, plain, unsplit), plain.encode_ordinary(text))


@pytest.mark.parametrize("schema,arguments,problem", [
    ({}, {"x": 1}, None), ({"required": ["y"]}, {"x": 1}, "missing argument: y"), ({"properties": {"x": {}}}, {"x": [1]}, None),
    ({"properties": {"x": {"type": ["string", "null"]}}}, {"x": None}, None), ({"properties": {"x": {"type": ["string", "null"]}}}, {"x": 1}, "wrong type: x"),
    ({"properties": {"x": {"type": "integer"}}}, {"x": True}, "wrong type: x"), ({"properties": {"x": True}}, {"x": 1}, None)])
def test_schema_forms(schema, arguments, problem):
    assert tool_calls.argument_problem(arguments, schema) == problem


def test_half_characters_are_escaped():
    assert tool_calls.canonical({"x": "a\ud800"}) == '{"x":"a\\ud800"}'
