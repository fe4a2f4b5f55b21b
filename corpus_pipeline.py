"""From raw documents to encoded training data, in five stages.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is written as Parquet and read again
as the next stage's documents. ``root`` is the folder that holds the tables ``documents`` and ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm import jobs, language, mixing, near_duplicates, pieces, quality
from tablesync.session import materialize
from tablesync.tables import table

#: Texts whose best language scores less are in none of the known languages.
LEAST_LANGUAGE_SCORE = 0.3


def whole_rows(docs: DataFrame) -> DataFrame:
    """doc_id, text and source, and each document's own row apart from them, so that no added column can replace one of its own."""
    return docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text", "source")


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the fixed rules and the trees trained on labelled quality."""
    trees = quality.train_quality(docs, table(spark, root, "labels"))
    return quality.judge_quality(whole_rows(docs), trees, carry=["row"]).where("kept").select("row.*")


def documents_in_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are in; ``lang`` stays as it was given."""
    judged = language.predict_languages(whole_rows(docs), language.train_languages(docs), carry=["row"])
    return judged.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_duplicates.one_per_class(spark, docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sources in their target shares; a document that the mix takes twice has two rows."""
    plan = mixing.plan_mix(spark, docs, jobs.SOURCE_WEIGHTS, jobs.MIX_SHARE)
    taken = mixing.take_mix(whole_rows(docs), plan).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def encoded_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Ids of the likeliest vocabulary pieces, with the documents' other columns in place of the text."""
    vocabulary = pieces.load_vocabulary(jobs.vocabulary_file("piece_bpe_32k.model"))
    return pieces.encode_texts(docs, vocabulary, carry=[c for c in docs.columns if c != "text"])


STAGES = [
    ("quality", good_documents),
    ("language", documents_in_known_languages),
    ("near_duplicates", distinct_documents),
    ("mix", mixed_documents),
    ("encode", encoded_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), spark, name)
    return docs
