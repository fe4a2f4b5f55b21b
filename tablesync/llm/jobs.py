"""Ready-made queries over a folder with ``documents``, ``pages`` and ``labels`` as Parquet tables.

Each takes ``(spark, root)`` and reads its whole tables. Vocabulary files come from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm import (alignment, centroids, fingerprints, language, merges, mixing, near_duplicates, pieces, quality, token_codes, token_spans,
                           url_rules)
from tablesync.session import work_dir
from tablesync.tables import table

#: Sources in order weigh these in turn, and the mix holds this many times the words of all sources.
SOURCE_WEIGHTS, MIX_SHARE = [5, 2, 1], 1.5

SITES = [url_rules.site_rule(*rule) for rule in (
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))]


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """doc_id and class_id: classes of documents whose five-word shingles are alike to 0.8 or more."""
    return near_duplicates.near_duplicate_classes(spark, table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with its source's size and target."""
    docs = table(spark, root, "documents").select("doc_id", "source", "text")
    plan = mixing.plan_mix(spark, docs, SOURCE_WEIGHTS, MIX_SHARE)
    return mixing.take_mix(docs, plan).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"), "copies")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return url_rules.judge_urls(table(spark, root, "pages"), SITES)


def line_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document, as the whole document is encoded."""
    return token_spans.token_counts(table(spark, root, "documents"), vocabulary_file("byte_bpe_50k.tiktoken"), token_spans.lines(F.col("text")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a third of the documents, by a hash of the id, is held out from training."""
    docs = table(spark, root, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    model = language.train_languages(docs.where("not held_out"))
    return language.predict_languages(docs, model, carry=["doc_id", "held_out"])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document, whether it fails the fixed rules, and whether it is kept."""
    docs = table(spark, root, "documents")
    trees = quality.train_quality(docs, table(spark, root, "labels"))
    return quality.judge_quality(docs, trees, carry=["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality_score")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Vocabulary pieces of every document, and the text that they decode to."""
    vocabulary = pieces.load_vocabulary(vocabulary_file("piece_bpe_32k.model"))
    return pieces.decode_texts(pieces.encode_texts(table(spark, root, "documents"), vocabulary, carry=["doc_id"]), vocabulary)


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to files, and tell from these each document's place, size and checksum."""
    path = work_dir(spark, "token-files")
    token_codes.write_token_files(table(spark, root, "documents"), vocabulary_file("word_bpe_49k.json"), path, end_id=1)
    return token_codes.token_file_digests(spark, path)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, their likeness, and the number of close documents."""
    return fingerprints.compare_edited(spark, table(spark, root, "documents"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every vector among 16, with squared distances summed over clusters, and a hash of each centroid."""
    clustered = centroids.cluster_vectors(spark, table(spark, root, "embeddings"))
    return clustered.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                            F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256"))


def document_merges(spark: SparkSession, root: str) -> DataFrame:
    """Number and hash of every document's byte-pair tokens, and a hash of the text that they decode to."""
    path = vocabulary_file("word_bpe_49k.json")
    decoded = merges.decode_texts(merges.encode_texts(table(spark, root, "documents"), path, carry=["doc_id"]), path)
    return decoded.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document in two vocabularies, the groups they form, and how common its linked ids are."""
    hashed = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    aligned = alignment.align_tokenizers(spark, table(spark, root, "documents"), vocabulary_file("byte_bpe_50k.json"),
                                         vocabulary_file("piece_bpe_32k.model"), keep=hashed)
    return aligned.withColumnRenamed("groups", "groups_sha256")
