"""The corpus operators applied to whole tables of a folder, with the settings used in production.

Each function takes a session and a folder with `documents`, `labels` and
`embeddings`, and returns one row per document or result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.llm import (
    byte_pairs,
    languages,
    licences,
    mixing,
    near_copies,
    neighbours,
    personal_data,
    quality,
    repeated_lines,
    shards,
    source_divergence,
    token_alignment,
)
from docketflow.llm.staging import read_corpus


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many e-mail, IP, card and phone spans the strict patterns find, their digest, and all spans."""
    docs = read_corpus(spark, folder).select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.train(spark))
    counts = [_count_kind(k).alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS)]
    digest = F.sha2(personal_data.written("base_spans"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, personal_data.written("spans").alias("spans"))


def _count_kind(kind: int) -> F.Column:
    return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the predicted language, learned from four fifths of the documents, and its lead."""
    docs = read_corpus(spark, folder).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    dictionaries = languages.learn_dictionaries(docs.where(~held_out))
    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    return languages.identify_languages(rows, dictionaries)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with later repeats of runs of lines removed from their texts."""
    return repeated_lines.remove_repeated_lines(read_corpus(spark, folder))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number of tokens, and digests of the token ids and of the text decoded from them."""
    vocabulary = byte_pairs.Vocabulary.load(byte_pairs.vocabulary_path())
    decoded = byte_pairs.encode_and_decode(read_corpus(spark, folder).select("doc_id", "text"), vocabulary)
    return decoded.select(
        "doc_id",
        F.expr("cast(octet_length(token_ids) div 4 as long)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its words, its source's words and target, the words the mix takes, and the shards they go to."""
    plan = mixing.mix_plan(read_corpus(spark, folder))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select("doc_id", "size", "source_size", "target", taken, "source", "shards")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    return neighbours.nearest(read_corpus(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its bytes, the shard it belongs to and that shard's bytes."""
    return shards.assign_shards(read_corpus(spark, folder))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its shingles, the least doc_id of its class of near copies, and whether it is that document."""
    return near_copies.near_copies(read_corpus(spark, folder))


def quality_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the text statistics, the classifier's probability, and whether it stays."""
    docs = read_corpus(spark, folder).select("doc_id", "text")
    return quality.judge(docs, quality.train(docs, read_corpus(spark, folder, "labels")), keep=["doc_id"])


def licence_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the licence statements found in it: line, family, probability and template similarity."""
    docs = read_corpus(spark, folder).select("doc_id", "text")
    return licences.scan(docs, licences.train(docs), keep=["doc_id"])


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how the tokens of two tokenizers group and link, and how common its links are in the corpus."""
    docs = read_corpus(spark, folder).select("doc_id", "text")
    aligned = token_alignment.align_tokens(docs, token_alignment.load_aligner())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest)


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per source of a language, how far its words are from every other source's, and the words it uses more than the language."""
    return source_divergence.compare_sources(read_corpus(spark, folder))
