"""From raw documents to training tokens: five stages, each over all rows the one before kept.

Every stage takes (spark, docs, folder) and returns documents; its result is written
before the next one reads it. `folder` holds the labelled rows that the quality rules
learn from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.llm import byte_pairs, mixing, near_copies, quality, repeated_lines
from docketflow.llm.staging import read_corpus, stage


# Documents that share this much of their shingles are copies of each other in training data.
COPY_PERCENT = 80


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    model = quality.train(docs, read_corpus(spark, folder, "labels"))
    judged = quality.judge(docs.select(F.struct("*").alias("document"), "text"), model, keep=["document"])
    return judged.where("kept").select("document.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the runs of lines that earlier documents have; one left without any word goes."""
    cut = repeated_lines.remove_repeated_lines(docs)
    cut = cut.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies, the one of least doc_id; a row stored twice stays once."""
    copies = near_copies.near_copies(docs, COPY_PERCENT).where("NOT kept").select("doc_id").distinct()
    rest = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = rest.join(repeated, "doc_id", "left_semi").select(*docs.columns).distinct()
    return rest.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that their sources reach the target weights, in training order."""
    return mixing.mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with `token_ids`, their number, and the text as decoded from them."""
    vocabulary = byte_pairs.Vocabulary.load(byte_pairs.vocabulary_path())
    decoded = byte_pairs.encode_and_decode(docs, vocabulary)
    return decoded.withColumn("n_tokens", F.expr("cast(octet_length(token_ids) div 4 as long)"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", cut_repeated_lines),
    ("near-copy dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of `folder`."""
    docs = read_corpus(spark, folder)
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), name.replace(" ", "-"))
    return docs
