"""Jobs that apply the text operators to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm import hard_negatives, hidden_markov, language_id, merge_dropout, minhash_join, multi_index, packing, quality, shingle_join, toxicity, warc, whitening
from plinth.session import scratch_path
from plinth.sources.tables import read_table


def fold(folds: int) -> Column:
    """A document's fold, from 0: the CRC-32 of its id as text, modulo ``folds`` (null id: 0)."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(folds))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token pieces and their places in training sequences of 2048 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read_table(spark, data_dir, "documents"), path).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language by profiles learned from three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents")
    profiles = language_id.train_profiles(docs.where(fold(4) != 2))
    found = language_id.identify(docs, profiles)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of texts that share nine tenths of their three-word shingles."""
    return shingle_join.similar_documents(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, and whether it is good enough to keep, learned without labels."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score(docs.select("doc_id", "text"), quality.train_scorer(docs)).drop("text")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity by a network trained on four fifths of the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(fold(5) != 0)
    return toxicity.score(docs, toxicity.train_network(docs, labels)).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings, by cosine, of every fiftieth one."""
    return multi_index.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and return what their records say when read back."""
    folder = scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder, payloads=False).drop("url", "payload")


def dropout_encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's piece ids under merge-dropout, and whether they decode to its text."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return merge_dropout.encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), path).select(
        "doc_id", F.size("ids").alias("n_tokens"), "ids", "restored")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability by a model trained on nine tenths of the documents."""
    scored = hidden_markov.score(read_table(spark, data_dir, "documents"), fold(10) != 0)
    return scored.select("doc_id", (fold(10) == 0).alias("held_out"), *scored.columns[1:])


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of texts that share four fifths of their four-word shingles, and whether it is kept."""
    found = minhash_join.near_duplicates(read_table(spark, data_dir, "documents"), size=4, percent=80)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's four strongest components, whitened over the distinct embeddings.

    ``deviation`` is null where it doesn't fit 64 bits.
    """
    found = whitening.whiten(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS long)"))


def hard_negative_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding; every seventh one counts under the next label."""
    vectors = read_table(spark, data_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(vectors.withColumn("label", label), F.col("vec_id") % 50 == 0)
