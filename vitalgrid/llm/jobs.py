"""Runnable corpus jobs: each reads whole tables from a folder and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalgrid.llm import (decontamination, exact_dedup, filter_audit, language_id, near_dedup, ngram_model, packing, quality,
                           secret_scan, sharding, subwords, toxicity)
from vitalgrid.llm.tables import read, read_stream


def quality_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether its language and source's norm keeps it."""
    return quality.flag_outliers(read(spark, tables_dir, "documents"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    return exact_dedup.copy_groups(read(spark, tables_dir, "documents"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into 24 shards of equal row counts, copies side by side."""
    placed = sharding.assign_shards(read(spark, tables_dir, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its class of near copies and whether it is the one that stays."""
    return near_dedup.near_classes(read(spark, tables_dir, "documents")).drop("text_hash")


def tokenize_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the decoded text."""
    return subwords.encode_decode(read(spark, tables_dir, "documents"))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 2048 tokens."""
    return packing.pack_documents(read(spark, tables_dir, "documents"), length=2048)


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out from learning."""
    return language_id.identify(read(spark, tables_dir, "documents"), folds=5, fold=0)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out from learning."""
    return toxicity.score_toxicity(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"),
                                   folds=4, fold=2)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    return ngram_model.score_texts(read(spark, tables_dir, "documents"), folds=10, fold=0)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern and the places of all findings."""
    return secret_scan.find_secrets(read(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words stand in benchmark items, and in which items."""
    return decontamination.flag_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove per source, at every place of every order."""
    return filter_audit.audit_filters(read_stream(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
