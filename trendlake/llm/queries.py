"""The operators of this package applied to a folder of tables, with the parameters that production uses."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm import (decontamination, filter_audit, piece_codec, quality_rules, secret_scans, sharding, simhash,
                           spelling_variants, suffix_sort, suffix_trees, token_counts, token_files, url_filters)
from trendlake.session import run_dir
from trendlake.tables import load

#: Rules for fetched pages: host, start of the path, verdict.
URL_RULES = """VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
                      ('net', '/es/', 'block'), ('net', '/fr/', 'block') AS rules(host, path, verdict)"""
END_OF_TEXT_ID = 1
CONTEXT_TOKENS = 1024


def tokenizer_path(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stored_token_ids(spark: SparkSession, base: str) -> DataFrame:
    """Encode all documents into token files; where each one's ids stand in them, and a checksum of these."""
    path = run_dir(spark, "token-files")
    token_files.write_token_files(load(spark, base, "documents"), path, tokenizer_path("word_bpe_49k.json"), END_OF_TEXT_ID)
    return token_files.token_file_digests(spark, path)


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the model's context."""
    counts = token_counts.token_counts(load(spark, base, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Which rule decides about each fetched page's URL, and how."""
    judged = url_filters.judge_urls(load(spark, base, "pages").select("page_id", "url"), spark.sql(f"SELECT * FROM {URL_RULES}"))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Group of near-duplicates that every document belongs to."""
    return simhash.near_duplicate_groups(load(spark, base, "documents"), shingle_words=3, radius=3)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Measures of every document's text, and whether it is worth keeping."""
    return quality_rules.judge_documents(load(spark, base, "documents"))


def repeated_passages_removed(spark: SparkSession, base: str) -> DataFrame:
    """Every document without passages of 35 words that occur elsewhere."""
    cut = suffix_trees.remove_repeated_passages(load(spark, base, "documents"), window=35)
    return cut.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", "kept_sha256")


def repeated_bytes_removed(spark: SparkSession, base: str) -> DataFrame:
    """Every document without strings of 200 bytes that occur elsewhere."""
    cut = suffix_sort.remove_repeated_bytes(load(spark, base, "documents"), window=200)
    return cut.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", "kept_sha256")


def piece_ids(spark: SparkSession, base: str) -> DataFrame:
    """Piece ids of every document, and the text that they decode to."""
    docs = load(spark, base, "documents").select("doc_id", "text")
    return piece_codec.encode_texts(docs, tokenizer_path("piece_bpe_32k.model"), decoded="decoded").drop("text")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items that stand in documents, with the number of edits."""
    found = decontamination.find_items(load(spark, base, "documents"), load(spark, base, "benchmark"))
    return found.select("doc_id", "item_id", "edits")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Everything in documents that looks like a secret, and whether it is one."""
    return secret_scans.scan_secrets(load(spark, base, "documents")).drop("text_hash")


def spelling_forms(spark: SparkSession, base: str) -> DataFrame:
    """Every word of the documents, with the common form it may be a variant of."""
    return spelling_variants.spelling_variants(load(spark, base, "documents"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shard of every document and its place there; shards hold near equal bytes."""
    docs = load(spark, base, "documents").select("doc_id", "text")
    return sharding.assign_shards(docs, shards=40).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """What each quality filter removes at each step of every order, by source."""
    return filter_audit.audit_filters(load(spark, base, "documents"), load(spark, base, "labels"))
