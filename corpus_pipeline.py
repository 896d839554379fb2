"""From raw documents to encoded training text, in five stages.

Each stage takes (spark, docs, base), where ``base`` is the folder of tables, and
returns the documents it keeps, with the columns of ``documents``; the last
adds their piece ids.  ``run`` applies the stages in order and stores what each returns,
so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm import decontamination, piece_codec, quality_rules, secret_scans, simhash
from trendlake.llm.queries import tokenizer_path
from trendlake.session import run_dir
from trendlake.tables import load


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with ``_key``, which tells them apart even if their ids are null or repeated."""
    return docs.withColumn("_key", F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.coalesce("source", F.lit("")), "text"))


def _by_key(docs: DataFrame) -> DataFrame:
    """Keyed documents with the key in place of the id."""
    return docs.withColumn("doc_id", F.col("_key")).drop("_key")


def good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leave out documents that the quality rules reject, but not the first of many near copies.

    A null text has no words and goes; null and repeated ids are judged by their own text.
    """
    keyed = _keyed(docs)
    kept = quality_rules.judge_documents(_by_key(keyed), keep_first=True).where("kept").select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(kept, "_key", "left_semi").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id; one without an id only if none has any."""
    keyed = _keyed(docs)
    groups = simhash.near_duplicate_groups(_by_key(keyed), shingle_words=3, radius=3).select(F.col("doc_id").alias("_key"), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("_key"))
    first = (keyed.select("_key", "doc_id").distinct().join(groups, "_key")
             .groupBy("component_id").agg(F.min(order).alias("first")).select(F.col("first._key").alias("_key")))
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leave out documents that hold an item of the benchmark; null texts hold none, and each repeated row is judged alike."""
    return decontamination.without_benchmarks(docs, load(spark, base, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep all documents, null texts and repeated rows included, with secrets in their texts replaced."""
    clean = secret_scans.redact_secrets(docs, secret_scans.scan_secrets(docs))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encoded(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Add the piece ids of every text; a null text has none."""
    return piece_codec.encode_texts(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("secret scan", without_secrets),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs, folder = load(spark, base, "documents"), run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
