"""Loading the dump's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("posts", "votes", "comments", "dump_lines", "archive_pages",
          "feed_requests", "vote_types", "topic_questions", "topic_favorites")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read one Parquet table; any Hadoop URI works (file, hdfs, s3a)."""
    return spark.read.parquet(path)


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``."""
    return read_table(spark, f"{base.rstrip('/')}/{name}.parquet")
