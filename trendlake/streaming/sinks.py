"""Batch-partitioned sinks and helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

BATCH = "_batch"


def write_batch(df: DataFrame, path: str, batch_id: int, partitions: tuple[str, ...] = ()) -> None:
    """Store one micro-batch's rows, replacing what an earlier try of it wrote."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH, *partitions).parquet(path))


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, from the checkpoint, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def file_stream(spark: SparkSession, path: str, schema, files_per_batch: int = 1) -> DataFrame:
    """A stream over the Parquet files arriving in folder ``path``."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def latest_counts(spark: SparkSession, path: str, keys: list[str], count: str) -> DataFrame:
    """The running count of every key after the last micro-batch stored by ``write_batch``.

    A batch stores the totals that it changed and never touches older folders, so
    a stop in the middle loses nothing that a replay doesn't write again.
    Counts only grow, so the greatest total of a key is its latest.
    """
    return spark.read.parquet(path).groupBy(*keys).agg(F.max(count).alias(count))
