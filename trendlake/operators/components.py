"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.session import ensure_checkpoint_dir


def linked_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the least node it can reach.

    ``links`` has two columns of one orderable type, in any direction and with
    any repeats; links to null or to the node itself say nothing.  Returns
    ``node, component`` for every node with a link.

    Each round re-hangs neighbours: first every node's larger neighbours onto
    the least node near it, then every node and its smaller neighbours onto the
    least of those.  Distances shrink by a factor each round, so a chain of a
    million nodes needs some twenty rounds.  It stops when nothing changes.
    Minima are combined before each shuffle, so a hub costs one row per task.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = (links.where(a.isNotNull() & b.isNotNull() & (a != b))
             .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct().checkpoint())
    before = None
    while (now := _content(links)) != before:
        before = now
        links = _small_star(_large_star(links)).checkpoint()
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)


def _content(links: DataFrame) -> tuple:
    """Count and order-free digest of the links, to see whether they changed."""
    digest = F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), digest).first())


def _large_star(links: DataFrame) -> DataFrame:
    near = (links.select(F.col("hi").alias("node"), F.col("lo").alias("near"))
            .unionByName(links.select(F.col("lo").alias("node"), F.col("hi").alias("near"))))
    least = near.groupBy("node").agg(F.min("near").alias("least"))
    return (near.join(least, "node").where(F.col("near") > F.col("node"))
            .select(F.col("near").alias("hi"), F.least("node", "least").alias("lo")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("hi").agg(F.min("lo").alias("least"))
    rest = links.join(least, "hi").where(F.col("lo") != F.col("least")).select(F.col("lo").alias("hi"), "least")
    return least.unionByName(rest).distinct().withColumnRenamed("least", "lo")
