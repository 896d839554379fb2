"""Approximate answers in bounded memory: distinct counts, heavy hitters, quantiles, samples.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``).  At
  ``lgConfigK`` 14 the relative standard error is about 0.8%, and small
  sets are held as exact lists of hashed coupons, so counts up to a few
  hundred come out exact after rounding.
* Heavy hitters use mergeable Misra-Gries summaries: each partition keeps
  at most ``k`` counters, summaries are merged by summing and cutting back
  to ``k``, and every estimate undercounts by at most ``total / (k + 1)``.
* Quantiles use Spark's ``percentile_approx`` (bounded rank error).
"""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.dates import event_day, in_days, in_trailing_days
from trendlake.functions.tags import METRICS
from trendlake.operators.activity import favorites
from trendlake.operators.feed import questions
from trendlake.operators.ranking import unpivot_metrics
from trendlake.operators.tag_stats import question_tag_rows
from trendlake.session import ensure_checkpoint_dir

HLL_LG_K = 14


def _estimate(values, lg_k: int = HLL_LG_K):
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(values, lg_k))).cast("double")


def approx_distinct_favoriters(votes: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct users favoriting each post."""
    fav = favorites(votes).where(F.col("_PostId").isNotNull() & F.col("_UserId").isNotNull())
    return fav.groupBy("_PostId").agg(_estimate(F.col("_UserId"), lg_k).alias("est_users"))


def approx_daily_active_posts(votes: DataFrame, comments: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct posts with any vote or comment, per day."""
    events = (votes.select("_PostId", event_day("_CreationDate").alias("date"))
              .unionByName(comments.select("_PostId", event_day("_CreationDate").alias("date")))
              .where(F.col("_PostId").isNotNull() & F.col("date").isNotNull()))
    return events.groupBy("date").agg(_estimate(F.col("_PostId"), lg_k).alias("est_posts"))


def _misra_gries(counters: int):
    """Per-partition Misra-Gries summary of weighted ``(item, weight)`` rows; the null item holds the partition's total."""
    def summarize(batches):
        summary, total = pd.Series(dtype="float64"), 0.0
        for batch in batches:
            total += batch["weight"].sum()
            counts = batch.groupby("item")["weight"].sum()
            summary = summary.add(counts, fill_value=0.0)
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"item": [*summary.index.astype(str), None], "weight": [*summary.values, total]})
    return summarize


def heavy_hitters(items: DataFrame, phi: float, eps: float) -> DataFrame:
    """Items whose weight may reach ``phi`` of the total, with estimates.

    ``items`` has ``item`` (string) and ``weight`` columns.  Every item with
    weight >= phi * total is returned, none below (phi - eps) * total, and
    each estimate is within eps * total of the true weight (from below).
    The input is read once; what is checkpointed has at most ``1 / eps`` rows a partition.
    """
    counters = math.ceil(1.0 / eps)
    ensure_checkpoint_dir(items.sparkSession)
    merged = (items.select("item", F.col("weight").cast("double"))
              .mapInPandas(_misra_gries(counters), "item string, weight double")
              .groupBy("item").agg(F.sum("weight").alias("weight")).checkpoint())
    totals, counts = merged.where(F.col("item").isNull()).collect(), merged.where(F.col("item").isNotNull())
    total = totals[0].weight if totals else 0.0
    beyond = counts.orderBy(F.col("weight").desc()).offset(counters).limit(1).collect()
    cut = beyond[0].weight if beyond else 0.0
    summary = counts.withColumn("weight", F.col("weight") - F.lit(cut)).where(F.col("weight") > 0)
    return summary.where(F.col("weight") >= (phi - eps) * total)


def approx_tag_heavy_hitters(votes: DataFrame, posts: DataFrame, as_of: dt.date,
                             phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Tags holding at least ``phi`` of the favorites in the 28 days to ``as_of``.

    Favorites are reduced per post first; each post's count is then credited
    to each of its question's tags as a weighted item.
    """
    per_post = (in_trailing_days(favorites(votes), as_of, 28).where(F.col("_PostId").isNotNull())
                .groupBy("_PostId").agg(F.count(F.lit(1)).alias("weight")))
    tags = question_tag_rows(posts).select(F.col("_Id").alias("_PostId"), F.col("tag").alias("item"))
    items = per_post.join(tags, "_PostId").select("item", "weight")
    return heavy_hitters(items, phi, eps).select(F.col("item").alias("tag"),
                                                 F.col("weight").alias("est_favorites"))


def approx_metric_quantiles(feed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each metric, exact n."""
    long = unpivot_metrics(feed)
    stats = long.groupBy("metric").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("metric_value", [0.5, 0.9, 0.99], accuracy).alias("_p"))
    names = feed.sparkSession.createDataFrame([(m,) for m in METRICS], "metric string")
    return names.join(stats, "metric", "left").select(
        "metric", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99"))


def sampled_feed_estimate(votes: DataFrame, posts: DataFrame, as_of: dt.date,
                          fraction: float = 0.1, seed: int = 11) -> DataFrame:
    """Favorite counts of active questions estimated from a sample of votes.

    Votes of the 28-day horizon are sampled (Bernoulli, ``fraction``) and
    each sampled favorite stands for ``1 / fraction`` favorites.  Reports
    questions with at least one sampled favorite.
    """
    recent = in_days(favorites(votes), as_of - dt.timedelta(days=27), as_of)
    sample = recent.where(F.col("_PostId").isNotNull()).sample(False, fraction, seed)
    day = event_day("_CreationDate")
    counts = sample.groupBy("_PostId").agg(
        F.count(F.when(day > F.date_sub(F.lit(as_of), 7), 1)).alias("s7"),
        F.count(F.when(day > F.date_sub(F.lit(as_of), 14), 1)).alias("s14"),
        F.count(F.lit(1)).alias("s28"))
    q = questions(posts).select(F.col("_Id").alias("_PostId"))
    scale = 1.0 / fraction
    return counts.join(q, "_PostId", "left_semi").select(
        "_PostId", F.col("s28").alias("sampled_favorites"),
        (F.col("s7") * scale).alias("est_favorites_7d"),
        (F.col("s14") * scale).alias("est_favorites_14d"),
        (F.col("s28") * scale).alias("est_favorites_28d"),
        F.lit(as_of).alias("date"))
