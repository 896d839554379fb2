"""Tag analytics over questions, favorites and the feed.

A question's tags are the distinct non-empty elements of its parsed
``_Tags`` (positional rule, case-sensitive as stored).  Favorite counts are
aggregated per post before tags are attached, so the fan-out to tags
happens on the reduced table, never on raw vote rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.dates import event_day, in_days
from trendlake.functions.tags import distinct_tags, parse_tags, query_tokens
from trendlake.operators.activity import favorites
from trendlake.operators.feed import questions


def question_tags(posts: DataFrame) -> DataFrame:
    """Every post's parsed tag list and its length (null for null tags)."""
    tags = parse_tags("_Tags")
    return posts.select("_Id", tags.alias("tags"),
                        F.when(F.col("_Tags").isNotNull(), F.size(tags)).cast("int").alias("n_tags"))


def question_tag_rows(posts: DataFrame) -> DataFrame:
    """One row per question and distinct non-empty tag: ``_Id, tag``."""
    return questions(posts).select("_Id", F.explode(distinct_tags(parse_tags("_Tags"))).alias("tag"))


def daily_post_favorites(votes: DataFrame, first: dt.date | None = None,
                         last: dt.date | None = None) -> DataFrame:
    """Favorites per post and day (``_PostId, date, favorites``), duplicates counted."""
    fav = favorites(votes)
    if first is not None and last is not None:
        fav = in_days(fav, first, last)
    fav = fav.select("_PostId", event_day("_CreationDate").alias("date"))
    return (fav.where(F.col("_PostId").isNotNull() & F.col("date").isNotNull())
            .groupBy("_PostId", "date").agg(F.count(F.lit(1)).alias("favorites")))


def tag_daily_favorites(votes: DataFrame, posts: DataFrame,
                        first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Favorites per tag and day: each favorite counts once per tag of its question."""
    daily = daily_post_favorites(votes, first, last)
    tagged = daily.join(question_tag_rows(posts), daily["_PostId"] == F.col("_Id"))
    return tagged.groupBy("tag", "date").agg(F.sum("favorites").cast("bigint").alias("favorites"))


def tag_trend_rising(votes: DataFrame, posts: DataFrame, as_of: dt.date, k: int = 20) -> DataFrame:
    """Tags ranked by favorites this week minus the week before (growth > 0)."""
    daily = tag_daily_favorites(votes, posts, as_of - dt.timedelta(days=13), as_of)
    this_week = F.col("date") > F.date_sub(F.lit(as_of), 7)
    weekly = daily.groupBy("tag").agg(
        F.sum(F.when(this_week, F.col("favorites")).otherwise(0)).cast("bigint").alias("this_week"),
        F.sum(F.when(~this_week, F.col("favorites")).otherwise(0)).cast("bigint").alias("last_week"))
    grown = weekly.withColumn("growth", F.col("this_week") - F.col("last_week")).where(F.col("growth") > 0)
    order = [F.col("growth").desc(), F.col("tag").asc()]
    top = grown.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "tag", "this_week", "last_week", "growth")


def tag_cooccurrence(posts: DataFrame) -> DataFrame:
    """Questions per unordered pair of distinct tags carried together.

    The pairs of one question come from its own short tag list; the counts
    are summed with partial aggregation, so a very common pair is combined
    on each partition before the shuffle.
    """
    tags = questions(posts).select(F.array_sort(distinct_tags(parse_tags("_Tags"))).alias("t"))
    pairs = tags.where(F.size("t") >= 2).select(
        F.explode(F.flatten(F.transform(
            "t", lambda a, i: F.transform(
                F.slice("t", i + 2, F.greatest(F.size("t") - i - 1, F.lit(1))),
                lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))).alias("p"))
    pairs = pairs.where(F.col("p.tag_a") < F.col("p.tag_b"))
    return pairs.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")).agg(
        F.count(F.lit(1)).alias("questions"))


def related_tags(cooccurrence: DataFrame, k: int = 5) -> DataFrame:
    """For every tag, its k most frequent companions."""
    both = (cooccurrence.select(F.col("tag_a").alias("tag"), F.col("tag_b").alias("related_tag"), "questions")
            .unionByName(cooccurrence.select(F.col("tag_b").alias("tag"), F.col("tag_a").alias("related_tag"),
                                             "questions")))
    w = Window.partitionBy("tag").orderBy(F.col("questions").desc(), F.col("related_tag").asc())
    return (both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("tag", F.col("rank").cast("int"), "related_tag", "questions"))


def tag_summary(posts: DataFrame, feed: DataFrame) -> DataFrame:
    """Per tag: questions carrying it, those in the feed, and their 28-day activity."""
    rows = question_tag_rows(posts)
    active = feed.select(F.col("_PostId").alias("_Id"), "num_favorites_28d", "num_comments_28d",
                         F.lit(1).alias("_active"))
    joined = rows.join(active, "_Id", "left")
    return joined.groupBy("tag").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count("_active").alias("active_questions"),
        F.coalesce(F.sum("num_favorites_28d"), F.lit(0)).cast("bigint").alias("favorites_28d"),
        F.coalesce(F.sum("num_comments_28d"), F.lit(0)).cast("bigint").alias("comments_28d"))


def request_tag_demand(requests: DataFrame, posts: DataFrame) -> DataFrame:
    """How many requests ask for each token, and whether some question carries it."""
    asked = (requests.select("request_id", F.explode(F.array_distinct(query_tokens("tag_text"))).alias("token"))
             .groupBy("token").agg(F.count(F.lit(1)).alias("requests")))
    known = question_tag_rows(posts).select(F.col("tag").alias("token")).distinct().withColumn("_known", F.lit(True))
    return (asked.join(known, "token", "left")
            .select("token", "requests", F.coalesce(F.col("_known"), F.lit(False)).alias("known")))
