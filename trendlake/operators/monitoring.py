"""Monitoring reports over the event tables, the snapshot, the feed and requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.dates import event_day, in_days, in_trailing_days, parse_day
from trendlake.functions.tags import METRICS, is_valid_metric, query_tokens
from trendlake.operators.activity import favorites
from trendlake.operators.feed import backfill_activity, questions, trending_feed
from trendlake.operators.ranking import popular_posts, top_k, unpivot_metrics

UP, DOWN, BOUNTY_START = 2, 3, 8


def vote_type_daily(votes: DataFrame, vote_types: DataFrame) -> DataFrame:
    """Votes per day and type code, with the type's name (null if unknown).

    The lookup is joined after aggregation, so it meets one row per day and
    type rather than every vote.
    """
    daily = (votes.select(event_day("_CreationDate").alias("date"), F.col("_VoteTypeId").alias("vote_type_id"))
             .where(F.col("date").isNotNull())
             .groupBy("date", "vote_type_id").agg(F.count(F.lit(1)).alias("votes")))
    return (daily.join(vote_types.select("vote_type_id", "name"), "vote_type_id", "left")
            .select("date", "vote_type_id", "name", "votes"))


def bounty_totals(votes: DataFrame, as_of: dt.date) -> DataFrame:
    """Bounties started per post in the 28 days ending on ``as_of``."""
    starts = in_trailing_days(votes.where(F.col("_VoteTypeId") == BOUNTY_START), as_of, 28)
    return (starts.where(F.col("_PostId").isNotNull())
            .groupBy("_PostId").agg(F.count(F.lit(1)).alias("bounties"),
                                    F.sum("_BountyAmount").cast("bigint").alias("amount")))


def post_peak_day(votes: DataFrame) -> DataFrame:
    """Each post's day with the most favorites (earliest on ties), and its total."""
    daily = (favorites(votes).select("_PostId", event_day("_CreationDate").alias("day"))
             .where(F.col("_PostId").isNotNull() & F.col("day").isNotNull())
             .groupBy("_PostId", "day").agg(F.count(F.lit(1)).alias("n")))
    # Largest count first, then the earliest day: negate the day number.
    key = F.struct(F.col("n"), (-F.datediff(F.col("day"), F.lit(dt.date(1970, 1, 1)))).alias("neg_day"))
    return daily.groupBy("_PostId").agg(
        F.max_by("day", key).alias("peak_date"),
        F.max("n").alias("favorites"),
        F.sum("n").cast("bigint").alias("total"))


def daily_active_questions(votes: DataFrame, comments: DataFrame, posts: DataFrame,
                           start: dt.date, end: dt.date) -> DataFrame:
    """Per as-of date in range: feed size, rows with favorites, their 28-day favorites."""
    first, last = parse_day(start), parse_day(end)
    spark = votes.sparkSession
    act = backfill_activity(votes, comments, first, last)
    ids = questions(posts).select("_Id")
    feed = act.join(ids, act["_PostId"] == ids["_Id"])
    per_day = feed.groupBy("date").agg(
        F.count(F.lit(1)).alias("active_questions"),
        F.count("num_favorites_28d").alias("with_favorites"),
        F.coalesce(F.sum("num_favorites_28d"), F.lit(0)).cast("bigint").alias("favorites_28d"))
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"))
    if last < first:
        days = days.where(F.lit(False))
    return (days.join(per_day, "date", "left")
            .select("date",
                    F.coalesce("active_questions", F.lit(0)).cast("bigint").alias("active_questions"),
                    F.coalesce("with_favorites", F.lit(0)).cast("bigint").alias("with_favorites"),
                    F.coalesce("favorites_28d", F.lit(0)).cast("bigint").alias("favorites_28d")))


def _all_metrics(spark) -> DataFrame:
    return spark.createDataFrame([(m,) for m in METRICS], "metric string")


def feed_metric_percentiles(feed: DataFrame) -> DataFrame:
    """Exact n, min, p50, p90 and max of each metric's non-null values.

    A percentile p is the smallest value v with at least p of the values
    <= v.  Values are first counted per metric and distinct value, so the
    ordered pass runs over distinct values only.
    """
    counts = unpivot_metrics(feed).groupBy("metric", "metric_value").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("metric").orderBy("metric_value")
    cum = (counts.withColumn("cum", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("n", F.sum("c").over(Window.partitionBy("metric"))))
    stats = cum.groupBy("metric").agg(
        F.first("n").alias("n"),
        F.min("metric_value").alias("min"),
        F.min(F.when(F.col("cum") * 10 >= F.col("n") * 5, F.col("metric_value"))).alias("p50"),
        F.min(F.when(F.col("cum") * 10 >= F.col("n") * 9, F.col("metric_value"))).alias("p90"),
        F.max("metric_value").alias("max"))
    return (_all_metrics(feed.sparkSession).join(stats, "metric", "left")
            .select("metric", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    "min", "p50", "p90", "max"))


def hot_post_share(votes: DataFrame) -> DataFrame:
    """Per day, the most-voted post (smallest id on ties) and its share of votes."""
    per_post = (votes.select(event_day("_CreationDate").alias("date"), "_PostId")
                .where(F.col("date").isNotNull() & F.col("_PostId").isNotNull())
                .groupBy("date", "_PostId").agg(F.count(F.lit(1)).alias("n")))
    key = F.struct(F.col("n"), (-F.col("_PostId")).alias("neg_id"))
    per_day = per_post.groupBy("date").agg(
        F.max_by("_PostId", key).alias("top_post"),
        F.max("n").alias("top_votes"),
        F.sum("n").cast("bigint").alias("all_votes"))
    return per_day.withColumn("share", F.col("top_votes") / F.col("all_votes"))


def comment_author_activity(comments: DataFrame, as_of: dt.date) -> DataFrame:
    """Per author, distinct comments in 28 days, distinct posts and summed score.

    Authors are user ids; comments without one are grouped by the display
    name as stored (both null form one group).
    """
    recent = in_trailing_days(comments, as_of, 28).where(F.col("_CreationDate").isNotNull())
    one_per_id = recent.groupBy("_Id").agg(
        F.first("_UserId").alias("_UserId"), F.first("_UserDisplayName").alias("_name"),
        F.first("_PostId").alias("_PostId"), F.first("_Score").alias("_Score"))
    author = one_per_id.withColumn(
        "_UserDisplayName", F.when(F.col("_UserId").isNull(), F.col("_name")))
    return author.groupBy("_UserId", "_UserDisplayName").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct("_PostId").alias("distinct_posts"),
        F.sum("_Score").cast("bigint").alias("score"))


def user_favorite_counts(votes: DataFrame) -> DataFrame:
    """Per user: distinct favorite votes, distinct posts, first and last day."""
    fav = favorites(votes).where(F.col("_UserId").isNotNull())
    one_per_id = fav.groupBy("_Id").agg(
        F.first("_UserId").alias("_UserId"), F.first("_PostId").alias("_PostId"),
        F.first("_CreationDate").alias("_CreationDate"))
    return one_per_id.groupBy("_UserId").agg(
        F.count(F.lit(1)).alias("favorites"),
        F.count_distinct("_PostId").alias("distinct_posts"),
        F.min(event_day("_CreationDate")).alias("first_day"),
        F.max(event_day("_CreationDate")).alias("last_day"))


def accepted_answer_latency(posts: DataFrame) -> DataFrame:
    """Whole minutes from each question to its accepted answer (toward zero)."""
    q = questions(posts).where(F.col("_AcceptedAnswerId").isNotNull()).select(
        "_Id", F.col("_AcceptedAnswerId").alias("answer_id"), F.col("_CreationDate").alias("_asked"))
    a = posts.select(F.col("_Id").alias("answer_id"), F.col("_CreationDate").alias("_answered"))
    return q.join(a, "answer_id").select(
        "_Id", "answer_id",
        F.expr("timestampdiff(MINUTE, _asked, _answered)").cast("bigint").alias("minutes"))


def question_thread_activity(votes: DataFrame, comments: DataFrame, posts: DataFrame,
                             as_of: dt.date) -> DataFrame:
    """Comments and up-votes over 28 days on each question and all its answers.

    Events are counted per post first, then mapped to their thread through
    the snapshot and summed per question.
    """
    com = (in_trailing_days(comments, as_of, 28).where(F.col("_PostId").isNotNull())
           .select("_PostId", F.lit(1).alias("c"), F.lit(0).alias("u")))
    up = (in_trailing_days(votes.where(F.col("_VoteTypeId") == UP), as_of, 28)
          .where(F.col("_PostId").isNotNull())
          .select("_PostId", F.lit(0).alias("c"), F.lit(1).alias("u")))
    per_post = com.unionByName(up).groupBy("_PostId").agg(
        F.sum("c").alias("c"), F.sum("u").alias("u"))
    own = questions(posts).select(F.col("_Id").alias("_PostId"), F.col("_Id").alias("thread"),
                                  F.lit(False).alias("is_answer"))
    children = posts.where(F.col("_ParentId").isNotNull()).select(
        F.col("_Id").alias("_PostId"), F.col("_ParentId").alias("thread"), F.lit(True).alias("is_answer"))
    members = own.unionByName(children)
    threads = per_post.join(members, "_PostId")
    q_ids = questions(posts).select(F.col("_Id").alias("thread"))
    sums = threads.join(q_ids, "thread").groupBy("thread").agg(
        F.sum("c").cast("bigint").alias("thread_comments"),
        F.sum("u").cast("bigint").alias("thread_upvotes"),
        F.sum(F.when(F.col("is_answer"), F.col("c")).otherwise(0)).cast("bigint").alias("answer_comments"),
        F.sum(F.when(F.col("is_answer"), F.col("u")).otherwise(0)).cast("bigint").alias("answer_upvotes"))
    return (sums.where((F.col("thread_comments") + F.col("thread_upvotes")) > 0)
            .select(F.col("thread").alias("_PostId"), "thread_comments", "thread_upvotes",
                    "answer_comments", "answer_upvotes", F.lit(as_of).alias("date")))


def request_metric_mix(requests: DataFrame) -> DataFrame:
    """Requests per submission day and metric text, and how many had no tokens."""
    return requests.groupBy(F.to_date("submitted_at").alias("date"), "metric").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.size(query_tokens("tag_text")) == 0, 1)).alias("blank_text"))


def rising_questions(votes: DataFrame, posts: DataFrame, as_of: dt.date, k: int = 20) -> DataFrame:
    """Questions ranked by favorites this week minus the week before (growth > 0)."""
    recent = in_days(favorites(votes), as_of - dt.timedelta(days=13), as_of)
    this_week = event_day("_CreationDate") > F.date_sub(F.lit(as_of), 7)
    weekly = (recent.where(F.col("_PostId").isNotNull())
              .groupBy("_PostId").agg(F.count(F.when(this_week, 1)).alias("this_week"),
                                      F.count(F.when(~this_week, 1)).alias("last_week")))
    grown = (weekly.withColumn("growth", F.col("this_week") - F.col("last_week"))
             .where(F.col("growth") > 0)
             .join(questions(posts).select(F.col("_Id").alias("_PostId")), "_PostId", "left_semi"))
    ranked = top_k(grown, "growth", k)
    return ranked.select(F.col("rank").cast("int"), "_PostId", "this_week", "last_week", "growth")


def unanswered_trending(votes: DataFrame, comments: DataFrame, posts: DataFrame,
                        as_of: dt.date, k: int = 10) -> DataFrame:
    """Most-favorited feed questions with no accepted answer and no answers."""
    open_questions = posts.where(
        F.col("_AcceptedAnswerId").isNull()
        & (F.col("_AnswerCount").isNull() | (F.col("_AnswerCount") == 0)))
    feed = trending_feed(votes, comments, open_questions, as_of).where(F.col("num_favorites_28d").isNotNull())
    order = [F.col("num_favorites_28d").desc(), F.col("num_comments_28d").desc_nulls_last(),
             F.col("_PostId").asc()]
    top = feed.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "_PostId", "_Title", "num_favorites_28d", "num_comments_28d", "tags")


def feed_rank_changes(feed_before: DataFrame, feed_after: DataFrame, metric: str, k: int = 10) -> DataFrame:
    """Which questions entered, left or stayed in the unfiltered top k of a metric."""
    a = popular_posts(feed_before, "", metric, k).select("_PostId", F.col("rank").alias("rank_before"))
    b = popular_posts(feed_after, "", metric, k).select("_PostId", F.col("rank").alias("rank_after"))
    both = a.join(b, "_PostId", "full")
    status = (F.when(F.col("rank_before").isNull(), "entered")
              .when(F.col("rank_after").isNull(), "left").otherwise("stayed"))
    return both.select("_PostId", F.col("rank_before").cast("int"), F.col("rank_after").cast("int"),
                       status.alias("status"))


def feed_churn(votes: DataFrame, comments: DataFrame, posts: DataFrame,
               start: dt.date, end: dt.date) -> DataFrame:
    """Per as-of date: feed size and the questions that entered, left or stayed.

    A question enters on date a when it is in the feed of a but not of the
    day before, and leaves when it was in the feed of the day before but
    not of a.  Feed membership for the whole range (plus the day before it)
    comes from one backfill job; each date is compared with the previous
    one by a join on the shifted date.
    """
    first, last = parse_day(start), parse_day(end)
    spark = votes.sparkSession
    act = backfill_activity(votes, comments, first - dt.timedelta(days=1), last)
    members = act.join(questions(posts).select(F.col("_Id").alias("_PostId")), "_PostId").select("_PostId", "date")
    today = members.where(F.col("date") >= F.lit(first)).withColumn("_today", F.lit(True))
    before = (members.where(F.col("date") < F.lit(last))
              .select("_PostId", F.date_add("date", 1).alias("date"), F.lit(True).alias("_before")))
    both = today.join(before, ["_PostId", "date"], "full")
    per_day = both.groupBy("date").agg(
        F.count("_today").alias("feed_rows"),
        F.count(F.when(F.col("_today") & F.col("_before").isNull(), 1)).alias("entered"),
        F.count(F.when(F.col("_before") & F.col("_today").isNull(), 1)).alias("left"),
        F.count(F.when(F.col("_today") & F.col("_before"), 1)).alias("stayed"))
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"))
    if last < first:
        days = days.where(F.lit(False))
    return days.join(per_day, "date", "left").select(
        "date", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("feed_rows", "entered", "left", "stayed")])


def request_coverage(answers: DataFrame, requests: DataFrame, k: int = 10) -> DataFrame:
    """Per submission day and valid metric: requests, those answered, those with a full k rows.

    ``answers`` has a row per request and answer, as ``ranking.answer_ranks`` gives;
    requests with an invalid metric are left to ``rejected_requests``.
    """
    sizes = answers.groupBy("request_id").agg(F.count(F.lit(1)).alias("_rows"))
    valid = requests.where(is_valid_metric("metric")).select("request_id", "submitted_at", "metric")
    joined = valid.join(sizes, "request_id", "left")
    return joined.groupBy(F.to_date("submitted_at").alias("date"), "metric").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("_rows").alias("answered"),
        F.count(F.when(F.col("_rows") >= k, 1)).alias("full"))
