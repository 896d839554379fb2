"""The trending feed: recently active questions with counts and parsed tags.

Feed columns, in order: ``_PostId, _Title, _Body, num_comments_7d/14d/28d,
num_favorites_7d/14d/28d, total_comments, total_votes, tags, date``.

``total_comments`` and ``total_votes`` are the snapshot's ``_CommentCount``
and ``_FavoriteCount`` whatever the as-of date, so a backfilled feed shows
dump-time totals on every date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.dates import HORIZONS, event_day, in_days, parse_day
from trendlake.functions.tags import parse_tags
from trendlake.operators.activity import activity_counts, favorites

QUESTION = 1

FEED_COLUMNS = (
    "_PostId", "_Title", "_Body",
    "num_comments_7d", "num_comments_14d", "num_comments_28d",
    "num_favorites_7d", "num_favorites_14d", "num_favorites_28d",
    "total_comments", "total_votes", "tags", "date",
)

COUNT_COLUMNS = FEED_COLUMNS[3:9]


def questions(posts: DataFrame, post_type: int = QUESTION) -> DataFrame:
    """Keep question posts."""
    return posts.where(F.col("_PostTypeId") == post_type)


def attach_questions(activity: DataFrame, posts: DataFrame) -> DataFrame:
    """Inner join of per-post activity to question details.

    Drops activity on unknown posts, null ids and non-questions (it is not
    credited to a parent).  Only the columns the feed needs are read from
    posts.  The activity side is already hash-partitioned by ``_PostId`` from
    its aggregation, so a sort-merge join shuffles only posts; Spark
    broadcasts a side instead only when its estimated or measured size is
    under the broadcast threshold.  Posts is never forced into a broadcast:
    it carries ``_Body`` and grows with the dump.
    """
    q = questions(posts).select(
        F.col("_Id"), "_Title", "_Body", "_CommentCount", "_FavoriteCount", "_Tags")
    return activity.join(q, activity["_PostId"] == q["_Id"], "inner")


def project_feed(joined: DataFrame) -> DataFrame:
    """Select, rename and order the thirteen feed columns."""
    return joined.select(
        "_PostId", "_Title", "_Body", *COUNT_COLUMNS,
        F.col("_CommentCount").alias("total_comments"),
        F.col("_FavoriteCount").alias("total_votes"),
        parse_tags("_Tags").alias("tags"),
        F.col("date"),
    )


def trending_feed(votes: DataFrame, comments: DataFrame, posts: DataFrame,
                  as_of: str | dt.date) -> DataFrame:
    """The feed for one as-of date: one row per question active in 28 days."""
    day = parse_day(as_of)
    return project_feed(attach_questions(activity_counts(votes, comments, day), posts))


def daily_activity(votes: DataFrame, comments: DataFrame,
                   first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Favorites and comments per post and event day, within ``[first, last]`` if given."""
    fav, com = favorites(votes), comments
    if first is not None:
        fav, com = in_days(fav, first, last), in_days(com, first, last)
    fav = fav.select("_PostId", event_day("_CreationDate").alias("day"), F.lit(True).alias("_fav"))
    com = com.select("_PostId", event_day("_CreationDate").alias("day"), F.lit(False).alias("_fav"))
    events = fav.unionByName(com).where(F.col("_PostId").isNotNull() & F.col("day").isNotNull())
    return events.groupBy("_PostId", "day").agg(
        F.count(F.when(F.col("_fav"), 1)).alias("favorites"),
        F.count(F.when(~F.col("_fav"), 1)).alias("comments"))


def activity_of_days(daily: DataFrame, as_of: dt.date, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """The counts of ``activity_counts`` from those per post and day (``daily_activity``)."""
    age, longest = F.datediff(F.lit(as_of), F.col("day")), max(horizons)
    sums = [F.sum(F.when(age < n, F.col(kind)).otherwise(0)).alias(f"_{kind}_{n}") for kind in ("favorites", "comments") for n in sorted(horizons)]
    counts = daily.where((age >= 0) & (age < longest)).groupBy("_PostId").agg(*sums)
    return counts.select("_PostId", *_count_columns(horizons), F.lit(as_of).alias("date"))


def _count_columns(horizons: tuple[int, ...]) -> list[Column]:
    """Counts of every horizon; a kind without any event in the longest one has nulls."""
    return [F.when(F.col(f"_{kind}_{max(horizons)}") > 0, F.col(f"_{kind}_{n}")).cast("bigint").alias(f"num_{kind}_{n}d")
            for kind in ("favorites", "comments") for n in sorted(horizons)]


def activity_intervals(votes: DataFrame, comments: DataFrame, start: dt.date, end: dt.date,
                       horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Per post and run of as-of dates in ``[start, end]`` with equal counts: ``valid_from, valid_to`` and the counts.

    Events are first reduced to one row per post and day (partial
    aggregation absorbs very active posts).  Such a row changes a post's counts on its own day and
    again when it leaves each horizon, so running sums over these few changes give
    the counts of every date, without a row for each date.  The changes are
    hash-partitioned by ``_PostId`` once, for the sums and for a join to posts.
    """
    longest, kinds = max(horizons), ("favorites", "comments")
    names = [f"_{kind}_{n}" for kind in kinds for n in sorted(horizons)]
    daily = daily_activity(votes, comments, start - dt.timedelta(days=longest - 1), end)

    def change(after: int) -> Column:
        """What the events of a day change ``after`` days later."""
        values = [F.col(kind) if after == 0 else -F.col(kind) if after == n else F.lit(0).cast("bigint") for kind in kinds for n in sorted(horizons)]
        return F.struct(F.greatest(F.date_add("day", after), F.lit(start)).alias("valid_from"), *[v.alias(name) for v, name in zip(values, names)])

    changes = (daily.select("_PostId", F.explode(F.array(*map(change, (0, *sorted(horizons))))).alias("c")).select("_PostId", "c.*")
               .where(F.col("valid_from") <= F.lit(end)).repartition("_PostId")
               .groupBy("_PostId", "valid_from").agg(*[F.sum(name).alias(name) for name in names])
               .where(" OR ".join(f"{name} != 0" for name in names)))
    by_day = Window.partitionBy("_PostId").orderBy("valid_from")
    until_now = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = changes.select("_PostId", "valid_from", F.coalesce(F.date_sub(F.lead("valid_from").over(by_day), 1), F.lit(end)).alias("valid_to"),
                            *[F.sum(name).over(until_now).alias(name) for name in names])
    return (counts.where((F.col(f"_favorites_{longest}") > 0) | (F.col(f"_comments_{longest}") > 0))
            .select("_PostId", "valid_from", "valid_to", *_count_columns(horizons)))


def _each_date(intervals: DataFrame, dates: list[dt.date] | None = None) -> DataFrame:
    """A row for every date of each interval, or for those in ``dates`` only."""
    covered = F.sequence("valid_from", "valid_to")
    if dates is not None:
        covered = F.array_intersect(covered, F.array(*map(F.lit, dates)))
    return intervals.withColumn("date", F.explode(covered)).drop("valid_from", "valid_to")


def backfill_activity(votes: DataFrame, comments: DataFrame,
                      start: dt.date, end: dt.date,
                      horizons: tuple[int, ...] = HORIZONS, dates: list[dt.date] | None = None) -> DataFrame:
    """Per post and as-of date in ``[start, end]``, the counts of every horizon.

    With ``dates`` given, only these as-of dates are returned.
    """
    return _each_date(activity_intervals(votes, comments, start, end, horizons), dates)


def feed_backfill(votes: DataFrame, comments: DataFrame, posts: DataFrame,
                  start: str | dt.date, end: str | dt.date, dates: list[dt.date] | None = None) -> DataFrame:
    """The feed of every as-of date in ``[start, end]``, computed in one job.

    Equals the union of ``trending_feed(a)`` over the range; an empty range
    (``end < start``) gives no rows.  With ``dates`` given, only these are computed.
    """
    first, last = parse_day(start), parse_day(end)
    # Questions join whole intervals, so bodies are repeated for every date only on the way out.
    joined = attach_questions(activity_intervals(votes, comments, first, last), posts)
    return project_feed(_each_date(joined, dates))


def feed_intervals(votes: DataFrame, comments: DataFrame, posts: DataFrame,
                   start: str | dt.date, end: str | dt.date) -> DataFrame:
    """The feeds of ``[start, end]`` with one row per question and run of days on which its counts stay the same.

    ``valid_from`` and ``valid_to`` are the first and last day of the run; a day on which
    the question is in no feed ends it.
    """
    intervals = activity_intervals(votes, comments, parse_day(start), parse_day(end))
    known = questions(posts).select(F.col("_Id").alias("_PostId"))
    return intervals.join(known, "_PostId", "left_semi").select("_PostId", "valid_from", "valid_to", *COUNT_COLUMNS)
