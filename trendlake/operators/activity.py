"""Trailing favorite and comment counts per post.

Counts cover the half-open horizons ``(as_of - N, as_of]`` for N in 7, 14
and 28 days.  Rows are counted, not users: duplicate event rows count.  All
horizons come from one scan and one aggregation: the longest horizon bounds
the scan, and shorter ones are conditional counts inside it.  Partial
aggregation before the shuffle keeps a single very active post from
overloading one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.dates import HORIZONS, event_day, horizon_flag, in_trailing_days

FAVORITE = 5


def favorites(votes: DataFrame, vote_type: int = FAVORITE) -> DataFrame:
    """Keep favorite votes."""
    return votes.where(F.col("_VoteTypeId") == vote_type)


def trailing_counts(events: DataFrame, as_of: dt.date, name: str,
                    horizons: tuple[int, ...] = HORIZONS, key: str = "_PostId") -> DataFrame:
    """Rows per ``key`` over each horizon, with ``date`` = as_of.

    One row per key with at least one event in the longest horizon; the
    columns are ``num_<name>_<N>d`` for each horizon, shortest first.
    Events with a null key or null day are ignored.
    """
    longest = max(horizons)
    recent = (in_trailing_days(events, as_of, longest)
              .where(F.col(key).isNotNull())
              .select(key, event_day("_CreationDate").alias("_day")))
    aggs = [
        (F.count(F.lit(1)) if n == longest
         else F.count(F.when(horizon_flag(F.col("_day"), as_of, n), 1))).alias(f"num_{name}_{n}d")
        for n in sorted(horizons)
    ]
    return recent.groupBy(key).agg(*aggs).withColumn("date", F.lit(as_of))


def favorite_counts(votes: DataFrame, as_of: dt.date,
                    horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Favorites per post over each horizon."""
    return trailing_counts(favorites(votes), as_of, "favorites", horizons)


def comment_counts(comments: DataFrame, as_of: dt.date,
                   horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Comments per post over each horizon."""
    return trailing_counts(comments, as_of, "comments", horizons)


def merge_activity(favorite_counts_df: DataFrame, comment_counts_df: DataFrame) -> DataFrame:
    """Full outer join of the two count tables on post and as-of date.

    A post with activity of one kind only keeps null (never 0) counts for the
    other kind.  Both inputs are already hash-partitioned by ``_PostId`` from
    their aggregations, so the join adds no shuffle of its own.
    """
    fav_cols = [c for c in favorite_counts_df.columns if c.startswith("num_")]
    com_cols = [c for c in comment_counts_df.columns if c.startswith("num_")]
    joined = favorite_counts_df.join(comment_counts_df, ["_PostId", "date"], "full")
    return joined.select("_PostId", *fav_cols, *com_cols, "date")


def activity_counts(votes: DataFrame, comments: DataFrame, as_of: dt.date,
                    horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Favorite and comment counts per post in a single aggregation.

    Same rows and values as ``merge_activity(favorite_counts, comment_counts)``
    but the two event streams are unioned and aggregated together, which
    costs one shuffle instead of two plus a join.  A kind with no event in
    the longest horizon has all its counts null.
    """
    longest = max(horizons)
    fav = (in_trailing_days(favorites(votes), as_of, longest)
           .select("_PostId", event_day("_CreationDate").alias("_day"), F.lit(True).alias("_fav")))
    com = (in_trailing_days(comments, as_of, longest)
           .select("_PostId", event_day("_CreationDate").alias("_day"), F.lit(False).alias("_fav")))
    events = fav.unionByName(com).where(F.col("_PostId").isNotNull() & F.col("_day").isNotNull())

    aggs = []
    for kind, is_kind in (("favorites", F.col("_fav")), ("comments", ~F.col("_fav"))):
        for n in sorted(horizons):
            cond = is_kind if n == longest else is_kind & horizon_flag(F.col("_day"), as_of, n)
            aggs.append(F.count(F.when(cond, 1)).alias(f"_{kind}_{n}"))
    counts = events.groupBy("_PostId").agg(*aggs)

    out = [F.col("_PostId")]
    for kind in ("favorites", "comments"):
        present = F.col(f"_{kind}_{longest}") > 0
        out += [F.when(present, F.col(f"_{kind}_{n}")).alias(f"num_{kind}_{n}d")
                for n in sorted(horizons)]
    return counts.select(*out, F.lit(as_of).alias("date"))
