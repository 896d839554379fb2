"""Running Spark SQL text over named tables, with bound parameters.

The feed can be stated as one SQL statement over ``votes``, ``comments``
and ``posts``; the as-of date is a named parameter (``:as_of``), bound by
Spark rather than pasted into the text, so malformed input cannot change
the statement.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from trendlake.functions.dates import parse_day


def run_sql(spark: SparkSession, text: str, tables: dict[str, DataFrame], **params) -> DataFrame:
    """Register ``tables`` as temporary views and run ``text`` with named parameters."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=params)


# The trending feed for :as_of in Spark SQL: one aggregation over both event kinds.
TRENDING_FEED_SPARK_SQL = """
WITH events AS (
  SELECT _PostId, to_date(_CreationDate) AS day, true AS fav FROM votes
  WHERE _VoteTypeId = 5 AND _CreationDate >= CAST(date_sub(:as_of, 27) AS TIMESTAMP_NTZ)
    AND _CreationDate < CAST(date_add(:as_of, 1) AS TIMESTAMP_NTZ)
  UNION ALL
  SELECT _PostId, to_date(_CreationDate) AS day, false AS fav FROM comments
  WHERE _CreationDate >= CAST(date_sub(:as_of, 27) AS TIMESTAMP_NTZ)
    AND _CreationDate < CAST(date_add(:as_of, 1) AS TIMESTAMP_NTZ)
), counts AS (
  SELECT _PostId,
         count(CASE WHEN fav AND day > date_sub(:as_of, 7) THEN 1 END) AS f7,
         count(CASE WHEN fav AND day > date_sub(:as_of, 14) THEN 1 END) AS f14,
         count(CASE WHEN fav THEN 1 END) AS f28,
         count(CASE WHEN NOT fav AND day > date_sub(:as_of, 7) THEN 1 END) AS c7,
         count(CASE WHEN NOT fav AND day > date_sub(:as_of, 14) THEN 1 END) AS c14,
         count(CASE WHEN NOT fav THEN 1 END) AS c28
  FROM events WHERE _PostId IS NOT NULL AND day IS NOT NULL
  GROUP BY _PostId
)
SELECT c._PostId, p._Title, p._Body,
       IF(c28 > 0, c7, NULL) AS num_comments_7d, IF(c28 > 0, c14, NULL) AS num_comments_14d,
       IF(c28 > 0, c28, NULL) AS num_comments_28d,
       IF(f28 > 0, f7, NULL) AS num_favorites_7d, IF(f28 > 0, f14, NULL) AS num_favorites_14d,
       IF(f28 > 0, f28, NULL) AS num_favorites_28d,
       p._CommentCount AS total_comments, p._FavoriteCount AS total_votes,
       split(substring(p._Tags, 2, greatest(length(p._Tags) - 2, 0)), '><', -1) AS tags,
       :as_of AS date
FROM counts c JOIN posts p ON c._PostId = p._Id AND p._PostTypeId = 1
"""


def trending_feed_sql(spark: SparkSession, votes: DataFrame, comments: DataFrame, posts: DataFrame,
                      as_of: str | dt.date) -> DataFrame:
    """The trending feed computed from its SQL statement (same rows as the DataFrame form)."""
    day = parse_day(as_of)
    return run_sql(spark, TRENDING_FEED_SPARK_SQL,
                   {"votes": votes, "comments": comments, "posts": posts}, as_of=day)
