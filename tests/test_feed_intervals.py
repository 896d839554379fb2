"""Counts of every date from the few days on which they change."""

import datetime as dt

from trendlake.operators import feed

EVENT = "_Id bigint, _PostId bigint, _VoteTypeId bigint, _CreationDate timestamp_ntz"


def day(n):
    return dt.date(2024, 3, 1) + dt.timedelta(days=n)


def test_one_favorite_gives_a_row_per_horizon_not_per_date(spark):
    votes = spark.createDataFrame([(1, 10, 5, dt.datetime(2024, 3, 1, 12))], EVENT)
    found = feed.activity_intervals(votes, votes.where("false"), day(-5), day(60))
    got = sorted((r.valid_from, r.valid_to, r.num_favorites_7d, r.num_favorites_14d, r.num_favorites_28d, r.num_comments_28d) for r in found.collect())
    assert got == [(day(0), day(6), 1, 1, 1, None), (day(7), day(13), 0, 1, 1, None), (day(14), day(27), 0, 0, 1, None)]


def test_dates_are_spread_after_the_last_shuffle(spark):
    votes = spark.createDataFrame([(1, 10, 5, dt.datetime(2024, 3, 1, 12))], EVENT)
    plan = feed.backfill_activity(votes, votes, day(0), day(60))._jdf.queryExecution().executedPlan().toString()
    assert "sequence(valid_from" in plan[:plan.index("Exchange")]


def test_counts_that_stay_equal_make_one_interval(spark):
    # One favorite leaves the 28 days as the next one enters: the sums over 28 days stay, those over 7 change.
    votes = spark.createDataFrame([(n, 10, 5, dt.datetime(2024, 3, 1) + dt.timedelta(days=7 * n)) for n in range(9)], EVENT)
    found = feed.activity_intervals(votes, votes.where("false"), day(27), day(50))
    assert [(r.valid_from, r.valid_to, r.num_favorites_7d, r.num_favorites_28d) for r in found.collect()] == [(day(27), day(50), 1, 4)]
