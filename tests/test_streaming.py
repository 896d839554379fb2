"""Streaming jobs over files that arrive in two waves, with a restart in between.

The input files are written from the small dump's tables by the test; after
each wave the stream runs until caught up and stops, and the second run
resumes from the checkpoint.
"""

from __future__ import annotations

import datetime as dt

from trendlake.operators.feed import trending_feed
from trendlake.operators.ranking import popular_posts_batch
from trendlake.operators.tag_stats import daily_post_favorites
from trendlake.plans import jobs
from trendlake.session import run_dir
from trendlake.streaming import jobs as stream_jobs
from trendlake.streaming.sinks import BATCH, file_stream, latest_counts, write_batch

from conftest import rows_of


def in_two_waves(spark, df, folder, run):
    for wave in df.randomSplit([1.0, 1.0], 3):
        wave.repartition(3).write.mode("append").parquet(folder)
        run(file_stream(spark, folder, df.schema))


def tables(spark, base):
    return (spark.read.parquet(f"{base}/{t}.parquet") for t in ("votes", "comments", "posts"))


def test_daily_favorites_survive_a_restart(spark, sf0001):
    votes, _, _ = tables(spark, sf0001)
    root = run_dir(spark, "t-stream")
    in_two_waves(spark, votes, f"{root}/in",
                 lambda s: stream_jobs.run_daily_favorites(s, f"{root}/out", f"{root}/chk"))
    got = stream_jobs.daily_favorites_result(spark, f"{root}/out")
    assert rows_of(got) == rows_of(daily_post_favorites(votes).select("_PostId", "date", "favorites"))


def test_a_replayed_batch_counts_once(spark):
    path = f"{run_dir(spark, 't-stream')}/out"
    # The second batch is written twice, as after a stop before its checkpoint.
    for batch, rows in ((0, [(1, 2), (None, 1)]), (1, [(1, 5), (2, 1)]), (1, [(1, 5), (2, 1)])):
        write_batch(spark.createDataFrame(rows, "tag int, n long"), path, batch)
    assert rows_of(latest_counts(spark, path, ["tag"], "n")) == [(1, 5), (2, 1), (None, 1)]


def test_a_comment_without_post_sets_the_latest_day(spark):
    # Made-up comments; the last one names no post.
    comments = spark.createDataFrame(
        [(1, 10, dt.datetime(2024, 3, 1)), (2, 10, dt.datetime(2024, 2, 25)), (3, None, dt.datetime(2024, 3, 5))],
        "_Id bigint, _PostId bigint, _CreationDate timestamp_ntz")
    root = run_dir(spark, "t-stream")
    in_two_waves(spark, comments, f"{root}/in", lambda s: stream_jobs.run_comment_days(s, f"{root}/out", f"{root}/chk"))
    got = stream_jobs.trailing_comments_for_latest_day(spark, f"{root}/out").collect()
    assert [tuple(r) for r in got] == [(10, 1, 2, 2, dt.date(2024, 3, 5))]


def test_live_feed_equals_batch_feed(spark, sf0001):
    votes, comments, posts = tables(spark, sf0001)
    root = run_dir(spark, "t-stream")
    as_of = "2024-05-01"
    day = dt.date(2024, 5, 1)
    votes.write.parquet(f"{root}/in-votes")
    for wave in comments.randomSplit([1.0, 1.0], 5):
        wave.write.mode("append").parquet(f"{root}/in-comments")
        stream_jobs.run_trending_feed(file_stream(spark, f"{root}/in-votes", votes.schema),
                                      file_stream(spark, f"{root}/in-comments", comments.schema),
                                      posts, day, f"{root}/feed", f"{root}/chk")
    assert rows_of(spark.read.parquet(f"{root}/feed")) == rows_of(trending_feed(votes, comments, posts, as_of))


def test_request_answers_once_each(spark, sf0001):
    votes, comments, posts = tables(spark, sf0001)
    root = run_dir(spark, "t-stream")
    feed = trending_feed(votes, comments, posts, "2024-05-01")
    feed.write.parquet(f"{root}/feed")
    fixed = spark.read.parquet(f"{root}/feed")
    requests = spark.read.parquet(f"{sf0001}/feed_requests.parquet")
    in_two_waves(spark, requests, f"{root}/in",
                 lambda s: stream_jobs.run_request_answers(s, fixed, f"{root}/answers", f"{root}/rejected",
                                                           f"{root}/chk"))
    got = spark.read.parquet(f"{root}/answers").drop(BATCH)
    assert rows_of(got) == rows_of(popular_posts_batch(fixed, requests))


def test_a_vote_changes_one_running_count_per_tag(spark):
    # A made-up question and its only favorite.
    votes = spark.createDataFrame([(1, 10, 5, dt.datetime(2024, 3, 1, 23, 59))], "_Id bigint, _PostId bigint, _VoteTypeId bigint, _CreationDate timestamp_ntz")
    posts = spark.createDataFrame([(10, 1, "<a><b>")], "_Id bigint, _PostTypeId bigint, _Tags string")
    root = run_dir(spark, "t-stream")
    votes.write.parquet(f"{root}/in")
    stream_jobs.run_tag_windows(file_stream(spark, f"{root}/in", votes.schema), posts, f"{root}/out", f"{root}/chk")
    assert spark.read.parquet(f"{root}/out").count() == 2
    assert rows_of(stream_jobs.tag_windows_result(spark, f"{root}/out")) == sorted(
        ((tag, dt.date(2024, 3, day), 1) for tag in "ab" for day in range(1, 8)), key=repr)
