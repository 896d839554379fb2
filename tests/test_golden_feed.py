"""The feed and its rankings on a small hand-made dump with edge cases.

Posts, votes and comments are made up for the test: each row exercises one
rule (horizon boundaries, null keys, duplicate rows, unknown posts, null or
empty tags, ties).
"""

from __future__ import annotations

import datetime as dt

import pytest

from trendlake.operators.feed import feed_backfill, trending_feed
from trendlake.operators.ranking import (
    popular_posts, popular_posts_all_metrics, popular_posts_batch, tag_leaderboard,
)

AS_OF = dt.date(2016, 6, 20)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def dump(spark):
    posts = spark.createDataFrame([
        (1, 1, "t1", "b1", "<python><pandas>", 5, 9),
        (2, 1, "t2", "b2", "<python>", 0, 3),
        (3, 1, "t3", "b3", "<javascript><c++>", 2, None),
        (4, 2, None, "b4", None, 1, None),
        (5, 1, "t5", "b5", "<python><pandas>", 99, 999),
        (6, 1, "t6", "b6", None, 1, 1),
        (7, 1, "t7", "b7", "<java>", 0, 2),
        (8, 1, "t8", "b8", "", 1, None),
    ], "_Id bigint, _PostTypeId bigint, _Title string, _Body string, _Tags string, "
       "_CommentCount bigint, _FavoriteCount bigint")
    votes = spark.createDataFrame([
        (1, 5, ts("2016-06-21T00:00:00")), (1, 5, ts("2016-06-20T00:00:00")),
        (1, 5, ts("2016-06-14T00:00:00")), (1, 5, ts("2016-06-13T00:00:00")),
        (1, 5, ts("2016-06-07T00:00:00")), (1, 5, ts("2016-06-06T00:00:00")),
        (1, 5, ts("2016-05-24T00:00:00")), (1, 5, ts("2016-05-23T00:00:00")),
        (2, 5, ts("2016-06-01T00:00:00")), (4, 5, ts("2016-06-20T00:00:00")),
        (5, 2, ts("2016-06-20T00:00:00")), (6, 5, ts("2016-06-19T00:00:00")),
        (7, 5, ts("2016-06-19T00:00:00")), (7, 5, ts("2016-06-19T00:00:00")),
        (99, 5, ts("2016-06-20T00:00:00")), (None, 5, ts("2016-06-20T00:00:00")),
    ], "_PostId bigint, _VoteTypeId bigint, _CreationDate timestamp_ntz")
    comments = spark.createDataFrame([
        (1, ts("2016-06-20T23:59:59.997")), (1, ts("2016-06-21T00:00:00")),
        (1, ts("2016-06-13T23:59:59.997")), (2, None),
        (3, ts("2016-06-14T00:00:00")), (3, ts("2016-05-24T00:00:00")),
        (4, ts("2016-06-20T12:00:00")), (8, ts("2016-06-10T12:00:00")),
        (None, ts("2016-06-20T12:00:00")),
    ], "_PostId bigint, _CreationDate timestamp_ntz")
    return votes, comments, posts


EXPECTED_FEED = {
    1: ((1, 2, 2), (2, 4, 6), 5, 9, ["python", "pandas"]),
    2: ((None, None, None), (0, 0, 1), 0, 3, ["python"]),
    3: ((1, 1, 2), (None, None, None), 2, None, ["javascript", "c++"]),
    6: ((None, None, None), (1, 1, 1), 1, 1, None),
    7: ((None, None, None), (2, 2, 2), 0, 2, ["java"]),
    8: ((0, 1, 1), (None, None, None), 1, None, [""]),
}


def as_expected(rows):
    return {r._PostId: ((r.num_comments_7d, r.num_comments_14d, r.num_comments_28d),
                        (r.num_favorites_7d, r.num_favorites_14d, r.num_favorites_28d),
                        r.total_comments, r.total_votes, r.tags) for r in rows}


def test_feed_counts_null_rules_and_tags(dump):
    feed = trending_feed(*dump, AS_OF)
    rows = feed.collect()
    assert as_expected(rows) == EXPECTED_FEED
    assert {r.date for r in rows} == {AS_OF}
    assert {(r._PostId, r._Title, r._Body) for r in rows} >= {(1, "t1", "b1"), (8, "t8", "b8")}
    assert [f.name for f in feed.schema.fields] == [
        "_PostId", "_Title", "_Body", "num_comments_7d", "num_comments_14d", "num_comments_28d",
        "num_favorites_7d", "num_favorites_14d", "num_favorites_28d", "total_comments",
        "total_votes", "tags", "date"]


def test_feed_accepts_text_date_and_rejects_bad_dates(dump):
    assert as_expected(trending_feed(*dump, "2016-06-20").collect()) == EXPECTED_FEED
    for bad in ("2016-02-30", "", "20160620", "2016-6-20"):
        with pytest.raises(ValueError):
            trending_feed(*dump, bad)


@pytest.mark.parametrize("request_id, tag_text, metric, expected", [
    (1, "python", "7d_favorites", [1, 2]),
    (2, " PYTHON  Pandas ", "28d_favorites", [1]),
    (3, "python", "7d_comments", [1]),
    (4, "python", "total_votes", [1, 2]),
    (5, "java", "total_comments", [7]),
    (6, "c++", "28d_comments", [3]),
    (7, " ", "7d_favorites", [1, 7, 6, 2]),
    (8, " ", "14d_comments", [1, 3, 8]),
    (9, "rust", "14d_favorites", []),
])
def test_popular_posts(dump, request_id, tag_text, metric, expected):
    feed = trending_feed(*dump, AS_OF)
    rows = popular_posts(feed, tag_text, metric).collect()
    assert [r._PostId for r in rows] == expected
    assert [r.rank for r in rows] == list(range(1, len(expected) + 1))


def test_unknown_metric_raises(dump):
    feed = trending_feed(*dump, AS_OF)
    with pytest.raises(ValueError):
        popular_posts(feed, "python", "votes")
    with pytest.raises(ValueError):
        tag_leaderboard(feed, None)


def test_cut_at_k(dump):
    feed = trending_feed(*dump, AS_OF)
    assert [r._PostId for r in popular_posts(feed, "", "7d_favorites", k=2).collect()] == [1, 7]


def test_batch_matches_single_requests(spark, dump):
    feed = trending_feed(*dump, AS_OF)
    requests = spark.createDataFrame([
        (1, "python", "7d_favorites"), (2, " PYTHON  Pandas ", "28d_favorites"),
        (3, "python", "7d_comments"), (4, "python", "total_votes"), (5, "java", "total_comments"),
        (6, "c++", "28d_comments"), (7, " ", "7d_favorites"), (8, " ", "14d_comments"),
        (9, "rust", "14d_favorites"), (10, "python", "Total_Votes"), (11, "python", None),
        (12, None, "7d_favorites"), (13, "pandas python pandas", "28d_favorites"),
    ], "request_id bigint, tag_text string, metric string")
    got = {}
    for r in popular_posts_batch(feed, requests).collect():
        got.setdefault(r.request_id, []).append((r.rank, r._PostId))
    for req in requests.collect():
        if req.metric not in ("7d_favorites", "28d_favorites", "7d_comments", "total_votes",
                              "total_comments", "28d_comments", "14d_comments", "14d_favorites"):
            assert req.request_id not in got
            continue
        single = [(r.rank, r._PostId) for r in popular_posts(feed, req.tag_text, req.metric).collect()]
        assert sorted(got.get(req.request_id, [])) == single


def test_all_metrics_and_leaderboard_agree_with_single_requests(dump):
    feed = trending_feed(*dump, AS_OF)
    side = popular_posts_all_metrics(feed, "python").collect()
    for metric in ("7d_favorites", "total_votes", "7d_comments"):
        expected = [r._PostId for r in popular_posts(feed, "python", metric).collect()]
        assert [r._PostId for r in sorted((s for s in side if s.metric == metric), key=lambda s: s.rank)] == expected
    board = tag_leaderboard(feed, "7d_favorites").collect()
    for tag in ("python", "java", "c++"):
        expected = [r._PostId for r in popular_posts(feed, tag, "7d_favorites").collect()]
        assert [r._PostId for r in sorted((b for b in board if b.tag == tag), key=lambda b: b.rank)] == expected
    assert "" not in {b.tag for b in board}


def test_backfill_matches_single_days(dump):
    votes, comments, posts = dump
    start, end = dt.date(2016, 5, 20), dt.date(2016, 6, 25)
    backfill = feed_backfill(votes, comments, posts, start, end).collect()
    by_day = {}
    for r in backfill:
        by_day.setdefault(r.date, []).append(r)
    for i in range((end - start).days + 1):
        day = start + dt.timedelta(days=i)
        single = as_expected(trending_feed(votes, comments, posts, day).collect())
        assert as_expected(by_day.get(day, [])) == single, day
    assert feed_backfill(votes, comments, posts, end, start).count() == 0
