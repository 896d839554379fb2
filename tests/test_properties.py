"""Property tests on generated dumps: the feed against a plain-Python count.

Hypothesis draws small made-up dumps (a few posts, votes and comments with
nulls, duplicates and boundary timestamps) and an as-of date; the feed must
equal a direct computation of the rules, satisfy 7d <= 14d <= 28d with each
count triple all null or all set, and not depend on row order or partition
count.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from trendlake.operators.feed import feed_backfill, trending_feed

BASE = dt.datetime(2024, 3, 1)
AS_OF = st.dates(min_value=dt.date(2024, 3, 5), max_value=dt.date(2024, 4, 20))
TAGS = st.sampled_from([None, "", "<>", "<a>", "<a><b>", "<b><a><a>", "<C++><c#>"])
STAMP = st.one_of(st.none(), st.integers(0, 60 * 24 * 60).map(lambda m: BASE + dt.timedelta(minutes=m)),
                  st.integers(0, 60).map(lambda d: BASE + dt.timedelta(days=d, microseconds=-1000)))
POST_IDS = st.one_of(st.none(), st.integers(1, 8))


@st.composite
def dumps(draw):
    posts = [(i, draw(st.sampled_from([1, 1, 2])), f"t{i}", f"b{i}", draw(TAGS),
              draw(st.one_of(st.none(), st.integers(0, 9))), draw(st.one_of(st.none(), st.integers(0, 9))))
             for i in range(1, 7)]
    votes = draw(st.lists(st.tuples(POST_IDS, st.sampled_from([2, 3, 5, 5]), STAMP), max_size=25))
    comments = draw(st.lists(st.tuples(POST_IDS, STAMP), max_size=15))
    votes += votes[: draw(st.integers(0, 3))]
    return posts, votes, comments


def expected_feed(posts, votes, comments, as_of):
    def counts(events):
        out = {}
        for post, when in events:
            if post is None or when is None:
                continue
            age = (as_of - when.date()).days
            if 0 <= age < 28:
                c = out.setdefault(post, [0, 0, 0])
                for i, n in enumerate((7, 14, 28)):
                    c[i] += age < n
        return out

    fav = counts([(p, w) for p, t, w in votes if t == 5])
    com = counts(comments)
    rows = {}
    for pid, ptype, title, body, tags, ccount, fcount in posts:
        if ptype != 1 or (pid not in fav and pid not in com):
            continue
        parsed = None if tags is None else tags[1:-1].split("><") if len(tags) >= 2 else [""]
        rows[pid] = (title, body, *(com.get(pid) or (None,) * 3), *(fav.get(pid) or (None,) * 3),
                     ccount, fcount, parsed, as_of)
    return rows


def frames(spark, dump, partitions=1):
    posts, votes, comments = dump
    p = spark.createDataFrame(posts, "_Id bigint, _PostTypeId bigint, _Title string, _Body string, _Tags string, "
                                     "_CommentCount bigint, _FavoriteCount bigint")
    v = spark.createDataFrame(votes, "_PostId bigint, _VoteTypeId bigint, _CreationDate timestamp_ntz")
    c = spark.createDataFrame(comments, "_PostId bigint, _CreationDate timestamp_ntz")
    if partitions > 1:
        v, c, p = v.repartition(partitions), c.repartition(partitions), p.repartition(partitions)
    return v, c, p


def as_dict(rows):
    return {r._PostId: tuple(r)[1:] for r in rows}


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(dump=dumps(), as_of=AS_OF)
def test_feed_equals_direct_count(spark, dump, as_of):
    feed = as_dict(trending_feed(*frames(spark, dump), as_of).collect())
    assert feed == expected_feed(*dump, as_of)
    for row in feed.values():
        for triple in (row[2:5], row[5:8]):
            assert all(x is None for x in triple) or (None not in triple and triple[0] <= triple[1] <= triple[2])


@SETTINGS
@given(dump=dumps(), as_of=AS_OF, partitions=st.integers(2, 5))
def test_order_and_partitions_change_nothing(spark, dump, as_of, partitions):
    posts, votes, comments = dump
    shuffled = (list(reversed(posts)), list(reversed(votes)), list(reversed(comments)))
    one = as_dict(trending_feed(*frames(spark, dump), as_of).collect())
    other = as_dict(trending_feed(*frames(spark, shuffled, partitions), as_of).collect())
    assert one == other


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(dump=dumps(), as_of=AS_OF)
def test_backfill_day_equals_feed(spark, dump, as_of):
    v, c, p = frames(spark, dump)
    days = feed_backfill(v, c, p, as_of - dt.timedelta(days=2), as_of).collect()
    assert as_dict(r for r in days if r.date == as_of) == expected_feed(*dump, as_of)


METRIC_NAMES = st.sampled_from(["7d_favorites", "14d_favorites", "28d_favorites", "7d_comments", "14d_comments",
                                "28d_comments", "total_votes", "total_comments", "Total_Votes", " 7d_favorites"])
WORDS = st.sampled_from(["a", "A", "b", "c++", "C#", "zz"])
SPACES = st.sampled_from([" ", "\t", "\n", " ", "　", "  "])


@st.composite
def request_rows(draw):
    rows = []
    for i in range(draw(st.integers(1, 8))):
        words = draw(st.lists(WORDS, max_size=3))
        text = draw(st.one_of(st.none(), st.just("".join(w + draw(SPACES) for w in words))))
        rows.append((i, text, draw(st.one_of(st.none(), METRIC_NAMES))))
    return rows


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(dump=dumps(), as_of=AS_OF, requests=request_rows(), k=st.integers(1, 3))
def test_batch_answers_equal_single_answers(spark, dump, as_of, requests, k):
    from trendlake.functions.tags import METRICS
    from trendlake.operators.ranking import popular_posts, popular_posts_batch

    feed = trending_feed(*frames(spark, dump), as_of).cache()
    req = spark.createDataFrame(requests, "request_id bigint, tag_text string, metric string")
    got = {}
    for r in popular_posts_batch(feed, req, k, materialize=False).collect():
        got.setdefault(r.request_id, []).append((r.rank, r._PostId))
    for request_id, text, metric in requests:
        if metric not in METRICS:
            assert request_id not in got
            continue
        single = [(r.rank, r._PostId) for r in popular_posts(feed, text, metric, k).collect()]
        assert sorted(got.get(request_id, [])) == single
    feed.unpersist()
