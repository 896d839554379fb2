"""Learned queries and request handling checked against direct computations."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from trendlake.operators import ranking, tag_stats, monitoring
from trendlake.plans import reports


def test_recommendations_skip_favorited_questions(spark, sf001):
    recs = reports.favorite_recommendations(spark, sf001).collect()
    votes = spark.read.parquet(f"{sf001}/votes.parquet")
    seen = {(r._UserId, r._PostId) for r in votes.where("_VoteTypeId = 5").select("_UserId", "_PostId").collect()}
    assert recs
    assert not any((r._UserId, r._PostId) in seen for r in recs)
    per_user = {}
    for r in recs:
        per_user.setdefault(r._UserId, []).append(r)
    for items in per_user.values():
        assert sorted(r.rank for r in items) == list(range(1, len(items) + 1))
        scores = [r.score for r in sorted(items, key=lambda r: r.rank)]
        assert scores == sorted(scores, reverse=True)


QUESTION = "_Id bigint, _PostTypeId bigint, _Title string, _Body string, _Tags string"


def shuffled_rows(plan) -> int:
    """Rows that a finished plan has written to its shuffles."""
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return shuffled_rows(plan.executedPlan())
    if name.endswith("QueryStageExec"):
        return shuffled_rows(plan.plan())
    own = plan.metrics().apply("shuffleRecordsWritten").value() if name == "ShuffleExchangeExec" else 0
    children = plan.children()
    return own + sum(shuffled_rows(children.apply(i)) for i in range(children.size()))


def test_request_tokens(spark):
    # Made-up request texts with mixed white space, case and punctuation.
    requests = spark.createDataFrame([
        (1, "\t lodepi-nipe Cuve-11 　 Vafi \n"), (2, None), (3, "   "), (4, ""),
        (5, "İmavoti NE ne"), (6, "c++ c# .net"),
    ], "request_id bigint, tag_text string")
    got = {r.request_id: (r.tokens, r.n_tokens) for r in ranking.request_tokens(requests).collect()}
    assert got == {
        1: (["lodepi-nipe", "cuve-11", "vafi"], 3), 2: ([], 0), 3: ([], 0), 4: ([], 0),
        5: (["i̇mavoti", "ne", "ne"], 3), 6: (["c++", "c#", ".net"], 3),
    }


def test_batch_answers_match_single_requests_on_real_requests(spark, sf001):
    feed = reports.trending_feed(spark, sf001).cache()
    requests = spark.read.parquet(f"{sf001}/feed_requests.parquet")
    got = {}
    for r in ranking.popular_posts_batch(feed, requests).collect():
        got.setdefault(r.request_id, []).append((r.rank, r._PostId))
    rows = feed.collect()
    all_tokens = {r.request_id: r.tokens for r in ranking.request_tokens(requests).collect()}
    for req in requests.collect():
        if req.metric not in ranking.METRICS:
            assert req.request_id not in got
            continue
        tokens = all_tokens[req.request_id]
        column = ranking.METRICS[req.metric]
        keep = [r for r in rows if getattr(r, column) is not None
                and all(r.tags is not None and t in r.tags for t in tokens)]
        keep.sort(key=lambda r: (-getattr(r, column), r._PostId))
        expected = [(i + 1, r._PostId) for i, r in enumerate(keep[:10])]
        assert sorted(got.get(req.request_id, [])) == expected, req
    feed.unpersist()


def test_request_metric_mix_and_demand(spark, sf001):
    requests = spark.read.parquet(f"{sf001}/feed_requests.parquet")
    tokens = {r.request_id: r.tokens for r in ranking.request_tokens(requests).collect()}
    mix = monitoring.request_metric_mix(requests).collect()
    assert sum(r.requests for r in mix) == requests.count()
    assert sum(r.blank_text for r in mix) == sum(1 for t in tokens.values() if not t)
    demand = {r.token: (r.requests, r.known) for r in reports.request_tag_demand(spark, sf001).collect()}
    counts = {}
    for t in tokens.values():
        for tok in set(t):
            counts[tok] = counts.get(tok, 0) + 1
    assert {k: v[0] for k, v in demand.items()} == counts
    known = {r.tag for r in tag_stats.question_tag_rows(spark.read.parquet(f"{sf001}/posts.parquet")).collect()}
    assert all(v[1] == (k in known) for k, v in demand.items())


def test_request_coverage_counts_answers(spark, sf001):
    requests = spark.read.parquet(f"{sf001}/feed_requests.parquet")
    feed = reports.trending_feed(spark, sf001)
    answers = ranking.popular_posts_batch(feed, requests)
    sizes = {}
    for r in answers.collect():
        sizes[r.request_id] = sizes.get(r.request_id, 0) + 1
    expected = {}
    for r in requests.collect():
        if r.metric not in ranking.METRICS:
            continue
        key = (r.submitted_at.date(), r.metric)
        n = sizes.get(r.request_id, 0)
        total, answered, full = expected.get(key, (0, 0, 0))
        expected[key] = (total + 1, answered + (n > 0), full + (n >= 10))
    got = {(r.date, r.metric): (r.requests, r.answered, r.full)
           for r in monitoring.request_coverage(answers, requests).collect()}
    assert got == expected


def test_full_sample_estimate_is_exact(spark, sf001):
    from trendlake.operators import sketches
    from trendlake.operators.activity import favorite_counts
    from trendlake.operators.feed import questions

    votes = spark.read.parquet(f"{sf001}/votes.parquet")
    posts = spark.read.parquet(f"{sf001}/posts.parquet")
    as_of = dt.date(2024, 5, 1)
    est = {r._PostId: (r.est_favorites_7d, r.est_favorites_14d, r.est_favorites_28d)
           for r in sketches.sampled_feed_estimate(votes, posts, as_of, fraction=1.0).collect()}
    ids = {r._Id for r in questions(posts).select("_Id").collect()}
    exact = {r._PostId: (r.num_favorites_7d, r.num_favorites_14d, r.num_favorites_28d)
             for r in favorite_counts(votes, as_of).collect() if r._PostId in ids}
    assert est == exact


def test_forecast_ranks_and_entering_flags(spark, sf001):
    rows = reports.trend_forecast(spark, sf001).collect()
    assert [r.rank for r in sorted(rows, key=lambda r: r.rank)] == list(range(1, len(rows) + 1))
    assert 0 < len(rows) <= 10
    assert all(r.entering == (r.current_rank is None) for r in rows)
    preds = [r.predicted_favorites_7d for r in sorted(rows, key=lambda r: r.rank)]
    assert preds == sorted(preds, reverse=True)


def test_answering_requests_lists_the_rejected_ones(spark, sf0001, tmp_path):
    from trendlake.plans import jobs

    requests = spark.read.parquet(f"{sf0001}/feed_requests.parquet")
    jobs.answer_requests(reports.trending_feed(spark, sf0001), requests, spark.read.parquet(f"{sf0001}/posts.parquet"),
                         f"{tmp_path}/rejected")
    rejected = {r.request_id for r in spark.read.parquet(f"{tmp_path}/rejected").collect()}
    assert rejected == {r.request_id for r in requests.collect() if r.metric not in ranking.METRICS}
