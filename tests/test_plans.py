"""Physical-plan properties the queries rely on for scale.

Filters and column pruning must reach the Parquet scans, the feed must
aggregate its events with a single shuffle, top-k must not sort whole
tables, and no row-at-a-time or Arrow Python evaluation may appear in the
core feed and ranking plans.
"""

from __future__ import annotations

import re

import pytest

from trendlake.plans import reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def no_cached_tables(spark):
    spark.catalog.clearCache()


def test_feed_scans_are_pruned_and_filtered(spark, sf001):
    plan = plan_of(reports.trending_feed(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    votes = next(s for s in scans if "_VoteTypeId" in s)
    assert "GreaterThanOrEqual(_CreationDate" in votes
    assert "EqualTo(_VoteTypeId,5)" in votes
    assert "ReadSchema: struct<_PostId:bigint,_VoteTypeId:bigint,_CreationDate:timestamp_ntz>" in votes
    posts = next(s for s in scans if "_PostTypeId" in s)
    assert "EqualTo(_PostTypeId,1)" in posts
    assert "_OwnerDisplayName" not in posts


def test_feed_shuffles_events_once(spark, sf001):
    plan = plan_of(reports.trending_feed(spark, sf001))
    event_exchanges = re.findall(r"Exchange hashpartitioning\(_PostId", plan)
    assert len(event_exchanges) == 1, plan
    assert plan.count("HashAggregate") == 2


@pytest.mark.parametrize("name", ["trending_feed", "feed_backfill", "popular_posts", "popular_posts_batch",
                                  "tag_leaderboard", "tag_cooccurrence", "daily_active_questions"])
def test_no_python_evaluation_in_core_plans(spark, sf001, name):
    plan = plan_of(getattr(reports, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_single_request_top_k_avoids_a_global_sort(spark, sf001):
    plan = plan_of(reports.popular_posts(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    ranked = next(line for line in plan.splitlines() if "TakeOrderedAndProject" in line)
    assert "_PostId" in ranked and "_Body" not in ranked


@pytest.mark.parametrize("name", ["popular_posts_batch", "tag_leaderboard", "related_tags"])
def test_grouped_top_k_limits_before_the_shuffle(spark, sf001, name):
    plan = plan_of(getattr(reports, name)(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_backfill_fans_out_after_partitioning_by_post(spark, sf001):
    plan = plan_of(reports.feed_backfill(spark, sf001))
    generate = plan.index("Generate explode")
    # The exchange on _PostId alone comes below (before) the fan-out.
    assert re.search(r"Exchange hashpartitioning\(_PostId#\d+L, \d+\), REPARTITION", plan[generate:])
