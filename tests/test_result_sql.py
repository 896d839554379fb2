"""Every query that has a SQL statement of its result is compared with it.

The SQL runs in DuckDB over the same Parquet tables, an engine independent
of Spark; rows are compared as multisets, together with column names.
"""

from __future__ import annotations

import pytest

from trendlake.plans import result_sql as sql
from trendlake.plans import reports

from conftest import duck_rows, rows_of

AS_OF = reports.AS_OF
SPAN = {"start": reports.SPAN_START, "end": reports.SPAN_END}

CASES = {
    "trailing_favorite_counts": (reports.trailing_favorite_counts, sql.TRAILING_FAVORITE_COUNTS_SQL, {"as_of": AS_OF}),
    "trailing_comment_counts": (reports.trailing_comment_counts, sql.TRAILING_COMMENT_COUNTS_SQL, {"as_of": AS_OF}),
    "activity_outer_join": (reports.activity_outer_join, sql.ACTIVITY_OUTER_JOIN_SQL, {"as_of": AS_OF}),
    "trending_feed": (reports.trending_feed, sql.TRENDING_FEED_SQL, {"as_of": AS_OF}),
    "feed_backfill": (reports.feed_backfill, sql.FEED_BACKFILL_SQL, SPAN),
    "popular_posts": (reports.popular_posts, sql.POPULAR_POSTS_SQL,
                      {"as_of": AS_OF, "tag": reports.TAG_TEXT, "column": "num_favorites_7d", "k": 10}),
    "popular_posts_all_metrics": (reports.popular_posts_all_metrics, sql.POPULAR_POSTS_ALL_METRICS_SQL,
                                  {"as_of": AS_OF, "tag": reports.TAG_TEXT, "k": 10}),
    "tag_leaderboard": (reports.tag_leaderboard, sql.TAG_LEADERBOARD_SQL,
                        {"as_of": AS_OF, "column": "num_favorites_7d", "k": 10}),
    "invalid_requests": (reports.invalid_requests, sql.INVALID_REQUESTS_SQL, {}),
    "question_tags": (reports.question_tags, sql.QUESTION_TAGS_SQL, {}),
    "tag_daily_favorites": (reports.tag_daily_favorites, sql.TAG_DAILY_FAVORITES_SQL, {}),
    "tag_trend_rising": (reports.tag_trend_rising, sql.TAG_TREND_RISING_SQL, {"as_of": AS_OF, "k": 20}),
    "tag_cooccurrence": (reports.tag_cooccurrence, sql.TAG_COOCCURRENCE_SQL, {}),
    "related_tags": (reports.related_tags, sql.RELATED_TAGS_SQL, {"k": 5}),
    "tag_summary": (reports.tag_summary, sql.TAG_SUMMARY_SQL, {"as_of": AS_OF}),
    "vote_type_daily": (reports.vote_type_daily, sql.VOTE_TYPE_DAILY_SQL, {}),
    "bounty_totals": (reports.bounty_totals, sql.BOUNTY_TOTALS_SQL, {"as_of": AS_OF}),
    "post_peak_day": (reports.post_peak_day, sql.POST_PEAK_DAY_SQL, {}),
    "daily_active_questions": (reports.daily_active_questions, sql.DAILY_ACTIVE_QUESTIONS_SQL, SPAN),
    "feed_metric_percentiles": (reports.feed_metric_percentiles, sql.FEED_METRIC_PERCENTILES_SQL, {"as_of": AS_OF}),
    "hot_post_share": (reports.hot_post_share, sql.HOT_POST_SHARE_SQL, {}),
    "comment_author_activity": (reports.comment_author_activity, sql.COMMENT_AUTHOR_ACTIVITY_SQL, {"as_of": AS_OF}),
    "user_favorite_counts": (reports.user_favorite_counts, sql.USER_FAVORITE_COUNTS_SQL, {}),
    "accepted_answer_latency": (reports.accepted_answer_latency, sql.ACCEPTED_ANSWER_LATENCY_SQL, {}),
    "question_thread_activity": (reports.question_thread_activity, sql.QUESTION_THREAD_ACTIVITY_SQL, {"as_of": AS_OF}),
    "rising_questions": (reports.rising_questions, sql.RISING_QUESTIONS_SQL, {"as_of": AS_OF, "k": 20}),
    "unanswered_trending": (reports.unanswered_trending, sql.UNANSWERED_TRENDING_SQL, {"as_of": AS_OF, "k": 10}),
    "favorite_count_reconcile": (reports.favorite_count_reconcile, sql.FAVORITE_COUNT_RECONCILE_SQL, {}),
    "comment_count_reconcile": (reports.comment_count_reconcile, sql.COMMENT_COUNT_RECONCILE_SQL, {}),
    "answer_count_reconcile": (reports.answer_count_reconcile, sql.ANSWER_COUNT_RECONCILE_SQL, {}),
    "orphan_events": (reports.orphan_events, sql.ORPHAN_EVENTS_SQL, {}),
    "duplicate_event_rows": (reports.duplicate_event_rows, sql.DUPLICATE_EVENT_ROWS_SQL, {}),
    "dedup_votes": (reports.dedup_votes, sql.DEDUP_VOTES_SQL, {}),
    "late_votes": (reports.late_votes, sql.LATE_VOTES_SQL, {"slack": 1}),
    "score_from_votes": (reports.score_from_votes, sql.SCORE_FROM_VOTES_SQL, {}),
    "feed_churn": (reports.feed_churn, sql.FEED_CHURN_SQL, SPAN),
    "event_day_partitions": (reports.event_day_partitions, sql.EVENT_DAY_PARTITIONS_SQL, {}),
    "request_metric_mix": (reports.request_metric_mix, sql.REQUEST_METRIC_MIX_SQL, {}),
    "request_tokens": (reports.request_tokens, sql.REQUEST_TOKENS_SQL, {}),
    "tag_graph_components": (reports.tag_graph_components, sql.TAG_GRAPH_COMPONENTS_SQL, {}),
    "feed_rank_changes": (reports.feed_rank_changes, sql.FEED_RANK_CHANGES_SQL,
                          {"before": reports.PREVIOUS_WEEK, "after": AS_OF, "column": "num_favorites_7d"}),
    "popular_posts_batch": (reports.popular_posts_batch, sql.POPULAR_POSTS_BATCH_SQL, {"as_of": AS_OF, "k": 10}),
    "request_tag_demand": (reports.request_tag_demand, sql.REQUEST_TAG_DEMAND_SQL, {}),
    "request_coverage": (reports.request_coverage, sql.REQUEST_COVERAGE_SQL, {"as_of": AS_OF, "k": 10}),
    "event_day_overwrite": (reports.event_day_overwrite, sql.EVENT_DAY_OVERWRITE_SQL,
                            {"first": reports.OVERWRITE_FIRST, "last": reports.OVERWRITE_LAST}),
    "events_in_range": (reports.events_in_range, sql.EVENTS_IN_RANGE_SQL,
                        {"start": reports.RANGE_START, "end": reports.RANGE_END}),
    "feed_history_folder": (reports.feed_history_folder, sql.FEED_HISTORY_FOLDER_SQL,
                            {"start": reports.HISTORY_START, "end": reports.HISTORY_END}),
    "also_favorited": (reports.also_favorited, sql.ALSO_FAVORITED_SQL, {"k": 10}),
    "personal_feed": (reports.personal_feed, sql.PERSONAL_FEED_SQL, {"as_of": AS_OF, "k": 10}),
    "feed_validity_intervals": (reports.feed_validity_intervals, sql.FEED_VALIDITY_INTERVALS_SQL, SPAN),
    "answerer_routing": (reports.answerer_routing, sql.ANSWERER_ROUTING_SQL, {"as_of": AS_OF, "k": 5}),
    "daily_catchup": (reports.daily_catchup, sql.FEED_BACKFILL_SQL,
                      {"start": reports.HISTORY_START, "end": reports.HISTORY_END}),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_result_sql(spark, sf001, duck_sf001, name):
    query, statement, params = CASES[name]
    df = query(spark, sf001)
    cols, expected = duck_rows(duck_sf001, sql.render(statement, **params))
    assert df.columns == cols
    got = rows_of(df)
    assert len(got) == len(expected)
    assert got == expected


def test_refresh_feed_serves_the_feed(spark, sf001, duck_sf001):
    cols, expected = duck_rows(duck_sf001, sql.render(sql.TRENDING_FEED_SQL, as_of=AS_OF))
    served = reports.refresh_feed(spark, sf001)
    assert served.columns == cols
    assert rows_of(served) == expected


def test_publish_roundtrip_keeps_only_the_second_feed(spark, sf001, duck_sf001):
    cols, expected = duck_rows(duck_sf001, sql.render(sql.TRENDING_FEED_SQL, as_of=AS_OF))
    served = reports.feed_publish_roundtrip(spark, sf001)
    assert [f.dataType.simpleString() for f in served.schema.fields] == [
        "bigint", "string", "string", *["bigint"] * 8, "array<string>", "date"]
    assert rows_of(served) == expected


@pytest.mark.parametrize("block", [3, 64])
def test_late_votes_with_small_blocks(spark, sf001, duck_sf001, block):
    from trendlake.operators.quality import late_votes

    _, expected = duck_rows(duck_sf001, sql.render(sql.LATE_VOTES_SQL, slack=1))
    got = late_votes(spark.read.parquet(f"{sf001}/votes.parquet"), 1, block)
    assert rows_of(got) == expected
