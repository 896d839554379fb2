"""Each query of the engine as a function of a session and a dump folder.

``base`` is a folder holding the dump's tables as ``<name>.parquet``.  Every
function reads only the tables it needs and returns a lazy DataFrame (jobs
that store data run their writes first and return the stored result).
Parameters default to a mid-span as-of date and the whole event span of the
dump (2024-01-01 to 2024-06-30).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.dates import days_in
from trendlake.functions.tags import distinct_tags, parse_tags
from trendlake.operators import (
    activity, feed as feed_ops, graph, models, monitoring, personal, quality, ranking, similar,
    sketches, tag_stats,
)
from trendlake.plans import jobs, sql_views
from trendlake.session import run_dir
from trendlake.sources import archive, jdbc, lake as lake_io, xml_dump
from trendlake.tables import load

# Default parameters.  Events span 2024-01-01 to 2024-06-30; the as-of date
# sits well inside so every horizon is covered, and the week before it is the
# comparison date for rank changes.
AS_OF = dt.date(2024, 5, 1)
PREVIOUS_WEEK = dt.date(2024, 4, 24)
SPAN_START = dt.date(2024, 1, 1)
SPAN_END = dt.date(2024, 6, 30)
# A month of dated feeds for histories and catch-up runs.
HISTORY_START = dt.date(2024, 4, 1)
HISTORY_END = dt.date(2024, 4, 30)
# A week of stored vote days to rewrite without duplicates.
OVERWRITE_FIRST = dt.date(2024, 3, 1)
OVERWRITE_LAST = dt.date(2024, 3, 7)
# Stored vote days to read back.
RANGE_START = dt.date(2024, 4, 3)
RANGE_END = dt.date(2024, 4, 30)
# Training dates for the regression: every date whose following week is inside the span.
TRAIN_START = dt.date(2024, 1, 29)
TRAIN_END = dt.date(2024, 6, 23)
# The most common tag of the dump, and the default ranking metric.
TAG_TEXT = "ne"
METRIC = "7d_favorites"


def _events(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return load(spark, base, "votes"), load(spark, base, "comments"), load(spark, base, "posts")


def _feed(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    votes, comments, posts = _events(spark, base)
    return feed_ops.trending_feed(votes, comments, posts, as_of)


def trailing_favorite_counts(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    return activity.favorite_counts(load(spark, base, "votes"), as_of)


def trailing_comment_counts(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    return activity.comment_counts(load(spark, base, "comments"), as_of)


def activity_outer_join(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    return activity.merge_activity(
        activity.favorite_counts(load(spark, base, "votes"), as_of),
        activity.comment_counts(load(spark, base, "comments"), as_of))


def trending_feed(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    return _feed(spark, base, as_of)


def trending_feed_sql(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    return sql_views.trending_feed_sql(spark, *_events(spark, base), as_of)


def feed_backfill(spark: SparkSession, base: str, start: dt.date = SPAN_START,
                  end: dt.date = SPAN_END) -> DataFrame:
    votes, comments, posts = _events(spark, base)
    return feed_ops.feed_backfill(votes, comments, posts, start, end)


def popular_posts(spark: SparkSession, base: str, as_of: dt.date = AS_OF,
                  tag_text: str = TAG_TEXT, metric: str = METRIC, k: int = 10) -> DataFrame:
    return ranking.popular_posts(_feed(spark, base, as_of), tag_text, metric, k, load(spark, base, "posts"))


def popular_posts_all_metrics(spark: SparkSession, base: str, as_of: dt.date = AS_OF,
                              tag_text: str = TAG_TEXT, k: int = 10) -> DataFrame:
    return ranking.popular_posts_all_metrics(_feed(spark, base, as_of), tag_text, k)


def popular_posts_batch(spark: SparkSession, base: str, as_of: dt.date = AS_OF, k: int = 10) -> DataFrame:
    return jobs.answer_requests(_feed(spark, base, as_of), load(spark, base, "feed_requests"), load(spark, base, "posts"),
                                f"{run_dir(spark, 'request-answers')}/rejected", k)


def tag_leaderboard(spark: SparkSession, base: str, as_of: dt.date = AS_OF,
                    metric: str = METRIC, k: int = 10) -> DataFrame:
    return ranking.tag_leaderboard(_feed(spark, base, as_of), metric, k)


def request_tokens(spark: SparkSession, base: str) -> DataFrame:
    return ranking.request_tokens(load(spark, base, "feed_requests"))


def invalid_requests(spark: SparkSession, base: str) -> DataFrame:
    return ranking.rejected_requests(load(spark, base, "feed_requests"))


# Tag analytics ---------------------------------------------------------------

def question_tags(spark: SparkSession, base: str) -> DataFrame:
    return tag_stats.question_tags(load(spark, base, "posts"))


def tag_daily_favorites(spark: SparkSession, base: str) -> DataFrame:
    return tag_stats.tag_daily_favorites(load(spark, base, "votes"), load(spark, base, "posts"))


def tag_trend_rising(spark: SparkSession, base: str, as_of: dt.date = AS_OF, k: int = 20) -> DataFrame:
    return tag_stats.tag_trend_rising(load(spark, base, "votes"), load(spark, base, "posts"), as_of, k)


def tag_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    return tag_stats.tag_cooccurrence(load(spark, base, "posts"))


def related_tags(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    return tag_stats.related_tags(tag_stats.tag_cooccurrence(load(spark, base, "posts")), k)


def tag_summary(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    return tag_stats.tag_summary(load(spark, base, "posts"), _feed(spark, base, as_of))


def request_tag_demand(spark: SparkSession, base: str) -> DataFrame:
    return tag_stats.request_tag_demand(load(spark, base, "feed_requests"), load(spark, base, "posts"))


# Monitoring ------------------------------------------------------------------

def vote_type_daily(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.vote_type_daily(load(spark, base, "votes"), load(spark, base, "vote_types"))


def bounty_totals(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    return monitoring.bounty_totals(load(spark, base, "votes"), as_of)


def post_peak_day(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.post_peak_day(load(spark, base, "votes"))


def daily_active_questions(spark: SparkSession, base: str, start: dt.date = SPAN_START,
                           end: dt.date = SPAN_END) -> DataFrame:
    votes, comments, posts = _events(spark, base)
    return monitoring.daily_active_questions(votes, comments, posts, start, end)


def feed_metric_percentiles(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    return monitoring.feed_metric_percentiles(_feed(spark, base, as_of))


def hot_post_share(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.hot_post_share(load(spark, base, "votes"))


def comment_author_activity(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    return monitoring.comment_author_activity(load(spark, base, "comments"), as_of)


def user_favorite_counts(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.user_favorite_counts(load(spark, base, "votes"))


def accepted_answer_latency(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.accepted_answer_latency(load(spark, base, "posts"))


def question_thread_activity(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    votes, comments, posts = _events(spark, base)
    return monitoring.question_thread_activity(votes, comments, posts, as_of)


def request_metric_mix(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.request_metric_mix(load(spark, base, "feed_requests"))


def rising_questions(spark: SparkSession, base: str, as_of: dt.date = AS_OF, k: int = 20) -> DataFrame:
    return monitoring.rising_questions(load(spark, base, "votes"), load(spark, base, "posts"), as_of, k)


def unanswered_trending(spark: SparkSession, base: str, as_of: dt.date = AS_OF, k: int = 10) -> DataFrame:
    votes, comments, posts = _events(spark, base)
    return monitoring.unanswered_trending(votes, comments, posts, as_of, k)


def feed_rank_changes(spark: SparkSession, base: str, before: dt.date = PREVIOUS_WEEK,
                      after: dt.date = AS_OF, metric: str = METRIC) -> DataFrame:
    return monitoring.feed_rank_changes(_feed(spark, base, before), _feed(spark, base, after), metric)


# Data quality ----------------------------------------------------------------

def favorite_count_reconcile(spark: SparkSession, base: str) -> DataFrame:
    return quality.favorite_count_reconcile(load(spark, base, "votes"), load(spark, base, "posts"))


def comment_count_reconcile(spark: SparkSession, base: str) -> DataFrame:
    return quality.comment_count_reconcile(load(spark, base, "comments"), load(spark, base, "posts"))


def answer_count_reconcile(spark: SparkSession, base: str) -> DataFrame:
    return quality.answer_count_reconcile(load(spark, base, "posts"))


def orphan_events(spark: SparkSession, base: str) -> DataFrame:
    votes, comments, posts = _events(spark, base)
    return quality.orphan_events(votes, comments, posts)


def duplicate_event_rows(spark: SparkSession, base: str) -> DataFrame:
    return quality.duplicate_event_rows(load(spark, base, "votes"), load(spark, base, "comments"))


def dedup_votes(spark: SparkSession, base: str) -> DataFrame:
    """Store the votes by day, then replace the days that hold repeated ones."""
    votes, path = load(spark, base, "votes"), run_dir(spark, "dedup-votes")
    jobs.store_votes(votes, path)
    return jobs.replace_repeated_votes(spark, path, votes.schema)


def late_votes(spark: SparkSession, base: str, slack_days: int = 1) -> DataFrame:
    return quality.late_votes(load(spark, base, "votes"), slack_days)


def score_from_votes(spark: SparkSession, base: str) -> DataFrame:
    return quality.score_from_votes(load(spark, base, "votes"), load(spark, base, "posts"))


# XML dump --------------------------------------------------------------------

def xml_posts_scan(spark: SparkSession, base: str) -> DataFrame:
    return xml_dump.scan_kind(load(spark, base, "dump_lines"), "posts")


def xml_votes_scan(spark: SparkSession, base: str) -> DataFrame:
    return xml_dump.scan_kind(load(spark, base, "dump_lines"), "votes")


def xml_comments_scan(spark: SparkSession, base: str) -> DataFrame:
    return xml_dump.scan_kind(load(spark, base, "dump_lines"), "comments")


def xml_corrupt_rows(spark: SparkSession, base: str) -> DataFrame:
    return xml_dump.rejected_lines(xml_dump.parse_lines(load(spark, base, "dump_lines")))


def ingest_dump(spark: SparkSession, base: str) -> DataFrame:
    root = run_dir(spark, "ingest")
    return jobs.ingest_dump(spark, load(spark, base, "dump_lines"), f"{root}/lake", f"{root}/staging")


# Lake ------------------------------------------------------------------------

def event_day_partitions(spark: SparkSession, base: str) -> DataFrame:
    root = run_dir(spark, "event-days")
    parts = []
    for name in ("votes", "comments"):
        jobs.store_events_by_day(load(spark, base, name), f"{root}/{name}")
        stored = lake_io.read_events(spark, f"{root}/{name}")
        parts.append(lake_io.day_counts(stored).select(F.lit(name).alias("table_name"), "date", "rows"))
    return parts[0].unionByName(parts[1])


def event_day_overwrite(spark: SparkSession, base: str, first: dt.date = OVERWRITE_FIRST,
                        last: dt.date = OVERWRITE_LAST) -> DataFrame:
    path = f"{run_dir(spark, 'day-overwrite')}/votes"
    jobs.store_events_by_day(load(spark, base, "votes"), path)
    jobs.rewrite_days_deduplicated(spark, path, days_in(first, last))
    return lake_io.day_counts(lake_io.read_events(spark, path))


def events_in_range(spark: SparkSession, base: str, start: dt.date = RANGE_START,
                    end: dt.date = RANGE_END) -> DataFrame:
    path = f"{run_dir(spark, 'events-range')}/votes"
    jobs.store_events_by_day(load(spark, base, "votes"), path)
    stored = lake_io.read_events(spark, path, start, end)
    return stored.select("_Id", "_PostId", "_VoteTypeId", "_UserId", "_BountyAmount", "_CreationDate", "date")


# Publishing and histories ----------------------------------------------------

def _served(spark: SparkSession) -> tuple[str, str]:
    return jdbc.embedded_url(run_dir(spark, "served").rsplit("/", 1)[-1].replace("-", "_")), "served_feed"


def refresh_feed(spark: SparkSession, base: str, as_of: str = AS_OF.isoformat()) -> DataFrame:
    """The daily job on stored events and their daily counts."""
    url, table = _served(spark)
    lake = run_dir(spark, "refresh-events")
    jobs.load_events(spark, load(spark, base, "votes"), load(spark, base, "comments"), lake, "all events")
    return jobs.refresh_feed(spark, lake, f"{base}/posts.parquet", as_of, url, table)


def feed_publish_roundtrip(spark: SparkSession, base: str, first: dt.date = PREVIOUS_WEEK,
                           second: dt.date = AS_OF) -> DataFrame:
    url, table = _served(spark)
    jdbc.publish_feed(_feed(spark, base, first), url, table)
    jdbc.publish_feed(_feed(spark, base, second), url, table)
    return jdbc.read_published(spark, url, table)


def feed_history_folder(spark: SparkSession, base: str, start: dt.date = HISTORY_START,
                        end: dt.date = HISTORY_END) -> DataFrame:
    votes, comments, posts = _events(spark, base)
    path = f"{run_dir(spark, 'feed-history')}/feeds"
    return jobs.feed_history_folder(spark, votes, comments, posts, start, end, path)


def feed_validity_intervals(spark: SparkSession, base: str, start: dt.date = SPAN_START, end: dt.date = SPAN_END) -> DataFrame:
    return jobs.store_feed_intervals(spark, *_events(spark, base), start, end, run_dir(spark, "feed-intervals"))


def daily_catchup(spark: SparkSession, base: str, start: dt.date = HISTORY_START,
                  end: dt.date = HISTORY_END) -> DataFrame:
    """Catch up a range after an early stop: half the dates, then all of them."""
    votes, comments, posts = _events(spark, base)
    path = f"{run_dir(spark, 'catchup')}/feeds"
    middle = start + (end - start) / 2
    jobs.daily_catchup(spark, votes, comments, posts, start, middle, path)
    return jobs.daily_catchup(spark, votes, comments, posts, start, end, path)


# Archives --------------------------------------------------------------------

def archive_manifest(spark: SparkSession, base: str) -> DataFrame:
    return archive.archive_manifest(load(spark, base, "archive_pages")).select(
        "page_id", "pos", "href", "archive_url", "dir_name")


def archive_new_links(spark: SparkSession, base: str) -> DataFrame:
    return archive.archive_new_links(load(spark, base, "archive_pages"))


def archive_site_inventory(spark: SparkSession, base: str) -> DataFrame:
    return archive.archive_site_inventory(load(spark, base, "archive_pages"))


# Graphs ----------------------------------------------------------------------

def tag_graph_components(spark: SparkSession, base: str) -> DataFrame:
    return graph.tag_graph_components(load(spark, base, "posts"))


def tag_pagerank(spark: SparkSession, base: str) -> DataFrame:
    return graph.tag_pagerank(load(spark, base, "posts"))


def favorite_hits(spark: SparkSession, base: str) -> DataFrame:
    return graph.favorite_hits(load(spark, base, "votes"))


def tag_label_propagation(spark: SparkSession, base: str) -> DataFrame:
    return graph.tag_label_propagation(load(spark, base, "posts"))


# Sketches and samples --------------------------------------------------------

def approx_distinct_favoriters(spark: SparkSession, base: str) -> DataFrame:
    return sketches.approx_distinct_favoriters(load(spark, base, "votes"))


def approx_daily_active_posts(spark: SparkSession, base: str) -> DataFrame:
    return sketches.approx_daily_active_posts(load(spark, base, "votes"), load(spark, base, "comments"))


def approx_tag_heavy_hitters(spark: SparkSession, base: str, as_of: dt.date = AS_OF,
                             phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    return sketches.approx_tag_heavy_hitters(load(spark, base, "votes"), load(spark, base, "posts"),
                                             as_of, phi, eps)


def approx_metric_quantiles(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    return sketches.approx_metric_quantiles(_feed(spark, base, as_of))


def sampled_feed_estimate(spark: SparkSession, base: str, as_of: dt.date = AS_OF,
                          fraction: float = 0.1) -> DataFrame:
    return sketches.sampled_feed_estimate(load(spark, base, "votes"), load(spark, base, "posts"),
                                          as_of, fraction)


# Learned queries -------------------------------------------------------------

def favorite_trend_regression(spark: SparkSession, base: str, start: dt.date = TRAIN_START,
                              end: dt.date = TRAIN_END) -> DataFrame:
    votes, comments, posts = _events(spark, base)
    return models.favorite_trend_regression(votes, comments, posts, start, end)


def trend_forecast(spark: SparkSession, base: str, as_of: dt.date = AS_OF, k: int = 10) -> DataFrame:
    votes, comments, posts = _events(spark, base)
    return models.trend_forecast(votes, comments, posts, _feed(spark, base, as_of), as_of, k)


def favorite_recommendations(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    return models.favorite_recommendations(load(spark, base, "votes"), load(spark, base, "posts"), k)


def tag_suggestion(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Tags for the questions that have none."""
    posts = load(spark, base, "posts")
    untagged = F.coalesce(F.size(distinct_tags(parse_tags("_Tags"))), F.lit(0)) <= 0
    return models.tag_suggestion(posts, posts.where(untagged), k)


# Added monitoring ------------------------------------------------------------

def feed_churn(spark: SparkSession, base: str, start: dt.date = SPAN_START,
               end: dt.date = SPAN_END) -> DataFrame:
    votes, comments, posts = _events(spark, base)
    return monitoring.feed_churn(votes, comments, posts, start, end)


def request_coverage(spark: SparkSession, base: str, as_of: dt.date = AS_OF, k: int = 10) -> DataFrame:
    requests = load(spark, base, "feed_requests")
    answers = ranking.answer_ranks(_feed(spark, base, as_of), requests, k)
    return monitoring.request_coverage(answers, requests, k)


# Questions for a reader ------------------------------------------------------

def also_favorited(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return personal.also_favorited(load(spark, base, "topic_favorites"), k)


def similar_questions(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    return similar.similar_questions(load(spark, base, "topic_questions"), k)


def personal_feed(spark: SparkSession, base: str, as_of: dt.date = AS_OF, k: int = 10) -> DataFrame:
    return personal.personal_feed(load(spark, base, "votes"), load(spark, base, "posts"), _feed(spark, base, as_of), as_of, k)


def answerer_routing(spark: SparkSession, base: str, as_of: dt.date = AS_OF, k: int = 5) -> DataFrame:
    return personal.answerer_routing(_feed(spark, base, as_of), load(spark, base, "posts"), k)
