"""Lake, snapshot, JDBC and history jobs: write semantics and round trips."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from trendlake.operators.feed import feed_backfill, trending_feed
from trendlake.plans import jobs, reports
from trendlake.session import run_dir

from conftest import rows_of


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


@pytest.fixture()
def folder(spark):
    return run_dir(spark, "test")


@pytest.fixture(scope="module")
def events(spark):
    # Made-up votes over three days plus one without a timestamp.
    return spark.createDataFrame([
        (1, 10, 5, 7, None, ts("2024-03-01T08:00:00")), (1, 10, 5, 7, None, ts("2024-03-01T08:00:00")),
        (2, 11, 2, None, None, ts("2024-03-02T00:00:00")), (3, 12, 8, 9, 50, ts("2024-03-03T23:59:59.997")),
        (4, 12, 5, None, None, None),
    ], "_Id bigint, _PostId bigint, _VoteTypeId bigint, _UserId bigint, _BountyAmount bigint, "
       "_CreationDate timestamp_ntz")


def test_history_and_catchup_equal_backfill(spark, sf0001, folder):
    votes, comments, posts = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("votes", "comments", "posts"))
    start, end = dt.date(2024, 4, 1), dt.date(2024, 4, 10)
    expected = rows_of(feed_backfill(votes, comments, posts, start, end))
    path = f"{folder}/catchup"
    jobs.daily_catchup(spark, votes, comments, posts, dt.date(2024, 4, 5), dt.date(2024, 4, 7), path)
    jobs.daily_catchup(spark, votes, comments, posts, start, end, path)
    again = jobs.daily_catchup(spark, votes, comments, posts, start, end, path, recompute=(dt.date(2024, 4, 6),))
    assert rows_of(again.select(*feed_backfill(votes, comments, posts, start, end).columns)) == expected
    report = jobs.feed_history_folder(spark, votes, comments, posts, start, end, f"{folder}/history")
    counts = {}
    for r in expected:
        counts[r[-1]] = counts.get(r[-1], 0) + 1
    assert {r.date: r.feed_rows for r in report.collect()} == counts


def test_a_date_computed_again_to_nothing_loses_its_rows(spark, sf0001, folder):
    votes, comments, posts = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("votes", "comments", "posts"))
    days = [dt.date(2024, 4, d) for d in (5, 6, 7)]
    before = rows_of(jobs.daily_catchup(spark, votes, comments, posts, days[0], days[-1], folder))
    after = jobs.daily_catchup(spark, votes.limit(0), comments.limit(0), posts, days[0], days[-1], folder, recompute=(days[1],))
    assert rows_of(after) == [r for r in before if r[-1] != days[1]]


def test_backfill_of_chosen_dates(spark, sf0001):
    votes, comments, posts = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("votes", "comments", "posts"))
    chosen = [dt.date(2024, 4, 2), dt.date(2024, 4, 9)]
    every = rows_of(feed_backfill(votes, comments, posts, *chosen))
    assert rows_of(feed_backfill(votes, comments, posts, *chosen, chosen)) == [r for r in every if r[-1] in chosen]


def test_ingest_report_counts_every_record_line(spark, sf0001):
    for r in reports.ingest_dump(spark, sf0001).collect():
        assert r.parsed_rows + r.rejected_rows == r.record_lines


def test_event_day_partition_counts(spark, sf0001):
    got = {(r.table_name, r.date): r.rows for r in reports.event_day_partitions(spark, sf0001).collect()}
    for name in ("votes", "comments"):
        df = spark.read.parquet(f"{sf0001}/{name}.parquet")
        expected = {(name, r.d): r.n for r in df.groupBy(F.to_date("_CreationDate").alias("d"))
                    .agg(F.count(F.lit(1)).alias("n")).collect()}
        assert {k: v for k, v in got.items() if k[0] == name} == expected
