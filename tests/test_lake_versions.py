"""Jobs that store data: reruns, corrected input, late events and stops at any point."""

import datetime as dt

import pytest
from conftest import rows_of
from pyspark.sql import functions as F

from trendlake.operators.feed import trending_feed
from trendlake.plans import jobs
from trendlake.session import run_dir

LINES = "file_name string, line_no bigint, line string"


def dump(spark, **files):
    """Made-up dump lines of one site."""
    return spark.createDataFrame([(f"s/{name}.xml", i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)], LINES)


def vote(i, day, post=1):
    return f'<row Id="{i}" PostId="{post}" VoteTypeId="5" CreationDate="{day}T00:00:00.000" />'


@pytest.fixture
def root(spark):
    return run_dir(spark, "t-versions")


def counts(spark, lake):
    return {r.file_name: (r.stored_rows, r.quarantined) for r in jobs.stored_file_counts(spark, lake).collect()}


def test_a_corrected_file_leaves_none_of_its_old_rows(spark, root):
    before = dump(spark, Votes=["<votes>", vote(1, "2024-03-01"), vote(2, "2024-03-02"), '<row Id="x" />'], Posts=["<posts>", "</posts>"])
    after = dump(spark, Votes=["<votes>", vote(1, "2024-03-05"), vote(2, "2024-03-02")])
    jobs.ingest_dump_resumable(spark, before, f"{root}/lake", f"{root}/staging")
    assert counts(spark, f"{root}/lake") == {"s/Votes.xml": (2, 1), "s/Posts.xml": (0, 0)}
    jobs.ingest_dump_resumable(spark, after, f"{root}/lake", f"{root}/staging", force=True)
    assert counts(spark, f"{root}/lake") == {"s/Votes.xml": (2, 0), "s/Posts.xml": (0, 0)}
    votes = jobs.read_ingested(spark, f"{root}/lake", "votes")
    assert sorted((r._Id, str(r.date)) for r in votes.collect()) == [(1, "2024-03-05"), (2, "2024-03-02")]
    assert jobs.read_ingested(spark, f"{root}/lake", "comments").count() == 0


def test_repeated_votes_are_replaced_in_the_stored_days(spark, root):
    day = F.to_timestamp_ntz("day").alias("_CreationDate")
    # Vote 2 is stored three times, on two days and without one.
    rows = [(1, "2024-03-01"), (2, "2024-03-01"), (2, "2024-03-02"), (2, None), (3, None), (4, "2024-03-03")]
    votes = spark.createDataFrame(rows, "_Id bigint, day string").select(
        "_Id", *[F.lit(1).cast("bigint").alias(c) for c in ("_PostId", "_VoteTypeId", "_UserId", "_BountyAmount")], day)
    jobs.store_votes(votes, root)
    untouched = spark.read.parquet(f"{root}/rows").where("date = '2024-03-03'").count()
    got = jobs.replace_repeated_votes(spark, root, votes.schema)
    want = [(1, "2024-03-01"), (2, "2024-03-02"), (3, "None"), (4, "2024-03-03")]
    assert got.columns == votes.columns and sorted((r._Id, str(r._CreationDate)[:10]) for r in got.collect()) == want
    assert sorted((r._Id, str(r.date)) for r in jobs.read_votes(spark, root, votes.schema).collect()) == want
    assert spark.read.parquet(f"{root}/rows").where("date = '2024-03-03'").count() == untouched  # not written again


def test_a_site_feed_is_the_same_after_a_rerun(spark, tmp_path, root):
    post = '<row Id="1" PostTypeId="1" Title="t" Tags="&lt;a&gt;" />'
    for site in ("a", "b"):
        (tmp_path / site).mkdir()
        (tmp_path / site / "Posts.xml").write_text(f"<posts>\n{post}\n</posts>\n")
        (tmp_path / site / "Votes.xml").write_text(f"<votes>\n{vote(1, '2024-03-01')}\n</votes>\n")
    paths = [str(tmp_path), f"{root}/lake", f"{root}/staging", f"{root}/served", "2024-03-02"]
    first = rows_of(jobs.multi_site_feed(spark, *paths))
    assert [r[0] for r in first] == ["a", "b"] and rows_of(jobs.multi_site_feed(spark, *paths)) == first


def test_any_day_of_stored_intervals_gives_its_feed(spark, sf0001, root):
    votes, comments, posts = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("votes", "comments", "posts"))
    jobs.store_feed_intervals(spark, votes, comments, posts, "2024-03-01", "2024-04-10", root)
    for day in ("2024-03-01", "2024-03-20", "2024-04-10"):
        assert rows_of(jobs.feed_from_intervals(spark, root, day)) == rows_of(trending_feed(votes, comments, posts, day))
    assert jobs.feed_from_intervals(spark, root, "2024-04-11").count() == 0
    assert jobs.store_feed_intervals(spark, votes, comments, posts, "2024-03-02", "2024-03-01", f"{root}/none").count() == 0
