"""Reading dump files from storage, SQL text with parameters, and link helpers."""

from __future__ import annotations

import datetime as dt
import os

from trendlake.operators.feed import trending_feed
from trendlake.plans.sql_views import trending_feed_sql
from trendlake.session import run_dir
from trendlake.sources.archive import archive_links, extract_links

from conftest import rows_of

# A made-up Posts.xml with a byte-order mark, CRLF endings and one broken row.
POSTS_XML = (
    '﻿<?xml version="1.0" encoding="utf-8"?>\r\n<posts>\r\n'
    '  <row Id="1" PostTypeId="1" Title="a &amp; b" Body="&lt;p&gt;x&lt;/p&gt;&#xA;" '
    'Tags="&lt;c++&gt;&lt;.net&gt;" CommentCount="5" FavoriteCount="9" />\r\n'
    '  <row Id="2" PostTypeId="2" Body="" CommentCount="0" />\r\n'
    '  <row Id="3 />\r\n'
    "</posts>\r\n"
)


def test_feed_from_sql_text_equals_dataframe_form(spark, sf001):
    votes, comments, posts = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("votes", "comments", "posts"))
    as_of = dt.date(2024, 5, 1)
    assert rows_of(trending_feed_sql(spark, votes, comments, posts, as_of)) == rows_of(
        trending_feed(votes, comments, posts, as_of))


def test_extract_and_filter_links(spark):
    # A made-up page with one archive link among others.
    pages = spark.createDataFrame([(1, "https://m/", '<a href="x.7z">x</a><a href="y.zip">y</a><a name="n">')],
                                  "page_id bigint, url string, html string")
    links = extract_links(pages).collect()
    assert [(r.pos, r.href) for r in links] == [(1, "x.7z"), (2, "y.zip")]
    assert [r.href for r in archive_links(extract_links(pages)).collect()] == ["x.7z"]


def test_ingest_from_files_stores_tables(spark):
    from trendlake.plans import jobs

    root = run_dir(spark, "xml-ingest")
    local = root.split("://", 1)[-1]
    os.makedirs(f"{local}/dump/s1")
    with open(f"{local}/dump/s1/Posts.xml", "w", encoding="utf-8", newline="") as fh:
        fh.write(POSTS_XML)
    # Made-up votes file with one vote on each of two days.
    with open(f"{local}/dump/s1/Votes.xml", "w", encoding="utf-8") as fh:
        fh.write('<?xml version="1.0"?>\n<votes>\n'
                 '  <row Id="1" PostId="1" VoteTypeId="5" CreationDate="2024-03-01T00:00:00.000" />\n'
                 '  <row Id="2" PostId="1" VoteTypeId="2" CreationDate="2024-03-02T00:00:00.000" />\n</votes>\n')
    report = {r.file_name: (r.record_lines, r.parsed_rows, r.rejected_rows)
              for r in jobs.ingest_dump_files(spark, f"{root}/dump", f"{root}/lake", f"{root}/stage").collect()}
    assert report == {"s1/Posts.xml": (3, 2, 1), "s1/Votes.xml": (2, 2, 0)}
    votes = spark.read.parquet(f"{root}/lake/votes")
    assert sorted((r._Id, r.site, str(r.date)) for r in votes.collect()) == [
        (1, "s1", "2024-03-01"), (2, "s1", "2024-03-02")]
    assert spark.read.parquet(f"{root}/lake/posts").count() == 2
