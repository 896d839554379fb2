"""Streaming jobs: favorite counts, the live feed, windows, requests and ingestion."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.dates import HORIZONS, event_day, event_instant, horizon_flag, in_trailing_days, instant_day
from trendlake.operators.activity import favorites
from trendlake.operators.feed import attach_questions, project_feed
from trendlake.operators.ranking import popular_posts_batch, rejected_requests
from trendlake.operators.tag_stats import question_tag_rows
from trendlake.sources import xml_dump
from trendlake.streaming.sinks import latest_counts, run_until_caught_up, write_batch


# Per-post daily favorites ----------------------------------------------------

def daily_favorite_stream(votes: DataFrame) -> DataFrame:
    """Running favorites per post and day; late rows of any age still count."""
    fav = favorites(votes).select("_PostId", event_day("_CreationDate").alias("date"))
    return (fav.where(F.col("_PostId").isNotNull() & F.col("date").isNotNull())
            .groupBy("_PostId", "date").agg(F.count(F.lit(1)).alias("favorites")))


def run_daily_favorites(votes: DataFrame, sink: str, checkpoint: str) -> None:
    """Keep the per-post daily favorite counts at ``sink`` current; ``daily_favorites_result`` reads them."""
    counts = daily_favorite_stream(votes)
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_batch(df, sink, batch_id))
    run_until_caught_up(writer, checkpoint)


def daily_favorites_result(spark: SparkSession, sink: str) -> DataFrame:
    return latest_counts(spark, sink, ["_PostId", "date"], "favorites")


def run_late_limited_favorites(votes: DataFrame, sink: str, checkpoint: str,
                               lateness: str = "2 days") -> None:
    """Daily favorites per post, closing each day once the watermark passes it.

    Votes that arrive after their day is closed are dropped, and closed
    days leave the state store, so state stays bounded by the lateness.
    Each micro-batch stores the running counts it changed, those of open
    days included; ``late_limited_result`` reads the latest of each.
    """
    fav = (favorites(votes).where(F.col("_PostId").isNotNull() & F.col("_CreationDate").isNotNull())
           .withColumn("_at", event_instant("_CreationDate")))
    counts = (fav.withWatermark("_at", lateness)
              .groupBy("_PostId", F.window("_at", "1 day").alias("day"))
              .agg(F.count(F.lit(1)).alias("favorites"))
              .select("_PostId", instant_day("day.start").alias("date"), "favorites"))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_batch(df, sink, batch_id))
    run_until_caught_up(writer, checkpoint)


def late_limited_result(spark: SparkSession, sink: str) -> DataFrame:
    """Favorites per post and day as of the last micro-batch."""
    return latest_counts(spark, sink, ["_PostId", "date"], "favorites")


# The live feed ---------------------------------------------------------------

def activity_stream(votes: DataFrame, comments: DataFrame, as_of: dt.date,
                    horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Running favorite and comment counts per post for one as-of date."""
    longest = max(horizons)
    fav = (in_trailing_days(favorites(votes), as_of, longest)
           .select("_PostId", event_day("_CreationDate").alias("_day"), F.lit(True).alias("_fav")))
    com = (in_trailing_days(comments, as_of, longest)
           .select("_PostId", event_day("_CreationDate").alias("_day"), F.lit(False).alias("_fav")))
    events = fav.unionByName(com).where(F.col("_PostId").isNotNull() & F.col("_day").isNotNull())
    aggs = []
    for kind, is_kind in (("favorites", F.col("_fav")), ("comments", ~F.col("_fav"))):
        for n in sorted(horizons):
            cond = is_kind if n == longest else is_kind & horizon_flag(F.col("_day"), as_of, n)
            aggs.append(F.count(F.when(cond, 1)).alias(f"_{kind}_{n}"))
    return events.groupBy("_PostId").agg(*aggs)


def feed_from_activity(counts: DataFrame, posts: DataFrame, as_of: dt.date,
                       horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Feed rows from per-post running counts (null for a kind with no event)."""
    longest = max(horizons)
    out = [F.col("_PostId")]
    for kind in ("favorites", "comments"):
        present = F.col(f"_{kind}_{longest}") > 0
        out += [F.when(present, F.col(f"_{kind}_{n}")).alias(f"num_{kind}_{n}d") for n in sorted(horizons)]
    activity = counts.select(*out, F.lit(as_of).alias("date"))
    return project_feed(attach_questions(activity, posts))


def run_trending_feed(votes: DataFrame, comments: DataFrame, posts: DataFrame, as_of: dt.date,
                      feed_path: str, checkpoint: str) -> None:
    """Keep the feed for ``as_of`` current as events stream in.

    The stream only admits events inside the 28-day horizon, so its state
    holds one row per recently active post.  It runs in complete mode:
    every micro-batch receives the current counts of all those posts,
    rebuilds the feed from them and replaces the published feed as a whole,
    which is idempotent when a batch is replayed after a restart.
    """
    def publish(counts: DataFrame, batch_id: int) -> None:
        feed_from_activity(counts, posts, as_of).write.mode("overwrite").parquet(feed_path)

    writer = activity_stream(votes, comments, as_of).writeStream.outputMode("complete").foreachBatch(publish)
    run_until_caught_up(writer, checkpoint)


# Trailing comments for the latest day ----------------------------------------

def run_comment_days(comments: DataFrame, sink: str, checkpoint: str, horizon_days: int = 28) -> None:
    """Running comments per post and day, forgetting days too old to matter.

    Only days within the longest horizon of the latest day seen can ever
    count, so a watermark of that length drops older rows and evicts their
    state without changing the result.  Comments without a post stay, since
    they too can set the latest day.
    """
    rows = comments.where(F.col("_CreationDate").isNotNull()).withColumn("_at", event_instant("_CreationDate"))
    counts = (rows.withWatermark("_at", f"{horizon_days} days")
              .groupBy("_PostId", F.window("_at", "1 day").alias("day"))
              .agg(F.count(F.lit(1)).alias("comments"))
              .select("_PostId", instant_day("day.start").alias("date"), "comments"))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_batch(df, sink, batch_id))
    run_until_caught_up(writer, checkpoint)


def trailing_comments_for_latest_day(spark: SparkSession, sink: str,
                                     horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Trailing comment counts per post as of the latest day held at ``sink``."""
    daily = latest_counts(spark, sink, ["_PostId", "date"], "comments")
    latest = spark.read.parquet(sink).agg(F.max("date")).first()[0]
    if latest is None:
        return daily.select("_PostId", *[F.lit(0).cast("bigint").alias(f"num_comments_{n}d")
                                         for n in sorted(horizons)], "date").where(F.lit(False))
    longest = max(horizons)
    recent = daily.where(F.col("_PostId").isNotNull()
                         & (F.col("date") > F.lit(latest - dt.timedelta(days=longest)))
                         & (F.col("date") <= F.lit(latest)))
    aggs = [F.sum(F.when(F.col("date") > F.lit(latest - dt.timedelta(days=n)), F.col("comments"))
                  .otherwise(0)).cast("bigint").alias(f"num_comments_{n}d") for n in sorted(horizons)]
    return recent.groupBy("_PostId").agg(*aggs).withColumn("date", F.lit(latest))


# Sliding tag windows ---------------------------------------------------------

def run_tag_windows(votes: DataFrame, posts: DataFrame, sink: str, checkpoint: str) -> None:
    """Keep the favorites per tag and day at ``sink`` current; ``tag_windows_result`` adds them up to sliding windows.

    The vote stream is joined to the static question tags; no watermark is
    set, so late votes of any age update their windows.  A vote touches one running
    count per tag, not one for each window that holds its day.
    """
    fav = favorites(votes).where(F.col("_PostId").isNotNull() & F.col("_CreationDate").isNotNull())
    tags = question_tag_rows(posts).select(F.col("_Id").alias("_PostId"), "tag")
    counts = (fav.select("_PostId", event_day("_CreationDate").alias("date")).join(tags, "_PostId")
              .groupBy("tag", "date").agg(F.count(F.lit(1)).alias("favorites")))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_batch(df, sink, batch_id))
    run_until_caught_up(writer, checkpoint)


def tag_windows_result(spark: SparkSession, sink: str, days: int = 7) -> DataFrame:
    """Favorites per tag in sliding windows of ``days`` days, moving by one day."""
    ends = F.sequence("date", F.date_add("date", days - 1))
    return (latest_counts(spark, sink, ["tag", "date"], "favorites").select("tag", F.explode(ends).alias("window_end"), "favorites")
            .groupBy("tag", "window_end").agg(F.sum("favorites").alias("favorites")))


# Requests --------------------------------------------------------------------

def run_request_answers(requests: DataFrame, feed: DataFrame, answers: str, rejected: str,
                        checkpoint: str, k: int = 10) -> None:
    """Answer each arriving request against a fixed, stored feed, once.

    Requests with an invalid metric go to the ``rejected`` side output and
    do not stop the stream.
    """
    def answer(batch: DataFrame, batch_id: int) -> None:
        write_batch(popular_posts_batch(feed, batch, k, materialize=False), answers, batch_id)
        write_batch(rejected_requests(batch), rejected, batch_id)

    run_until_caught_up(requests.writeStream.foreachBatch(answer), checkpoint)


# Dump ingestion --------------------------------------------------------------

def run_dump_ingest(lines: DataFrame, lake_path: str, checkpoint: str) -> None:
    """Parse arriving dump lines; store records by kind and quarantine bad ones."""
    def store(batch: DataFrame, batch_id: int) -> None:
        parsed = xml_dump.parse_lines(batch).persist()
        try:
            for kind in xml_dump.FIELDS:
                write_batch(xml_dump.records_of(parsed, kind, keep_line=False, keep_file=True),
                            f"{lake_path}/{kind}", batch_id)
            write_batch(xml_dump.rejected_lines(parsed), f"{lake_path}/rejected", batch_id)
            write_batch(batch.select("file_name").distinct(), f"{lake_path}/files", batch_id)
        finally:
            parsed.unpersist()

    run_until_caught_up(lines.writeStream.foreachBatch(store), checkpoint)


def ingested_file_counts(spark: SparkSession, lake_path: str) -> DataFrame:
    """Per file that has arrived: rows held in the stored tables and lines in quarantine."""
    def stored(name: str) -> DataFrame:
        return spark.read.schema("file_name string").parquet(f"{lake_path}/{name}")

    return xml_dump.count_by_file(stored("files"), [stored(kind) for kind in xml_dump.FIELDS], stored("rejected"))
