"""Ranking the feed for tag requests.

A request is typed tag text plus one of eight metric names.  Its answer is
the feed rows carrying every requested tag, with a non-null metric value
(0 stays), ordered by the value descending and ``_PostId`` ascending, cut at
k rows and ranked from 1.

Top-k uses Spark's bounded plans: ``orderBy().limit()`` becomes a
``TakeOrderedAndProject`` (k rows per partition, no global sort), and
``row_number() <= k`` over a partitioned window becomes a
``WindowGroupLimit`` that keeps k rows per group on each partition before
the shuffle, so a hot tag or request never moves more than k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.tags import (
    METRICS, distinct_tags, has_all_tags, is_valid_metric, metric_column, metric_value, query_tokens,
)
from trendlake.operators.feed import FEED_COLUMNS
from trendlake.session import ensure_checkpoint_dir

RESULT_COLUMNS = FEED_COLUMNS[:12]
TEXT_COLUMNS = ("_Title", "_Body")


def _order(value: str | Column = "metric_value") -> list[Column]:
    v = F.col(value) if isinstance(value, str) else value
    return [v.desc(), F.col("_PostId").asc()]


def top_k(df: DataFrame, value: str | Column, k: int = 10) -> DataFrame:
    """The first k rows by value descending then ``_PostId``, with ``rank``."""
    limited = df.orderBy(*_order(value)).limit(k)
    return limited.withColumn("rank", F.row_number().over(Window.orderBy(*_order(value))))


def top_k_per_group(df: DataFrame, groups: list[str], value: str | Column = "metric_value",
                    k: int = 10) -> DataFrame:
    """The first k rows of every group, ranked 1..k."""
    w = Window.partitionBy(*groups).orderBy(*_order(value))
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def with_texts(answers: DataFrame, posts: DataFrame) -> DataFrame:
    """Add title and body to ranked answers."""
    return answers.join(posts.select(F.col("_Id").alias("_PostId"), *TEXT_COLUMNS), "_PostId")


def popular_posts(feed: DataFrame, tag_text: str | None, metric: str, k: int = 10,
                  posts: DataFrame | None = None) -> DataFrame:
    """Answer one request on one feed: rank, then the feed's first 12 columns.

    With ``posts`` given, only the k winners take their texts from it, so a
    feed built for this request never moves the bodies of all its questions.
    """
    col = metric_column(metric)
    tokens = query_tokens(F.lit(tag_text).cast("string"))
    if posts is not None:
        feed = feed.drop(*TEXT_COLUMNS)
    matches = feed.where(has_all_tags("tags", tokens) & col.isNotNull())
    ranked = top_k(matches.withColumn("metric_value", col), "metric_value", k)
    if posts is not None:
        ranked = with_texts(ranked, posts)
    return ranked.select(F.col("rank").cast("int"), *RESULT_COLUMNS)


def popular_posts_all_metrics(feed: DataFrame, tag_text: str | None, k: int = 10) -> DataFrame:
    """One request under each of the eight metrics: metric, rank, post, value.

    The feed is filtered once and unpivoted to one row per post and metric,
    then ranked per metric.
    """
    tokens = query_tokens(F.lit(tag_text).cast("string"))
    matches = feed.where(has_all_tags("tags", tokens))
    long = unpivot_metrics(matches)
    ranked = top_k_per_group(long, ["metric"], "metric_value", k)
    return ranked.select("metric", F.col("rank").cast("int"), "_PostId", "metric_value")


def unpivot_metrics(feed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per feed row and metric with a non-null value."""
    pairs = F.array(*[
        F.struct(F.lit(name).alias("metric"), F.col(col).cast("bigint").alias("metric_value"))
        for name, col in METRICS.items()])
    return (feed.select("_PostId", *extra, F.explode(pairs).alias("_m"))
            .select("_PostId", *extra, "_m.metric", "_m.metric_value")
            .where(F.col("metric_value").isNotNull()))


def tag_leaderboard(feed: DataFrame, metric: str, k: int = 10) -> DataFrame:
    """For every tag, its top k feed rows by one metric.

    Tags are the distinct non-empty elements of each row's tags, as stored.
    """
    col = metric_column(metric)
    rows = (feed.where(col.isNotNull())
            .select("_PostId", col.alias("metric_value"), F.explode(distinct_tags("tags")).alias("tag")))
    ranked = top_k_per_group(rows, ["tag"], "metric_value", k)
    return ranked.select("tag", F.col("rank").cast("int"), "_PostId", "metric_value")


def request_tokens(requests: DataFrame) -> DataFrame:
    """Each request's normalized tag tokens and their number."""
    return requests.select(
        "request_id", query_tokens("tag_text").alias("tokens")
    ).withColumn("n_tokens", F.size("tokens").cast("int"))


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Requests whose metric is null or not exactly one of the eight names."""
    return requests.where(~is_valid_metric("metric")).select(
        "request_id", "metric",
        F.when(F.col("metric").isNull(), "missing").otherwise("unknown").alias("reason"))


def _valid_requests(requests: DataFrame) -> DataFrame:
    """Requests with a valid metric, each with the key of its query.

    Equal requests give equal answers, so answers are found per distinct
    query: the sorted distinct tokens plus the metric.
    """
    reqs = (requests.where(is_valid_metric("metric"))
            .select("request_id", "metric", F.array_sort(F.array_distinct(query_tokens("tag_text"))).alias("tokens")))
    # Tokens hold no white space, so joining them with a space is a lossless key.
    return reqs.withColumn("query_key", F.concat_ws(" ", "tokens"))


def _rank_queries(feed: DataFrame, reqs: DataFrame, k: int) -> DataFrame:
    """The top k of every distinct query: ``query_key, metric, rank, _PostId``.

    * A query with tokens probes the feed through its rarest token (fewest
      feed rows carry it), an equi-join on one tag instead of a join on a
      containment predicate, which would be a nested loop over all pairs.
      Candidates are checked for the remaining tokens and ranked per query.
    * A query without tokens is the unfiltered top-k of its metric, computed
      once per metric.
    """
    queries = reqs.select("query_key", "tokens", "metric").distinct()
    rows = feed.select("_PostId", "tags", *METRICS.values())
    feed_tags = rows.select("_PostId", "tags", *METRICS.values(),
                            F.explode(distinct_tags("tags")).alias("tag"))
    tag_sizes = feed_tags.groupBy("tag").agg(F.count(F.lit(1)).alias("_rows"))

    tagged = queries.where(F.size("tokens") > 0)
    probes = (tagged.select("query_key", "metric", F.explode("tokens").alias("tag"))
              .join(tag_sizes, "tag", "left")
              .groupBy("query_key", "metric")
              .agg(F.min_by("tag", F.coalesce(F.col("_rows"), F.lit(0))).alias("tag"),
                   F.min(F.coalesce(F.col("_rows"), F.lit(0))).alias("_rows"))
              .where(F.col("_rows") > 0)
              .join(tagged, ["query_key", "metric"]))
    candidates = (probes.join(feed_tags, "tag")
                  .where(has_all_tags("tags", "tokens"))
                  .withColumn("metric_value", metric_value("metric"))
                  .where(F.col("metric_value").isNotNull()))
    tagged_top = top_k_per_group(candidates, ["query_key", "metric"], "metric_value", k)

    untagged = queries.where(F.size("tokens") == 0).select("query_key", "metric")
    metric_top = top_k_per_group(unpivot_metrics(rows), ["metric"], "metric_value", k)
    untagged_top = untagged.join(metric_top, "metric")
    return (tagged_top.select("query_key", "metric", "rank", "_PostId")
            .unionByName(untagged_top.select("query_key", "metric", "rank", "_PostId")))


def _stored_once(feed: DataFrame, columns: list[str]) -> DataFrame:
    ensure_checkpoint_dir(feed.sparkSession)
    return feed.select(*columns).checkpoint()


def answer_ranks(feed: DataFrame, requests: DataFrame, k: int = 10) -> DataFrame:
    """Which posts answer each request, without their columns: ``request_id, rank, _PostId``."""
    reqs = _valid_requests(requests)
    feed = _stored_once(feed, ["_PostId", "tags", *METRICS.values()])
    answers = _rank_queries(feed, reqs, k)
    return (reqs.select("request_id", "query_key", "metric").join(answers, ["query_key", "metric"])
            .select("request_id", F.col("rank").cast("int"), "_PostId"))


def popular_posts_batch(feed: DataFrame, requests: DataFrame, k: int = 10,
                        materialize: bool = True, posts: DataFrame | None = None) -> DataFrame:
    """Answer every request at once, as ``popular_posts`` answers each alone.

    Requests with an invalid metric yield nothing (see ``rejected_requests``).
    Several branches read the feed, so unless ``materialize`` is off (for a
    feed that is stored already) it is checkpointed once to the shared
    checkpoint folder.  With ``posts`` given, texts are left out of that copy
    and only winners take theirs from it.  Answers get their columns per
    distinct query, before they meet the requests, of which very many may ask the same.
    """
    reqs = _valid_requests(requests)
    if posts is not None:
        feed = feed.drop(*TEXT_COLUMNS)
    columns = [c for c in RESULT_COLUMNS if c in feed.columns]
    feed = _stored_once(feed, columns) if materialize else feed.select(*columns)
    answers = _rank_queries(feed, reqs, k).join(feed, "_PostId")
    if posts is not None:
        answers = with_texts(answers, posts)
    return (reqs.select("request_id", "query_key", "metric").join(answers, ["query_key", "metric"])
            .select("request_id", F.col("rank").cast("int"), *RESULT_COLUMNS))
