"""Data-quality checks: reconciliation with the snapshot, orphans, copies, lateness.

The event tables may hold exact copies of rows (a batch loaded twice); rows
that share an ``_Id`` are copies.  Where a check counts votes or comments
"once per id", rows are first reduced to one per ``_Id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.dates import event_day
from trendlake.operators.activity import favorites
from trendlake.operators.feed import questions
from trendlake.session import ensure_checkpoint_dir

UP, DOWN = 2, 3

# Order used to pick one row among rows sharing an _Id: greatest first, nulls lowest.
VOTE_PREFERENCE = ("_CreationDate", "_PostId", "_VoteTypeId", "_UserId", "_BountyAmount")

# Ids per block when scanning votes in arrival order; bounds the rows one task orders.
ARRIVAL_BLOCK = 1 << 16


def _distinct_ids_per_post(events: DataFrame) -> DataFrame:
    return (events.where(F.col("_PostId").isNotNull())
            .groupBy("_PostId").agg(F.count_distinct("_Id").alias("events")))


def favorite_count_reconcile(votes: DataFrame, posts: DataFrame) -> DataFrame:
    """Questions whose favorite total differs from their distinct favorite votes."""
    counted = _distinct_ids_per_post(favorites(votes))
    q = questions(posts).select("_Id", F.coalesce("_FavoriteCount", F.lit(0)).alias("snapshot"))
    joined = q.join(counted, q["_Id"] == counted["_PostId"], "left").select(
        "_Id", "snapshot", F.coalesce("events", F.lit(0)).alias("events"))
    return (joined.where(F.col("snapshot") != F.col("events"))
            .withColumn("difference", F.col("snapshot") - F.col("events")))


def comment_count_reconcile(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Posts whose comment total is null or differs from their distinct comments."""
    counted = _distinct_ids_per_post(comments)
    p = posts.select("_Id", F.col("_CommentCount").alias("snapshot"))
    joined = p.join(counted, p["_Id"] == counted["_PostId"], "left").select(
        "_Id", "snapshot", F.coalesce("events", F.lit(0)).alias("events"))
    return (joined.where(F.col("snapshot").isNull() | (F.col("snapshot") != F.col("events")))
            .withColumn("difference", F.col("snapshot") - F.col("events")))


def answer_count_reconcile(posts: DataFrame) -> DataFrame:
    """Questions whose answer total differs from the answers in the snapshot."""
    present = (posts.where((F.col("_PostTypeId") == 2) & F.col("_ParentId").isNotNull())
               .groupBy("_ParentId").agg(F.count(F.lit(1)).alias("present")))
    q = questions(posts).select("_Id", F.coalesce("_AnswerCount", F.lit(0)).alias("snapshot"))
    joined = q.join(present, q["_Id"] == present["_ParentId"], "left").select(
        "_Id", "snapshot", F.coalesce("present", F.lit(0)).alias("present"))
    return joined.where(F.col("snapshot") != F.col("present"))


def orphan_events(votes: DataFrame, comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Events per table and post id that is null or absent from the snapshot.

    Events are aggregated per post before the anti-join, so the join sees
    one row per id however many events a post has.
    """
    ids = posts.select(F.col("_Id").alias("_PostId"))
    parts = []
    for name, events in (("votes", votes), ("comments", comments)):
        per_post = events.groupBy("_PostId").agg(
            F.count(F.lit(1)).alias("events"),
            F.min(event_day("_CreationDate")).alias("first_day"),
            F.max(event_day("_CreationDate")).alias("last_day"))
        orphans = per_post.join(ids, "_PostId", "left_anti")
        parts.append(orphans.select(F.lit(name).alias("table_name"), "_PostId", "events",
                                    "first_day", "last_day"))
    return parts[0].unionByName(parts[1])


def duplicate_event_rows(votes: DataFrame, comments: DataFrame) -> DataFrame:
    """Ids held by more than one row, with whether all their rows are identical.

    Rows are compared by two 64-bit hashes of their content, so texts are
    hashed where they are read and never shuffled.
    """
    parts = []
    for name, events in (("votes", votes), ("comments", comments)):
        # JSON names each field and leaves out nulls, so different rows give different text.
        content = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in events.columns]))
        rows = events.select("_Id", content.alias("_c")).select(
            "_Id", F.xxhash64("_c").alias("_a"), F.xxhash64(F.lit(1), "_c").alias("_b"))
        per_id = rows.groupBy("_Id").agg(
            F.count(F.lit(1)).alias("copies"),
            ((F.min("_a") == F.max("_a")) & (F.min("_b") == F.max("_b"))).alias("identical"))
        parts.append(per_id.where(F.col("copies") > 1)
                     .select(F.lit(name).alias("table_name"), "_Id", "copies", "identical"))
    return parts[0].unionByName(parts[1])


def dedup_votes(votes: DataFrame) -> DataFrame:
    """One row per vote id; among differing copies the greatest by ``VOTE_PREFERENCE``.

    Struct ordering compares fields left to right with nulls lowest, which is
    exactly the preference order, and ``max`` aggregates partially before
    the shuffle.
    """
    best = votes.groupBy("_Id").agg(F.max(F.struct(*VOTE_PREFERENCE)).alias("_v"))
    return best.select("_Id", "_v._PostId", "_v._VoteTypeId", "_v._UserId", "_v._BountyAmount",
                       "_v._CreationDate")


def latest_day_before(dated: DataFrame, block: int = ARRIVAL_BLOCK) -> DataFrame:
    """For each row of ``_Id, date``, the greatest date among rows with a smaller ``_Id``.

    Rows are cut into blocks of ``block`` consecutive ids and blocks into
    groups of ``block`` blocks.  Running maxima are taken
    inside each block, inside each group of block maxima, and over the
    group maxima, and combined; the only window without a partition runs
    over one row per group of blocks.
    """
    rows = (dated.withColumn("_block", F.floor(F.col("_Id") / block))
            .withColumn("_group", F.floor(F.col("_block") / block)))
    earlier = Window.unboundedPreceding
    blocks = rows.groupBy("_group", "_block").agg(F.max("date").alias("_block_max"))
    groups = blocks.groupBy("_group").agg(F.max("_block_max").alias("_group_max"))
    before_group = groups.select(
        "_group", F.max("_group_max").over(Window.orderBy("_group").rowsBetween(earlier, -1)).alias("_g"))
    before_block = (blocks.select(
        "_group", "_block",
        F.max("_block_max").over(Window.partitionBy("_group").orderBy("_block").rowsBetween(earlier, -1))
        .alias("_b"))
        .join(before_group, "_group")
        .select("_block", F.greatest("_b", "_g").alias("_before_block")))
    inside = Window.partitionBy("_block").orderBy("_Id").rowsBetween(earlier, -1)
    return (rows.withColumn("_inside", F.max("date").over(inside))
            .join(before_block, "_block")
            .withColumn("prior_max", F.greatest("_inside", "_before_block"))
            .drop("_block", "_group", "_inside", "_before_block"))


def late_votes(votes: DataFrame, slack_days: int = 1, block: int = ARRIVAL_BLOCK) -> DataFrame:
    """Votes whose day is more than ``slack_days`` before the latest earlier day.

    Arrival order is ``_Id`` order; copies of a vote count once and votes
    without a day are ignored.  The latest earlier day comes from
    ``latest_day_before``, so no task orders more than one block of votes.
    Three of its branches read the votes without copies, which are therefore checkpointed once.
    """
    ensure_checkpoint_dir(votes.sparkSession)
    dated = (dedup_votes(votes).select("_Id", "_PostId", event_day("_CreationDate").alias("date"))
             .where(F.col("date").isNotNull()).checkpoint())
    scanned = latest_day_before(dated, block)
    late = scanned.where(F.col("prior_max").isNotNull()
                         & (F.col("date") < F.date_sub(F.col("prior_max"), slack_days)))
    return late.select("_Id", "_PostId", "date", "prior_max",
                       F.datediff("prior_max", "date").cast("int").alias("lateness_days"))


def score_from_votes(votes: DataFrame, posts: DataFrame) -> DataFrame:
    """Up and down votes per post (once per id) against the snapshot score."""
    ud = votes.where(F.col("_VoteTypeId").isin(UP, DOWN) & F.col("_PostId").isNotNull())
    counted = ud.groupBy("_PostId").agg(
        F.count_distinct(F.when(F.col("_VoteTypeId") == UP, F.col("_Id"))).alias("up"),
        F.count_distinct(F.when(F.col("_VoteTypeId") == DOWN, F.col("_Id"))).alias("down"))
    joined = counted.join(posts.select("_Id", F.col("_Score").alias("snapshot")),
                          counted["_PostId"] == F.col("_Id"))
    return joined.select("_Id", "up", "down", (F.col("up") - F.col("down")).alias("net"), "snapshot",
                         (F.col("snapshot") - (F.col("up") - F.col("down"))).alias("gap"))
