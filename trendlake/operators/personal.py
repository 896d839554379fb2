"""Questions for a reader: companions of a question, and a feed by each user's interests."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.dates import event_day
from trendlake.functions.tags import distinct_tags, parse_tags
from trendlake.operators.activity import favorites
from trendlake.operators.feed import questions
from trendlake.operators.ranking import top_k_per_group
from trendlake.operators.tag_stats import question_tag_rows
from trendlake.session import ensure_checkpoint_dir

ANSWER = 2

# Pairs of questions that one task makes and counts.
TASK_PAIRS = 4_000_000


def also_favorited(favorite_events: DataFrame, k: int = 10, block: int = 1000) -> DataFrame:
    """For every question, the k questions most often favorited by the same users.

    Each unordered pair of one user's questions is made once and counted with
    partial aggregation; only the counted pairs are then turned both ways.
    A user's questions are dealt into blocks of about ``block``, and each pair of
    blocks is joined by itself, so no task makes all pairs of a busy user.  The number of
    tasks follows that of pairs, which grows faster than the favorites they come from.
    ``shared`` is the number of common users, ``users`` all of the companion's.
    """
    pairs = (favorite_events.where(F.col("_UserId").isNotNull() & F.col("_PostId").isNotNull())
             .select("_UserId", "_PostId").distinct())
    given = pairs.groupBy("_UserId").agg(F.count(F.lit(1)).alias("_n"))
    made = given.agg(F.sum(F.col("_n").cast("double") * F.col("_n"))).first()[0] or 0
    tasks = max(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(made / TASK_PAIRS))
    sizes = given.select("_UserId", F.ceil(F.col("_n") / block).cast("int").alias("_blocks"))
    dealt = pairs.join(sizes, "_UserId").withColumn("_own", F.pmod(F.xxhash64("_PostId"), "_blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    left = dealt.select("_UserId", "_PostId", F.col("_own").alias("_a"), every.alias("_b"))
    right = dealt.select("_UserId", F.col("_PostId").alias("companion_id"), every.alias("_a"), F.col("_own").alias("_b"))
    key = ["_UserId", "_a", "_b"]
    shared = (left.repartition(tasks, *key).join(right.repartition(tasks, *key), key).where(F.col("_PostId") < F.col("companion_id"))
              .groupBy("_PostId", "companion_id").agg(F.count(F.lit(1)).alias("shared")))
    both_ways = shared.select(F.explode(F.array(
        F.struct("_PostId", "companion_id", "shared"),
        F.struct(F.col("companion_id").alias("_PostId"), F.col("_PostId").alias("companion_id"), "shared"))).alias("p")).select("p.*")
    users = pairs.groupBy(F.col("_PostId").alias("companion_id")).agg(F.count(F.lit(1)).alias("users"))
    w = Window.partitionBy("_PostId").orderBy(F.col("shared").desc(), "users", "companion_id")
    return (both_ways.join(users, "companion_id").withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("_PostId", F.col("rank").cast("int"), "companion_id", "shared", "users"))


def personal_feed(votes: DataFrame, posts: DataFrame, feed: DataFrame, as_of: dt.date, k: int = 10,
                  n_interests: int = 3) -> DataFrame:
    """For every user, the k most favorited feed questions under the tags the user favors most.

    Questions that the user has favorited by ``as_of`` are left out.  A user with n
    favorites under a tag finds every possible answer among that tag's first
    k + n feed questions.  So users meet questions by tag and position, which
    gives k + n rows per interest however many questions carry the tag.
    """
    ensure_checkpoint_dir(votes.sparkSession)
    seen = (favorites(votes).where(F.col("_UserId").isNotNull() & (event_day("_CreationDate") <= F.lit(as_of)))
            .select("_UserId", "_PostId").distinct()
            .join(questions(posts).select(F.col("_Id").alias("_PostId")), "_PostId", "left_semi"))
    tags = question_tag_rows(posts).select(F.col("_Id").alias("_PostId"), "tag")
    by_size = Window.partitionBy("_UserId").orderBy(F.col("n").desc(), "tag")
    interests = (seen.join(tags, "_PostId").groupBy("_UserId", "tag").agg(F.count(F.lit(1)).alias("n"))
                 .withColumn("_at", F.row_number().over(by_size)).where(F.col("_at") <= n_interests)
                 .groupBy("_UserId").agg(F.collect_list(F.struct("tag", "n")).alias("interests"))).checkpoint()
    deepest = interests.agg(F.max(F.array_max("interests.n"))).first()[0] or 0

    rows = (feed.where(F.col("num_favorites_7d").isNotNull())
            .select("_PostId", "num_favorites_7d", distinct_tags("tags").alias("tags")))
    listed = top_k_per_group(rows.withColumn("tag", F.explode("tags")), ["tag"], "num_favorites_7d", k + deepest)
    wanted = (interests.select("_UserId", F.col("interests.tag").alias("_own"), F.explode("interests").alias("i"))
              .select("_UserId", "_own", F.col("i.tag").alias("tag"), F.explode(F.sequence(F.lit(1), (F.col("i.n") + k).cast("int"))).alias("rank")))
    found = (wanted.join(listed, ["tag", "rank"])
             .select("_UserId", "_PostId", "num_favorites_7d", F.size(F.array_intersect("tags", "_own")).alias("matched_tags"))
             .distinct().join(seen, ["_UserId", "_PostId"], "left_anti"))
    return (top_k_per_group(found, ["_UserId"], "num_favorites_7d", k)
            .select("_UserId", F.col("rank").cast("int"), "_PostId", "num_favorites_7d", "matched_tags"))


def _possible_answerers(wanted: DataFrame, of_user: DataFrame, k: int) -> DataFrame:
    """Users who may be among the k best for a set of tags: ``all_tags, _UserId``.

    ``of_user`` has each user's ``points`` and ``gain`` (points without negative scores) by set of tags.
    A tag's users are filed by the binary digits of their gain, so a set of tags reads only
    those with enough of it.
    """
    def digits(number: Column) -> Column:
        return F.length(F.bin(number))

    by_tag = of_user.where((F.size("set") == 1) & (F.col("gain") > 0)).select("_UserId", F.col("set")[0].alias("tag"), "gain")
    # A sum over single tags counts some losses more than once, which only lowers the bound.
    lost = of_user.where(F.size("set") == 1).groupBy("_UserId").agg(F.sum(F.col("gain") - F.col("points")).alias("lost"))
    safest = Window.partitionBy("tag").orderBy(F.col("sure").desc())
    sure = (by_tag.join(lost, "_UserId").select("tag", (F.col("gain") - F.col("lost")).alias("sure"))
            .withColumn("_at", F.row_number().over(safest)).where(F.col("_at") <= k)
            .groupBy("tag").agg(F.min(F.when(F.col("_at") == k, F.col("sure"))).alias("sure")))
    bounds = by_tag.groupBy("tag").agg(F.max("gain").alias("most")).join(sure, "tag")
    needed = (wanted.select("all_tags", F.explode("all_tags").alias("tag")).join(bounds, "tag").groupBy("all_tags")
              .agg(F.greatest(F.ceil(F.max("sure") / F.size("all_tags")), F.lit(1)).alias("least"), F.collect_list(F.struct("tag", "most")).alias("tags")))
    read = (needed.select("all_tags", "least", F.explode("tags").alias("t")).where(F.col("t.most") >= F.col("least"))
            .select("all_tags", "least", "t.tag", F.explode(F.sequence(digits(F.col("least")), digits(F.col("t.most")))).alias("_digits")))
    return (read.join(by_tag.withColumn("_digits", digits(F.col("gain"))), ["tag", "_digits"]).where(F.col("gain") >= F.col("least"))
            .select("all_tags", "_UserId").distinct())


def answerer_routing(feed: DataFrame, posts: DataFrame, k: int = 5) -> DataFrame:
    """For every feed question without an answer, the k users whose answers under its tags scored most.

    An answer counts once, however many tags its question shares with the open one.
    So users' answers are summed for each set of tags that a question carries together,
    and those that share a tag are found by inclusion and exclusion: add the sums of
    single tags, subtract those of pairs, and so on.  Questions and answers thus
    never meet one by one; open questions with the same tags are answered together.
    A question with n tags has 2^n - 1 sets, which suits sites that allow a few tags.

    Only users who can be among the best are summed.  Nobody scores more than n times the most
    they gained under one of the n tags, nor less than they gained there minus all that
    they ever lost, so who gained too little under every tag never meets the question.
    """
    ensure_checkpoint_dir(posts.sparkSession)
    tags = F.array_sort(distinct_tags(parse_tags("_Tags")))
    sets = F.filter(F.aggregate("all_tags", F.array(F.array().cast("array<string>")),
                                lambda made, tag: F.concat(made, F.transform(made, lambda s: F.concat(s, F.array(tag))))), lambda s: F.size(s) > 0)
    asked = questions(posts).select(F.col("_Id").alias("_ParentId"), tags.alias("all_tags"))
    answers = posts.where((F.col("_PostTypeId") == ANSWER) & F.col("_OwnerUserId").isNotNull()).select(
        "_ParentId", F.col("_OwnerUserId").alias("_UserId"), "_Score")
    of_user = (answers.join(asked, "_ParentId").groupBy("_UserId", "all_tags")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("_Score").alias("points"), F.sum(F.greatest("_Score", F.lit(0))).alias("gain"))
               .select("_UserId", "n", "points", "gain", F.explode(sets).alias("set"))
               .groupBy("_UserId", "set").agg(*[F.sum(c).alias(c) for c in ("n", "points", "gain")])).checkpoint()
    unanswered = questions(posts).where(F.col("_AcceptedAnswerId").isNull() & (F.coalesce("_AnswerCount", F.lit(0)) == 0))
    open_questions = feed.select("_PostId").join(unanswered.select(F.col("_Id").alias("_PostId"), "_OwnerUserId", tags.alias("all_tags")), "_PostId")
    wanted = open_questions.select("all_tags").distinct()
    sign = F.when(F.size("set") % 2 == 1, 1).otherwise(-1)
    scores = (_possible_answerers(wanted, of_user, k + 1).select("all_tags", "_UserId", F.explode(sets).alias("set")).join(of_user, ["_UserId", "set"])
              .groupBy("all_tags", "_UserId").agg(F.sum(sign * F.col("n")).alias("answers"), F.sum(sign * F.col("points")).alias("score"))
              .where("score > 0"))
    # One of the best k + 1 may be the asker.
    order = [F.col("score").desc(), F.col("answers").desc(), F.col("_UserId")]
    best = scores.withColumn("place", F.row_number().over(Window.partitionBy("all_tags").orderBy(*order))).where(F.col("place") <= k + 1)
    ranked = (open_questions.join(best, "all_tags").where(~F.col("_UserId").eqNullSafe(F.col("_OwnerUserId")))
              .withColumn("rank", F.row_number().over(Window.partitionBy("_PostId").orderBy("place")).cast("int")))
    return ranked.where(F.col("rank") <= k).select("_PostId", "rank", "_UserId", "answers", "score")
