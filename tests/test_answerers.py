"""Users who may answer an open question."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from trendlake.operators import personal

SCHEMA = "_Id long, _PostTypeId long, _ParentId long, _AcceptedAnswerId long, _AnswerCount long, _OwnerUserId long, _Score long, _Tags string"


def made_up_site(seed):
    """Random questions and answers, with losses, ties, untagged questions and a few busy users."""
    r = random.Random(seed)
    tags = {i: r.sample("abcdefgh", r.choice([0, 1, 2, 3, 4])) for i in range(120)}
    posts = [(i, 1, None, None, r.choice([None, 0, 2]), r.randrange(30), 0, "".join(f"<{t}>" for t in tags[i]) or None) for i in tags]
    posts += [(1000 + j, 2, r.randrange(130), None, None, r.choice([None, r.randrange(4), r.randrange(200)]),
               r.choice([-9, -1, 0, 1, 2, 2, 5, 40]), None) for j in range(900)]
    return tags, posts


def best_by_hand(tags, posts, k):
    found = []
    for q in (p for p in posts if p[1] == 1 and not p[4]):
        sums = defaultdict(lambda: [0, 0])
        for a in posts:
            if a[1] == 2 and a[5] is not None and set(tags.get(a[2], ())) & set(tags[q[0]]):
                sums[a[5]][0] += a[6]
                sums[a[5]][1] += 1
        order = sorted((-score, -n, user) for user, (score, n) in sums.items() if score > 0 and user != q[5])
        found += [(q[0], rank, user, -n, -score) for rank, (score, n, user) in enumerate(order[:k], 1)]
    return sorted(found)


def test_best_answerers_equal_a_search_through_all_answers(spark):
    for seed in (1, 2):
        tags, rows = made_up_site(seed)
        posts = spark.createDataFrame(rows, SCHEMA)
        feed = posts.where("_PostTypeId = 1").select(F.col("_Id").alias("_PostId"))
        assert sorted(map(tuple, personal.answerer_routing(feed, posts, 3).collect())) == best_by_hand(tags, rows, 3)


def test_a_question_meets_only_users_who_gained_enough(spark):
    gains = spark.range(3000).select(F.col("id").alias("_UserId"), F.lit(1).alias("n"), F.expr("if(id < 5, 100, 1)").cast("long").alias("points"),
                                     F.array(F.lit("a")).alias("set")).withColumn("gain", F.col("points"))
    wanted = spark.createDataFrame([(["a", "b"],), (["a", "c"],)], "all_tags array<string>")
    met = personal._possible_answerers(wanted, gains, 4)
    assert sorted((*r.all_tags, r._UserId) for r in met.collect()) == [("a", t, u) for t in "bc" for u in range(5)]
