"""Graph queries on the tag co-occurrence graph and the user-favorites graph.

Each algorithm is an iteration of joins and aggregations on DataFrames:
vertex values are joined to edges, messages are summed (or minimized) per
target with partial aggregation, so a hub vertex is combined on every
partition before the shuffle.  Every round's vertex table is checkpointed
to the shared checkpoint folder: each round reads the previous one twice,
so without the cut the plan would double every round, and a lost executor
recomputes from the last round rather than from the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.operators.components import linked_components
from trendlake.operators.tag_stats import question_tag_rows, tag_cooccurrence
from trendlake.session import ensure_checkpoint_dir

def tag_vertices(posts: DataFrame) -> DataFrame:
    """Every distinct non-empty tag of a question."""
    return question_tag_rows(posts).select("tag").distinct()


def tag_edges(cooccurrence: DataFrame) -> DataFrame:
    """Both directions of each co-occurring pair: ``src, dst, weight``."""
    a = cooccurrence.select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"),
                            F.col("questions").cast("double").alias("weight"))
    b = cooccurrence.select(F.col("tag_b").alias("src"), F.col("tag_a").alias("dst"),
                            F.col("questions").cast("double").alias("weight"))
    return a.unionByName(b)


def tag_graph_components(posts: DataFrame) -> DataFrame:
    """Connected topic clusters of tags: component (least tag) and its size."""
    linked = linked_components(tag_cooccurrence(posts).select("tag_a", "tag_b"))
    labels = (tag_vertices(posts).join(linked.withColumnRenamed("node", "tag"), "tag", "left")
              .select("tag", F.coalesce("component", "tag").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("tag", F.col("label").alias("component"), "size")


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85,
             tolerance: float = 1e-10, max_iterations: int = 300) -> DataFrame:
    """Weighted PageRank with dangling mass spread evenly; ranks sum to 1.

    Iterates r(v) = (1-d)/N + d * (sum_u r(u) w(u,v) / W(u) + D/N) until the
    total change is below ``tolerance``; raises RuntimeError if that takes
    more than ``max_iterations`` rounds.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    n = vertices.count()
    if n == 0:
        return vertices.select("tag", F.lit(None).cast("double").alias("pagerank")).where(F.lit(False))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    links = (edges.join(out_weight, "src")
             .select("src", "dst", (F.col("weight") / F.col("_w")).alias("share")).cache())
    has_edges = out_weight.select(F.col("src").alias("tag"), F.lit(True).alias("_linked"))
    ranks = (vertices.join(has_edges, "tag", "left")
             .select("tag", F.coalesce("_linked", F.lit(False)).alias("_linked"),
                     F.lit(1.0 / n).alias("rank")))
    dangling = (n - links.select("src").distinct().count()) / n
    for _ in range(max_iterations):
        received = (links.join(ranks.select(F.col("tag").alias("src"), "rank"), "src")
                    .groupBy(F.col("dst").alias("tag")).agg(F.sum(F.col("share") * F.col("rank")).alias("_in")))
        base = (1.0 - damping) / n + damping * dangling / n
        updated = (ranks.join(received, "tag", "left")
                   .select("tag", "_linked",
                           (F.lit(base) + damping * F.coalesce("_in", F.lit(0.0))).alias("rank"),
                           F.col("rank").alias("_old")))
        updated = updated.checkpoint()
        delta, dangling = updated.agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))),
            F.coalesce(F.sum(F.when(~F.col("_linked"), F.col("rank"))), F.lit(0.0))).first()
        ranks = updated.drop("_old")
        if delta < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change by {delta} after {max_iterations} rounds")
    links.unpersist()
    return ranks.select("tag", F.col("rank").alias("pagerank"))


def tag_pagerank(posts: DataFrame) -> DataFrame:
    """PageRank of every tag in the weighted co-occurrence graph."""
    return pagerank(tag_vertices(posts), tag_edges(tag_cooccurrence(posts)))


def favorite_edges(votes: DataFrame) -> DataFrame:
    """Distinct (user, post) pairs of favorite votes."""
    return (votes.where((F.col("_VoteTypeId") == 5) & F.col("_UserId").isNotNull() & F.col("_PostId").isNotNull())
            .select("_UserId", "_PostId").distinct())


def hits_authorities(edges: DataFrame, tolerance: float = 1e-12, max_iterations: int = 500) -> DataFrame:
    """HITS on a bipartite user-post graph: authority of each post.

    Hubs start at 1; authorities sum their users' hubs, hubs sum their
    posts' authorities, and both are scaled to unit Euclidean length each
    round until the authorities stop changing; raises RuntimeError if that
    takes more than ``max_iterations`` rounds.  The edges are kept twice, dealt by
    user and by post, so a round moves scores only.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    of_users = edges.repartition(parts, "_UserId").cache()
    of_posts = of_users.repartition(parts, "_PostId").cache()
    hubs = of_users.select("_UserId").distinct().withColumn("hub", F.lit(1.0))
    auth = None
    for _ in range(max_iterations):
        # Sums are stored before their length is taken, which would otherwise move them twice.
        raw = of_users.join(hubs, "_UserId").groupBy("_PostId").agg(F.sum("hub").alias("a")).checkpoint()
        norm = raw.agg(F.sqrt(F.sum(F.col("a") * F.col("a")))).first()[0]
        if norm is None:
            auth = raw.select("_PostId", F.col("a").alias("authority"))
            break
        new_auth = raw.select("_PostId", (F.col("a") / norm).alias("authority"))
        raw_hub = of_posts.join(new_auth, "_PostId").groupBy("_UserId").agg(F.sum("authority").alias("h")).checkpoint()
        hnorm = raw_hub.agg(F.sqrt(F.sum(F.col("h") * F.col("h")))).first()[0] or 1.0
        hubs = raw_hub.select("_UserId", (F.col("h") / hnorm).alias("hub"))
        if auth is not None:
            delta = (new_auth.join(auth.withColumnRenamed("authority", "_old"), "_PostId")
                     .agg(F.max(F.abs(F.col("authority") - F.col("_old")))).first()[0])
            if delta is not None and delta < tolerance:
                auth = new_auth
                break
        auth = new_auth
    else:
        raise RuntimeError(f"authorities still change by {delta} after {max_iterations} rounds")
    of_users.unpersist()
    of_posts.unpersist()
    return auth.select("_PostId", F.when(F.col("authority") < 1e-12, 0.0)
                       .otherwise(F.col("authority")).alias("authority"))


def favorite_hits(votes: DataFrame) -> DataFrame:
    """Authority score of every favorited post on the user-favorites graph."""
    return hits_authorities(favorite_edges(votes))


def label_propagation(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Weighted label propagation: each vertex adopts its neighbors' heaviest label.

    All vertices update at once; ties go to the least label, and a vertex
    without neighbors keeps its own.  As edges weigh the same both ways, this
    always ends in labels that stay or that swing between two states, so it
    runs until a round repeats the last state or the one before; a vertex that
    swings takes the lesser of its two labels.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.cache()
    labels = vertices.select("tag", F.col("tag").alias("label"), F.lit(None).cast("string").alias("_old"))
    moving = swinging = True
    while moving and swinging:
        votes = (edges.join(labels, edges["src"] == labels["tag"])
                 .groupBy(F.col("dst").alias("tag"), "label").agg(F.sum("weight").alias("w")))
        heaviest = votes.groupBy("tag").agg(F.min(F.struct((-F.col("w")).alias("w"), "label"))["label"].alias("_new"))
        updated = labels.join(heaviest, "tag", "left").select(
            "tag", F.coalesce("_new", "label").alias("label"), F.col("label").alias("_old"), F.col("_old").alias("_older")).checkpoint()
        moving, swinging = updated.agg(F.count_if(F.col("label") != F.col("_old")),
                                       F.count_if(~F.col("label").eqNullSafe(F.col("_older")))).first()
        labels = updated.drop("_older")
    edges.unpersist()
    return labels.select("tag", F.least("label", "_old").alias("label"))


def tag_label_propagation(posts: DataFrame) -> DataFrame:
    """Topic communities of tags: tag, community label and community size."""
    labels = label_propagation(tag_vertices(posts), tag_edges(tag_cooccurrence(posts)))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("tag", F.col("label").alias("community"), "size")
