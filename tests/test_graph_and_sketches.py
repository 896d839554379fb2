"""Graph results against direct computations; sketches within their error bounds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from trendlake.functions.tags import METRICS
from trendlake.operators import graph, sketches
from trendlake.operators.tag_stats import question_tag_rows, tag_cooccurrence
from trendlake.plans import reports


def _tag_graph(spark, base):
    posts = spark.read.parquet(f"{base}/posts.parquet")
    tags = sorted(r.tag for r in question_tag_rows(posts).select("tag").distinct().collect())
    pairs = [(r.tag_a, r.tag_b, r.questions) for r in tag_cooccurrence(posts).collect()]
    return posts, tags, pairs


def test_components_match_union_find(spark, sf0001):
    posts, tags, pairs = _tag_graph(spark, sf0001)
    parent = {t: t for t in tags}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for t in tags:
        groups.setdefault(find(t), []).append(t)
    expected = {t: (min(g), len(g)) for g in groups.values() for t in g}
    got = {r.tag: (r.component, r.size) for r in graph.tag_graph_components(posts).collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(spark, sf0001):
    posts, tags, pairs = _tag_graph(spark, sf0001)
    idx = {t: i for i, t in enumerate(tags)}
    n = len(tags)
    w = np.zeros((n, n))
    for a, b, q in pairs:
        w[idx[a], idx[b]] += q
        w[idx[b], idx[a]] += q
    out = w.sum(1)
    r = np.full(n, 1 / n)
    for _ in range(3000):
        nr = 0.15 / n + 0.85 * ((r / np.where(out > 0, out, 1)) @ w + r[out == 0].sum() / n)
        if np.abs(nr - r).sum() < 1e-15:
            r = nr
            break
        r = nr
    got = {row.tag: row.pagerank for row in graph.tag_pagerank(posts).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[t] - r[idx[t]]) for t in tags) < 1e-9


def test_hits_matches_power_iteration(spark, sf0001):
    votes = spark.read.parquet(f"{sf0001}/votes.parquet")
    edges = [(r._UserId, r._PostId) for r in graph.favorite_edges(votes).collect()]
    users = sorted({u for u, _ in edges})
    posts = sorted({p for _, p in edges})
    ui, pi = {u: i for i, u in enumerate(users)}, {p: i for i, p in enumerate(posts)}
    a_mat = np.zeros((len(users), len(posts)))
    for u, p in edges:
        a_mat[ui[u], pi[p]] = 1
    hub = np.ones(len(users))
    for _ in range(5000):
        auth = a_mat.T @ hub
        auth /= np.linalg.norm(auth)
        new = a_mat @ auth
        new /= np.linalg.norm(new)
        if np.abs(new - hub).max() < 1e-15:
            hub = new
            break
        hub = new
    auth = a_mat.T @ hub
    auth /= np.linalg.norm(auth)
    got = {r._PostId: r.authority for r in graph.favorite_hits(votes).collect()}
    assert max(abs(got[p] - auth[pi[p]]) for p in posts) < 1e-9


def test_label_propagation_labels_every_tag(spark, sf0001):
    posts, tags, _ = _tag_graph(spark, sf0001)
    rows = graph.tag_label_propagation(posts).collect()
    assert sorted(r.tag for r in rows) == tags
    sizes = {}
    for r in rows:
        sizes[r.community] = sizes.get(r.community, 0) + 1
    assert all(sizes[r.community] == r.size for r in rows)


def test_distinct_estimates_within_bounds(spark, sf001):
    votes = spark.read.parquet(f"{sf001}/votes.parquet")
    fav = votes.where("_VoteTypeId = 5 AND _PostId IS NOT NULL AND _UserId IS NOT NULL")
    exact = {r._PostId: r.n for r in fav.groupBy("_PostId").agg(F.count_distinct("_UserId").alias("n")).collect()}
    got = {r._PostId: r.est_users for r in sketches.approx_distinct_favoriters(votes).collect()}
    assert set(got) == set(exact)
    for post, n in exact.items():
        assert abs(got[post] - n) <= 0.05 * n
        if n <= 100:
            assert got[post] == n


def test_heavy_hitters_guarantees(spark, sf001):
    rows = reports.approx_tag_heavy_hitters(spark, sf001).collect()
    daily = reports.tag_daily_favorites(spark, sf001).where(
        "date > date'2024-05-01' - 28 AND date <= date'2024-05-01'").collect()
    counts = {}
    for r in daily:
        counts[r.tag] = counts.get(r.tag, 0) + r.favorites
    total = sum(counts.values())
    got = {r.tag: r.est_favorites for r in rows}
    assert {t for t, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[t] >= 0.009 * total for t in got)
    assert all(abs(got[t] - counts[t]) <= 0.001 * total for t in got)


def test_quantiles_within_rank_error(spark, sf001):
    feed = reports.trending_feed(spark, sf001)
    exact = {r.metric: r for r in reports.feed_metric_percentiles(spark, sf001).collect()}
    for r in reports.approx_metric_quantiles(spark, sf001).collect():
        assert r.n == exact[r.metric].n
        values = sorted(v[0] for v in feed.select(METRICS[r.metric]).collect() if v[0] is not None)
        for q, p in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(v < p for v in values) / len(values)
            at_most = sum(v <= p for v in values) / len(values)
            assert below <= q + 0.01 and at_most >= q - 0.01


def test_graph_queries_on_empty_input(spark):
    posts = spark.createDataFrame([], "_Id bigint, _PostTypeId bigint, _Tags string")
    votes = spark.createDataFrame([], "_Id bigint, _PostId bigint, _VoteTypeId bigint, _UserId bigint")
    assert graph.tag_pagerank(posts).count() == 0
    assert graph.tag_graph_components(posts).count() == 0
    assert graph.tag_label_propagation(posts).count() == 0
    assert graph.favorite_hits(votes).count() == 0


def test_label_propagation_ignores_partitioning(spark, sf0001):
    posts = spark.read.parquet(f"{sf0001}/posts.parquet")
    one = {r.tag: r.community for r in graph.tag_label_propagation(posts).collect()}
    other = {r.tag: r.community for r in graph.tag_label_propagation(posts.repartition(7)).collect()}
    assert one == other


def test_label_propagation_ends_on_swinging_and_long_graphs(spark):
    # Made-up graphs: a pair that swaps labels forever, two cliques joined by one light edge, a chain of 40.
    pairs = [("x", "y", 1)]
    pairs += [(g + str(i), g + str(j), 5) for g in "pq" for i in range(4) for j in range(i)] + [("p0", "q0", 1)]
    pairs += [(f"z{i:02}", f"z{i + 1:02}", 1) for i in range(39)]
    edges = graph.tag_edges(spark.createDataFrame(pairs, "tag_a string, tag_b string, questions bigint"))
    labels = {r.tag: r.label for r in graph.label_propagation(edges.select(F.col("src").alias("tag")).distinct(), edges).collect()}
    assert len(labels) == 2 + 8 + 40
    assert labels["x"] == labels["y"] == "x"
    assert {labels[f"p{i}"] for i in range(4)} == {labels["p0"]} != {labels["q0"]} == {labels[f"q{i}"] for i in range(4)}
