"""Connected components on chains, hubs and odd links."""

from __future__ import annotations

from trendlake.operators.components import linked_components


def _labels(spark, links):
    return dict(tuple(r) for r in linked_components(spark.createDataFrame(links, "a long, b long")).collect())


def test_a_long_chain_is_one_component(spark):
    links = [(i * 37 % 1000, (i + 1) * 37 % 1000) for i in range(999)]
    assert _labels(spark, links) == {i: 0 for i in range(1000)}


def test_hubs_repeats_nulls_and_loops(spark):
    links = [(5, i) for i in range(6, 300)] + [(3, 4), (4, 3), (3, 4), (9, 9), (700, 700), (None, 3), (8, None)]
    assert _labels(spark, links) == {i: 5 for i in range(5, 300)} | {3: 3, 4: 3}


def test_no_links(spark):
    assert _labels(spark, []) == {}
