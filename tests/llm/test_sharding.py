"""Shards: every document once, near equal sizes, places without gaps."""

from collections import defaultdict

import pytest

from trendlake.llm import sharding

SCHEMA = "doc_id long, text string, shard string, key int"


def by_shard(df):
    found = defaultdict(list)
    for r in df.collect():
        found[r.shard].append(r)
    for rows in found.values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
    return found


def test_shards_are_near_equal_with_a_third_of_equal_texts(spark):
    texts = ["same text"] * 2000 + [f"text {i} " * (i % 40) for i in range(4000)]
    docs = spark.createDataFrame([(i, t, "old", i) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    assigned = sharding.assign_shards(docs, 7, tolerance=0.001)
    assert assigned.columns == ["doc_id", "text", "key", "size", "shard", "slot"]
    found = by_shard(assigned)
    assert sorted((r.doc_id, r.text, r.size) for rows in found.values() for r in rows) == [
        (i, t, len(t) + 16) for i, t in enumerate(texts)]
    sizes = [sum(r.size for r in rows) for rows in found.values()]
    largest = max(len(t) + 16 for t in texts)
    assert len(sizes) == 7 and max(sizes) - min(sizes) <= 0.002 * sum(sizes) / 7 + 2 * largest


def test_busy_ranges_are_numbered_in_pieces(spark):
    docs = spark.createDataFrame([(i, "same", None, None) for i in range(3000)], SCHEMA)
    keyed = docs.select(sharding.order_key().alias("key"), sharding.F.lit(20).alias("size"))
    _, rows, starts = sharding.find_splitters(keyed, 4, 0.01, range_rows=50)
    assert max(b - a for a, b in zip(rows, rows[1:])) <= 50 and rows[-1] == 3000
    assert [abs(rows[s] - 750 * i) <= 8 for i, s in enumerate(starts)] == [True] * 4


@pytest.mark.parametrize("texts", [[], [None], ["", None, "é", "x" * 300_000, "é", "é"]])
def test_odd_and_few_documents(spark, texts):
    # Null ids and repeated rows are placed like any other.
    docs = spark.createDataFrame([(None if i % 2 else 1, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    found = by_shard(sharding.assign_shards(docs, 5))
    assert sorted(r.size for rows in found.values() for r in rows) == sorted(len((t or "").encode()) + 16 for t in texts)
    assert all(0 <= shard < 5 for shard in found)


def test_written_shards_read_back(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}", None, i) for i in range(100)], SCHEMA)
    sharding.write_shards(docs, str(tmp_path / "shards"), 4)
    found = by_shard(spark.read.parquet(str(tmp_path / "shards")))
    assert sorted(found) == [0, 1, 2, 3] and sorted(r.doc_id for rows in found.values() for r in rows) == list(range(100))
