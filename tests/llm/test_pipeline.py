"""The corpus pipeline from raw documents to pieces."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    # All texts and the key are made up for this test.
    chance = random.Random(9)
    words = ["".join(chance.choices("abcdefgilmnorst", k=chance.randint(3, 9))) for _ in range(500)]

    def text(n):
        return " ".join(chance.choices(words, k=n))

    item, copied = text(30), text(80)
    key = "AKIA" + "ABCD2345" * 2
    rows = [(i, text(60)) for i in range(20)]
    rows += [(20, "too short"), (21, copied), (22, copied), (23, f"{text(40)} {item} {text(10)}"), (24, f"{text(40)} {key} {text(20)}"),
             (25, f"{text(30)} someone.1@mail1.example.com {text(20)}"), (26, None)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*docs.columns, "piece_ids"]
    kept = {r.doc_id: r for r in out.collect()}
    assert sorted(kept) == [*range(20), 21, 24, 25]
    assert key not in kept[24].text and kept[24].n_chars == len(kept[24].text)
    assert all(kept[i].text == rows[i][1] for i in range(20))


def test_documents_with_null_or_shared_ids_are_judged_by_their_own_text(spark):
    # All texts are made up for this test.
    chance = random.Random(5)
    texts = [" ".join("".join(chance.choices("abcdefgilmnorst", k=6)) for _ in range(60)) for _ in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, "too short"), (5, texts[2]), (5, "also short"), (7, texts[3]), (7, texts[4]),
            (None, texts[5]), (9, texts[5]), (8, texts[5]), (8, texts[5])]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")

    good = corpus_pipeline.good_documents(spark, docs, "")
    assert sorted(r.text for r in good.collect()) == sorted(t for _, t in rows if len(t) > 20)
    first = corpus_pipeline.one_of_each(spark, good, "")
    assert first.columns == docs.columns
    want = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (7, texts[3]), (7, texts[4]), (8, texts[5])]
    assert sorted(((r.doc_id, r.text) for r in first.collect()), key=repr) == sorted(want, key=repr)


def test_one_of_many_near_copies_stays(spark):
    # All texts are made up for this test: 60 copies that differ in their last line, among other documents of their host.
    chance = random.Random(6)
    text = lambda n: " ".join("".join(chance.choices("abcdefgilmnorst", k=6)) for _ in range(n))
    copied = "\n".join(text(20) for _ in range(4))
    rows = [(i, f"{copied}\n{text(4)}") for i in range(60)] + [(100 + i, text(60)) for i in range(40)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    good = corpus_pipeline.good_documents(spark, docs, "")
    kept = sorted(r.doc_id for r in corpus_pipeline.one_of_each(spark, good, "").collect())
    assert len([i for i in kept if i < 60]) == 1 and kept[1:] == list(range(100, 140))


def test_every_stage_takes_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, "a b c")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0
