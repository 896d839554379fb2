"""Words one letter apart, against a search of all pairs."""

import zlib
from collections import Counter

import pytest

from trendlake.llm import spelling_variants

SCHEMA = "word string, doc_id long, text string, form int"


def plain_variants(rows, times=10):
    """The same result from every pair of words, letter by letter."""
    counts = Counter()
    for doc_id, text in rows:
        run = ""
        for c in (text or "") + " ":
            if "a" <= c <= "z" or "A" <= c <= "Z" or "À" <= c <= "ÿ":
                run += c.lower() if c < "\x80" else c
                continue
            mark = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if run and mark % 31 == 0:
                run = run[: mark % len(run)] + run[mark % len(run) + 1 :]
            counts[run] += len(run) >= 7
            run = ""
    n = {w: k for w, k in counts.items() if k > 1}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    found = {w: [x for x in n if near(w, x)] for w in n}
    forms = {w: best for w in n for best in [min(found[w], key=lambda x: (-n[x], x), default=None)]
             if best and n[best] >= times * n[w]}

    def root(w):
        return root(forms[w]) if w in forms else w

    return sorted((w, forms.get(w), root(w), n[w], len(found[w]), n.get(forms.get(w))) for w in n)


@pytest.mark.parametrize("part_words", [spelling_variants.PART_WORDS, 3])
def test_variants_equal_a_search_of_all_pairs(spark, monkeypatch, part_words):
    # Made-up words: chains of rarer and rarer variants, equally common forms, letters beyond ASCII, very long ones.
    monkeypatch.setattr(spelling_variants.near_words, "__defaults__", (part_words,))
    texts = ["elephant " * 300 + "elephent " * 25 + "elephnt elephnt ELEPHENTS elephents", "Überfluß überfluß überfluss Überfluss",
             "aaaaaaa aaaaaaaa " * 2 + "aaaaaaab aaaaaaab baaaaaaa baaaaaaa", "x" * 5000 + " " + "x" * 5001 + "÷" + "x" * 5000, "x" * 5001,
             "naïvetéĀnaïveté naivete naivete", "", None, " \n", "KelvinKKelvins kelvins"]
    texts += [f"elephant{a} {b}lephant elepha{a}nt" for a in "abcd" for b in "bcde"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[0]), (3, texts[3]), (3, texts[3])]
    docs = spark.createDataFrame([("w", i, t, 1) for i, t in rows], SCHEMA)
    got = spelling_variants.spelling_variants(docs.repartition(3))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    want = plain_variants(rows)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == want
    assert any(r[2] not in (r[0], r[1]) for r in want)  # some forms lead on to another


def test_no_documents_have_no_words(spark):
    assert not spelling_variants.spelling_variants(spark.createDataFrame([], SCHEMA)).collect()
