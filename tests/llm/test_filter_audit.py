"""Steps of all filter orders, against applying the filters one after the other."""

import re
from itertools import permutations

from trendlake.llm import filter_audit

DOCS, LABELS = "doc_id long, source string, text string, part int, mask string", "doc_id long, quality int, toxic int"


def plain_audit(docs, labels):
    def failures(doc_id, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                "E": any((t or "") == text and i < doc_id for i, _, t in docs)}

    rows = []
    for part in {s or "" for _, s, _ in docs}:
        own = [(i, failures(i, t or "")) for i, s, t in docs if (s or "") == part]
        steps, shapley = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [i for i, fails in left if fails[f]]
                left = [(i, fails) for i, fails in left if not fails[f]]
                shapley[f] += len(gone)
                steps.append((f, part, "".join(order), step, len(left), len(gone), sum(x[f] for _, x in own) - len(gone),
                              sum(x[f] and sum(x.values()) == 1 for _, x in own),
                              sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone)))
        rows += [(*rest, shapley[f]) for f, *rest in steps]
    return sorted(rows)


def test_steps_equal_filters_applied_in_turn(spark):
    # Made-up texts that fail different filters, alone and together.
    good = " ".join(f"word{i}" for i in range(60))
    texts = [good, good, good + " #", "A B C", "word " * 80, "WORD " * 80, "", None, "\x0b\x0c", "é" * 10, "a|b", good.upper(),
             "very long " * 30_000, good, " ".join(f"w{i}" for i in range(60)), "Word " * 60]
    docs = [(i, ("a", "b", None, "")[i % 4], t) for i, t in enumerate(texts)]
    labels = {0: (1, 0), 1: (1, 1), 3: (0, 1), 5: (None, 1), 6: (1, None), 13: (1, 0), 99: (1, 1)}
    got = filter_audit.audit_filters(spark.createDataFrame([(*d, 7, "x") for d in docs], DOCS).repartition(3),
                                     spark.createDataFrame([(i, *l) for i, l in labels.items()] * 2, LABELS))
    assert got.columns == ["part", "filter_order", "step", *filter_audit.COUNTS]
    assert sorted(map(tuple, got.collect())) == plain_audit(docs, labels)


def test_repeated_rows_and_null_ids_are_copies_but_for_one(spark):
    docs = spark.createDataFrame([(i, "a", "same", 0, "") for i in (None, 4, 4, None, 9)], DOCS)
    rows = filter_audit.audit_filters(docs, spark.createDataFrame([], LABELS)).where("filter_order = 'EABCD' AND step = 1").collect()
    assert [(r.kept, r.removed) for r in rows] == [(1, 4)]


def test_no_documents_give_no_rows(spark):
    assert not filter_audit.audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).collect()
