"""The audit of filters against a plain run of every order."""

import re
from collections import Counter
from itertools import permutations

from footfall.llm.filter_audit import audit, failed_filters, failed_rules
from tests.llm.conftest import ODD_TEXTS


def failed(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return "".join(
        name
        for name, fails in {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": re.search(r"[#$%&*|]", text),
        }.items()
        if fails
    )


def test_rules():
    for text in [t or "" for _, t in ODD_TEXTS] + ["É" * 97 + "ABC", "É" * 97 + "ABCD", "a b " * 100, "x\x1cy " * 200, "a|b"]:
        mask = failed_rules(text.encode())
        assert "".join(n for i, n in enumerate("ABCD") if mask >> i & 1) == failed(text)


def test_every_order(spark):
    # Made-up documents: copies in several languages, a repeated and a null doc_id.
    long_text = " ".join(f"word{i}" for i in range(220))
    rows = [(1, long_text, "en"), (2, long_text, "fr"), (3, long_text, None), (3, long_text, ""), (4, None, "en"), (5, "", "en"),
            (6, "A# A#", "fr"), (None, long_text, "fr"), (7, long_text + " $", "en"), (8, "a " * 300, "en"), (8, "a " * 300, "en"), (9, "a " * 300, "en")]
    labels = [(1, 1, 0), (2, 1, 1), (3, 0, 1), (3, 1, None), (8, None, 1), (None, 1, 1), (99, 1, 1)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, digest string, first int")
    found = audit(failed_filters(docs), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()

    kinds = []
    for doc_id, text, lang in rows:
        text = text or ""
        copy = doc_id is not None and any(d is not None and d < doc_id and (t or "") == text for d, t, _ in rows)
        known = [(q, t) for d, q, t in labels if d is not None and d == doc_id]
        kinds.append((lang or "", failed(text) + "E" * copy, any(q == 1 for q, _ in known), any(t == 1 for _, t in known)))
    want, total = {}, Counter()
    for part in {k[0] for k in kinds}:
        for order in permutations("ABCDE"):
            left = [k for k in kinds if k[0] == part]
            for step, name in enumerate(order, 1):
                gone = [k for k in left if name in k[1]]
                left = [k for k in left if name not in k[1]]
                failing = [k for k in kinds if k[0] == part and name in k[1]]
                total[part, name] += len(gone)
                want[part, "".join(order), step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(k[1] == name for k in failing),
                    sum(k[2] for k in gone), sum(k[3] for k in gone),
                )
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:9] for r in found} == want
    assert len(found) == len(want) and all(r.shapley == total[r.part, r.filter_order[r.step - 1]] for r in found)


def test_no_documents(spark, make_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit(failed_filters(make_docs([])), labels).count() == 0
