"""The filter audit against a count of every document in every order, over documents made up for it."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

from shopkeep.llm.filter_audit import audit_filters


def failed(doc_id: int, text: str, first: dict[str, int]) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    rules = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
        "D": bool(set(text) & set("#$%&*|")),
        "E": first[text] < doc_id,
    }
    return {name for name, fails in rules.items() if fails}


def test_equals_a_count_of_every_order(spark):
    many = " ".join(f"word{i}" for i in range(60))
    texts = [None, "", many, many, many + " $", "a " * 70, "LOUD " * 3, many.title(), "é x " * 55, many + " $", "\t\n", many]
    docs = [(i, t, ("a", "b", None)[i % 3], i) for i, t in enumerate(texts * 2)]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 24, 2)] + [(3, 1, None), (5, None, 1), (999, 1, 1)]
    got = audit_filters(
        spark.createDataFrame(docs, "doc_id long, text string, source string, mask int"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )

    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))
    first: dict[str, int] = {}
    for i, t, *_ in docs:
        first.setdefault(t or "", i)
    expected, shapley = defaultdict(lambda: [0] * 6), Counter()
    for i, t, source, _ in docs:
        fails, part = failed(i, t or "", first), source or ""
        for order in permutations("ABCDE"):
            at = min((order.index(f) + 1 for f in fails), default=9)
            for step, f in enumerate(order, 1):
                gone = at == step
                row = expected[part, "".join(order), step]
                counts = (at > step, gone, f in fails and at < step, fails == {f}, gone and i in good, gone and i in toxic)
                row[:] = [a + b for a, b in zip(row, counts)]
                shapley[part, f] += gone
    rows = {(r.part, r.filter_order, r.step): list(r)[3:] for r in got.collect()}
    assert rows == {k: v + [shapley[k[0], k[1][k[2] - 1]]] for k, v in expected.items()}
    assert len(rows) == 3 * 600


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
