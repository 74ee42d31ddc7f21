"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from shopkeep.llm import lexical_search
from shopkeep.llm.lexical_search import benchmark_matches, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> Counter:
    return Counter("".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or ""))


def brute_force(docs, queries, k):
    held = [(i, terms(t)) for i, t in docs]
    held = [(i, c, sum(c.values())) for i, c in held if c]
    n_docs, n_terms = len(held), sum(n for *_, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in df.items()}
    out = []
    for item, text in queries:
        scored = []
        for i, c, n in held:
            m = 75 + 25 * n * n_docs // n_terms
            score = sum(times * weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, times in terms(text).items() if t in c)
            if score > 0:
                scored.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [lexical_search.BLOCK_BYTES, 200])
def test_equals_scoring_everything(spark, monkeypatch, block):
    """Made-up texts with common and rare words, ties, copies, and one very long text."""
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    draw = random.Random(7)
    words = ["The", "of", "and", "É", "été", "x1"] + [f"w{i}" for i in range(300)]

    def text(n):
        return " ".join(words[min(int(draw.paretovariate(0.6)) - 1, len(words) - 1)] for _ in range(n))

    docs = [(i, text(draw.randint(1, 60))) for i in range(700)]
    docs += [(1000 + i, docs[5][1]) for i in range(40)] + [(2000, text(50_000)), (2001, None), (2002, ""), (2003, "?!")]
    queries = [(i, text(draw.randint(1, 30))) for i in range(12)] + [(50, None), (51, "nowhere"), (52, docs[5][1]), (53, "w9, w9; W9")]
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id long, text string, score int, terms string")
    got = search(table.repartition(3), spark.createDataFrame(queries, "item_id long, text string"), k=7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(docs, queries, 7)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search(docs, queries.limit(0)).count() == 0
    assert search(docs.limit(0), queries).count() == 0
    assert [tuple(r)[:3] for r in search(docs.unionByName(docs), queries).collect()] == [(1, 1, 1), (1, 2, 1)]


def test_benchmark_items_find_the_documents_that_hold_them(spark, tiny):
    rows = benchmark_matches(spark, tiny).collect()
    read = lambda name, key: [(r[key], r["text"]) for r in spark.read.parquet(f"{tiny}/{name}.parquet").collect()]
    assert sorted(map(tuple, rows)) == brute_force(read("documents", "doc_id"), read("benchmark", "item_id"), 20)
