"""Ranked lexical search: the best documents for each query by a whole-number form of BM25.

Terms are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased. The corpus is read
once per block of queries, into a small table that keeps each document's length and how often it holds
the queries' terms. Blocks of documents of that table are then searched side by side, and the best of
each are ranked together.

A block is searched with a hybrid of the two classic ways. *Term at a time*: the short posting lists of a
query are summed into accumulators. *Document at a time*: the accumulators then act as one more list,
bounded by its highest sum, beside the long lists. The lists whose bounds together stay below the worst
score that still counts can't bring a document into the result alone. So only documents of the other
lists are looked at, and each is dropped once the bounds of the lists not yet read can't lift it enough.

Documents without an id are left out. Missing texts have no terms, and queries without terms no results. Every row is a document, or a query,
of its own, even where ids repeat. Of equal scores the lower id is first.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopkeep.functions.shipping import ship_package
from shopkeep.sources.snapshots import new_run_dir

BLOCK_BYTES = 8 << 20  # text of the queries that are searched together
SHORT = 16  # a list is short when it holds less than one in so many documents of a block
DOCUMENTS, TERMS = -1, -2  # rows of the statistics that are no terms
_FOLD = bytes(b if 0x30 <= b < 0x3A or 0x61 <= b < 0x7B or b >= 0x80 else b + 32 if 0x41 <= b < 0x5B else 0x20 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return (text or b"").translate(_FOLD).split()


def index_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with terms: their number `n`, and the numbers and counts of those in `vocabulary`."""

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for doc_id, text in zip(b["doc_id"], b["text"]):
                found = terms(text)
                if found:
                    counts = Counter(filter(None, map(vocabulary.get, found)))
                    held = np.fromiter(counts.keys(), np.int32, len(counts)), np.fromiter(counts.values(), np.int32, len(counts))
                    rows.append((doc_id, len(found), *(a.tobytes() for a in held)))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "counts"])

    narrow = docs.filter("doc_id IS NOT NULL").select("doc_id", F.col("text").cast("binary").alias("text"))
    return narrow.mapInPandas(per_batch, "doc_id long, n long, terms binary, counts binary")


def _statistics(index: DataFrame) -> dict[int, int]:
    """In how many documents each term of the vocabulary is, and how many documents and terms there are."""

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[int] = Counter()
        for b in batches:
            numbers, counts = np.unique(np.frombuffer(b"".join(b["terms"]), np.int32), return_counts=True)
            held.update(dict(zip(numbers.tolist(), counts.tolist())))
            held.update({DOCUMENTS: len(b), TERMS: int(b["n"].sum())})
        yield pd.DataFrame({"term": list(held.keys()), "n": list(held.values())}, dtype=np.int64)

    counted = index.select("n", "terms").mapInPandas(per_partition, "term long, n long")
    return {r["term"]: r["n"] for r in counted.groupBy("term").agg(F.sum("n").alias("n")).collect()}


class Block:
    """Posting lists of some documents, with what each posting adds to a score."""

    def __init__(self, docs: pd.DataFrame, weights: np.ndarray, n_docs: int, n_terms: int):
        docs = docs.sort_values("doc_id", kind="stable")
        self.ids = docs["doc_id"].to_numpy(np.int64)
        term = np.frombuffer(b"".join(docs["terms"]), np.int32)
        count = np.frombuffer(b"".join(docs["counts"]), np.int32).astype(np.int64)
        doc = np.repeat(np.arange(len(docs)), docs["terms"].map(len).to_numpy(np.int64) // 4)
        size = 75 + 25 * docs["n"].to_numpy(np.int64) * n_docs // n_terms
        order = np.argsort(term, kind="stable")
        term, count, self.docs = term[order], count[order], doc[order]
        self.adds = weights[term] * (1_000_000_000 * count // (1000 * count + 12 * size[self.docs]))
        self.starts = np.searchsorted(term, np.arange(len(weights) + 1))
        held = np.flatnonzero(np.diff(self.starts))
        self.highest = np.zeros(len(weights), np.int64)
        if len(held):
            self.highest[held] = np.maximum.reduceat(self.adds, self.starts[held])

    def postings(self, term: int, times: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a term in order, and what it adds to each, asked for so many times."""
        span = slice(self.starts[term], self.starts[term + 1])
        return self.docs[span], times * self.adds[span]

    def best(self, query: dict[int, int], k: int, worst: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the `k` best documents that score at least `worst` and above 0. `query` has
        the times each term is asked for."""
        worst = max(worst, 1)
        sums = np.zeros(len(self.ids), np.int64)
        lists = []
        for term, times in query.items():
            docs, adds = self.postings(term, times)
            if len(docs) * SHORT < len(self.ids):
                sums[docs] += adds
            else:
                lists.append((times * int(self.highest[term]), docs, adds))
        summed = np.flatnonzero(sums)
        lists.append((int(sums.max(initial=0)), summed, sums[summed]))
        lists.sort(key=lambda one: one[0])
        bounds = np.cumsum([bound for bound, _, _ in lists])  # of each list and those before it
        leading = lists[np.searchsorted(bounds, worst) :]
        asked = np.zeros(len(self.ids), bool)
        for _, docs, _ in leading:
            asked[docs] = True
        found = np.flatnonzero(asked)
        scores = np.zeros(len(found), np.int64)
        for (_, docs, adds), bound in zip(reversed(lists), reversed(bounds.tolist())):
            hopeful = scores + bound >= worst
            found, scores = found[hopeful], scores[hopeful]
            if not len(found):
                break
            if len(docs):
                at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                scores = scores + np.where(docs[at] == found, adds[at], 0)
        keep = scores >= worst
        return top(scores[keep], self.ids[found[keep]], k)


def top(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The `k` highest scores with their ids, of equal scores those of the lowest ids."""
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The `k` best documents (doc_id, text) for every query (item_id, text), with rank and score.

    Queries go to every task, so they are taken in blocks of BLOCK_BYTES, one search each."""
    found = [_search_block(docs, block, k) for block in _query_blocks(queries)]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    ranked = found[0]
    for more in found[1:]:
        ranked = ranked.unionByName(more)
    return ranked


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    block, size = [], 0
    for item_id, text in queries.select("item_id", F.col("text").cast("binary")).toLocalIterator():
        block.append((item_id, terms(bytes(text or b""))))
        size += len(text or b"")
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search_block(docs: DataFrame, items: list[tuple[int, list[bytes]]], k: int) -> DataFrame:
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary: dict[bytes, int] = {}
    asked = [(item, Counter(vocabulary.setdefault(t, len(vocabulary) + 1) for t in found)) for item, found in items]
    path = new_run_dir(spark, "term_index")
    index = index_terms(docs, vocabulary)
    index.write.parquet(path)
    index = spark.read.schema(index.schema).parquet(path)
    held = _statistics(index)
    n_docs, n_terms = held.get(DOCUMENTS, 0), held.get(TERMS, 0)
    weights = np.array(
        [0] + [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(t, 0) + 1))) for t in vocabulary.values()], np.int64
    )

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(asked)
        for b in batches:
            if not len(b):
                continue
            block = Block(b, weights, n_docs, n_terms)
            for i, (_, query) in enumerate(asked):
                scores, ids = best[i]
                more = block.best(query, k, int(scores[-1]) if len(scores) == k else 0)
                if len(more[0]):
                    best[i] = top(np.concatenate([scores, more[0]]), np.concatenate([ids, more[1]]), k)
        number = np.repeat(np.arange(len(asked)), [len(scores) for scores, _ in best])
        scores, ids = (np.concatenate([b[part] for b in best]) for part in (0, 1))
        yield pd.DataFrame({"query": number, "item_id": [asked[i][0] for i in number], "doc_id": ids, "score": scores})

    found = index.mapInPandas(per_partition, "query long, item_id long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents most like each benchmark item."""
    read = spark.read.parquet
    return search(read(f"{tables_dir}/documents.parquet"), read(f"{tables_dir}/benchmark.parquet"))
