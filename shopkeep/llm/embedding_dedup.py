"""Near-duplicate embeddings found with a forest of random-projection trees.

Every tree splits the vectors again and again at the median of a random projection, and vectors
close to a split go down both sides (spill), so near duplicates seldom part. Vectors are compared
only with those in the same leaf of some tree. A vector carries the list of all its leaves, and a
pair counts only in the first leaf it shares. So leaves report sums and a spanning forest of
their links, never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopkeep.functions.shipping import ship_package
from shopkeep.llm.components import connected_components
from shopkeep.sources.snapshots import work_root

TREES = 4
LEAF = 1024  # vectors per leaf aimed at, and per block of a leaf that stays larger
SAMPLE = 16384  # vectors from which the split points are learned
SEED = 7


class Forest:
    """Random directions for every level of every tree, and split points learned from a sample."""

    def __init__(self, sample: list[np.ndarray], dim: int, depth: int, min_cosine: float, trees: int):
        rng = np.random.default_rng(SEED)
        self.depth = depth
        self.directions = rng.normal(size=(trees, depth, dim))
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
        # typical gap, along a random direction, between vectors at the least cosine
        self.margin = 0.8 * math.sqrt((2 - 2 * min_cosine) / dim)
        self.splits = np.zeros((trees, 2**depth))
        padded = np.array([np.pad(v, (0, dim - len(v))) for v in sample]).reshape(-1, dim)
        for tree in range(trees):
            rows, nodes = np.arange(len(padded)), np.ones(len(padded), np.int64)
            for level in range(depth):
                along = padded @ self.directions[tree, level]
                for node in range(2**level, 2 ** (level + 1)):
                    here = along[rows[nodes == node]]
                    self.splits[tree, node] = np.median(here) if len(here) else 0.0
                rows, nodes = self._down(tree, along, rows, nodes)

    def _down(self, tree: int, along: np.ndarray, rows: np.ndarray, nodes: np.ndarray):
        gap = along[rows] - self.splits[tree, nodes]
        left, right = gap < self.margin, gap >= -self.margin
        return np.concatenate([rows[left], rows[right]]), np.concatenate([2 * nodes[left], 2 * nodes[right] + 1])

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every leaf a row falls in, leaves numbered over all trees."""
        found = []
        for tree, directions in enumerate(self.directions):
            rows, nodes = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
            for level in range(self.depth):
                along = vectors @ directions[level, : vectors.shape[1]]
                rows, nodes = self._down(tree, along, rows, nodes)
            found.append((rows, (tree << self.depth) + nodes - 2**self.depth))
        return tuple(map(np.concatenate, zip(*found)))


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.array([np.asarray(v, dtype=np.float64) for v in vectors])
    x /= np.abs(x).max(axis=1, keepdims=True)  # squares of very large or small numbers stay finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _compare(min_cosine: float):
    def per_leaf(rows: pd.DataFrame) -> pd.DataFrame:
        """Links between the vectors of one leaf, or of two of its blocks."""
        x, ids, copies = _unit(rows["vector"]), rows["id"].to_numpy(), rows["copies"].to_numpy()
        linked = x @ x.T >= min_cosine
        np.fill_diagonal(linked, False)
        first, second = rows["pair_a"].iat[0], rows["pair_b"].iat[0]
        if first != second:
            block = rows["block"].to_numpy()
            linked &= block[:, None] != block
        if linked.any():
            where, cells = zip(*((i, c) for i, all_ in enumerate(rows["leaves"]) for c in all_))
            cells, here = np.array(cells), rows["leaf"].iat[0]
            earlier = cells < here
            names, column = np.unique(cells[earlier], return_inverse=True)
            member = np.zeros((len(rows), len(names)), np.float32)
            member[np.array(where)[earlier], column] = 1
            fresh = linked & (member @ member.T == 0)
        else:
            fresh = linked
        label = np.arange(len(ids))
        order = np.argsort(ids)
        linked, ids, copies, fresh = (v[order] for v in (linked[:, order], ids, copies, fresh[:, order]))
        while True:
            new = np.minimum(label, np.where(linked, label, len(ids)).min(axis=1))
            new = np.minimum(new, new[new])
            if (new == label).all():
                break
            label = new
        return pd.DataFrame({"id": ids, "n": fresh @ copies, "root": ids[label]})[lambda d: (d["n"] > 0) | (d["id"] != d["root"])]

    return per_leaf


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    min_cosine: float = 0.98,
    trees: int = TREES,
) -> DataFrame:
    """(id_col, n_links, component_id, kept) for every row: how many other vectors of the same
    label have at least the given cosine, the smallest id reachable over such links, and whether
    the row is that one.

    Rows with a NULL label, and vectors that are NULL, empty, all zero or hold a NULL or non-finite
    number, link with nothing; vectors of different lengths are never compared. Equal vectors are
    searched once. A leaf of more than LEAF vectors is compared in pairs of blocks, each its own
    task, so none is too large. The split points come from at most SAMPLE vectors.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    work_root(spark)
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    sound = F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0) & ~F.exists(
        "vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    )
    groups = rows.where(sound).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    groups = groups.where("id IS NOT NULL").checkpoint()

    total, dim = groups.agg(F.count("*"), F.max(F.size("vector"))).first()
    depth = min(max(0, math.ceil(math.log2(max(1, total) / LEAF))), int(math.log2(SAMPLE)) - 3)
    sample = groups.select("vector").orderBy(F.xxhash64("id")).limit(SAMPLE).toPandas()["vector"]
    unit = [_unit(pd.Series([v]))[0] for v in sample]
    forest = spark.sparkContext.broadcast(Forest(unit, dim or 1, depth, min_cosine, trees))

    def plant(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for _, part in b.groupby(b["vector"].map(len)):
                row, leaf = forest.value.leaves(_unit(part["vector"]))
                order = np.argsort(row, kind="stable")
                row, leaf = row[order], leaf[order]
                lists = np.split(leaf, np.flatnonzero(np.diff(row)) + 1)
                out = part.iloc[row].reset_index(drop=True)
                yield out.assign(leaf=leaf, leaves=[lists[r] for r in row], dim=part["vector"].map(len).iat[0])

    planted = groups.mapInPandas(
        plant, f"label {dict(groups.dtypes)["label"]}, vector array<double>, id long, copies long, leaf long, leaves array<long>, dim int"
    ).checkpoint()
    cell = ["label", "dim", "leaf"]
    large = planted.groupBy(*cell).count().where(F.col("count") > 2 * LEAF)
    blocks = F.coalesce(F.ceil(F.col("count") / LEAF), F.lit(1))
    dealt = (
        planted.join(large, cell, "left")
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("pair_a", F.least("block", "other"))
        .withColumn("pair_b", F.greatest("block", "other"))
        .drop("count", "blocks", "other")
    )
    found = dealt.groupBy(*cell, "pair_a", "pair_b").applyInPandas(_compare(min_cosine), "id long, n long, root long").checkpoint()
    n_links = found.groupBy("id").agg(F.sum("n").alias("n"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    per_group = groups.join(n_links, "id", "left").join(components, "id", "left").select(
        "label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    return rows.join(per_group, ["label", "vector"], "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"),
    )


def embedding_near_duplicates(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with equal labels, at cosine 0.98 or more."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
