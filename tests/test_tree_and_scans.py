"""Category walks, the skew-safe ordered scans and gap-free numbering, each checked against a
plain Python model on small generated inputs (including one key that holds most rows)."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shopkeep.functions.scans import dense_index, running_latest, seq_block, sequence_positions
from shopkeep.operators import tree
from shopkeep.sources.schema import SCHEMAS


def _walk_model(parents: dict[int, int | None], start: int):
    walk, seen, node = [start], {start}, start
    while True:
        parent = parents[node]
        if parent is None:
            return walk, "root", None
        if parent not in parents:
            return walk, "missing_parent", parent
        if parent in seen:
            return walk, "cycle", parent
        walk.append(parent)
        seen.add(parent)
        node = parent


def _categories(spark, parents):
    rows = [(c, f"Category {c}", p) for c, p in parents.items()]
    return spark.createDataFrame(rows, SCHEMAS["categories"])


def test_walks_match_a_sequential_walk(spark):
    parents = {1: None, 2: 1, 3: 2, 4: 4, 5: 6, 6: 5, 7: 5, 8: 999, 9: 8}
    # a chain 100 levels deep under root 1
    for c in range(100, 200):
        parents[c] = 1 if c == 100 else c - 1
    walks = {r.category_id: r for r in tree.category_walks(_categories(spark, parents)).collect()}
    for c in parents:
        walk, ending, stop = _walk_model(parents, c)
        got = walks[c]
        assert (list(got.walk), got.ending, got.stop_id) == (walk, ending, stop), c


def test_paths_closure_and_cycles(spark):
    parents = {1: None, 2: 1, 3: 2, 4: 4, 5: 6, 6: 5}
    cats = _categories(spark, parents)
    paths = {r.category_id: r for r in tree.category_paths(cats).collect()}
    assert (paths[3].root_id, paths[3].depth, list(paths[3].path_ids), paths[3].broken) == (1, 2, [1, 2, 3], False)
    assert paths[4].broken and paths[5].broken
    closure = {(r.ancestor_id, r.category_id, r.depth) for r in tree.category_closure(cats).collect()}
    assert {(1, 3, 2), (2, 3, 1), (3, 3, 0), (6, 5, 1)} <= closure
    cycles = {r.category_id: (r.problem, r.stop_id, r.steps) for r in tree.category_cycles(cats).collect()}
    assert cycles == {4: ("cycle", 4, 1), 5: ("cycle", 5, 2), 6: ("cycle", 6, 2)}


def _feed(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for seq in rnd.sample(range(1, 10 * n), n):
        key = 0 if rnd.random() < 0.6 else rnd.randint(1, 20)  # key 0 holds most rows
        value = rnd.choice([None, None, rnd.randint(1, 99)])
        rows.append((key, seq, value))
    return rows, spark.createDataFrame(rows, "k long, seq long, v long")


def test_running_latest_equals_a_sequential_scan(spark):
    rows, df = _feed(spark)
    out = running_latest(
        df.withColumn("blk", seq_block("seq", bits=6)), ["k"], ["seq"], "seq", ["v"], "blk"
    ).collect()
    got = {(r.k, r.seq): (r.before_v, r.through_v) for r in out}
    expected = {}
    last: dict[int, int | None] = {}
    for key, seq, value in sorted(rows, key=lambda r: (r[0], r[1])):
        before = last.get(key)
        if value is not None:
            last[key] = value
        expected[(key, seq)] = (before, last.get(key))
    assert got == expected


def test_sequence_positions_equal_row_number_and_lead(spark):
    rows, df = _feed(spark, seed=11)
    out = sequence_positions(df.withColumn("blk", seq_block("seq", bits=5)), ["k"], ["seq"], "blk", next_cols=["seq"])
    w = Window.partitionBy("k").orderBy("seq")
    plain = df.select("k", "seq", F.row_number().over(w).alias("position"), F.lead("seq").over(w).alias("next_seq"))
    assert sorted(map(tuple, out.select("k", "seq", "position", "next_seq").collect())) == sorted(
        map(tuple, plain.collect())
    )


def test_dense_index_is_gap_free_in_order(spark):
    rows = [(i * 7 % 1001, f"r{i}") for i in range(1001)]
    df = spark.createDataFrame(rows, "t long, name string").repartition(5)
    got = sorted((r.seq_no, r.t) for r in dense_index(df, ["t"], partitions=6).collect())
    assert [n for n, _ in got] == list(range(1, 1002))
    assert [t for _, t in got] == sorted(t for t, _ in rows)
