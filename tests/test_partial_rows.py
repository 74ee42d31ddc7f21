"""Partial rows that streams append."""

from __future__ import annotations

import pandas as pd

from shopkeep.streaming import common


def test_a_task_passes_combined_rows_on_before_they_pile_up():
    batches = [pd.DataFrame({"k": range(n * 10_000, (n + 1) * 10_000), "seq": 1, "v": "x"}) for n in range(40)]
    combined = list(common._combine_latest("k", "seq", ["v"])(iter(batches)))
    assert max(map(len, combined)) <= 160_000
    assert sorted(k for rows in combined for k in rows["k"]) == list(range(400_000))
