"""The state that the session stream keeps for a group of customers."""

from __future__ import annotations

import pandas as pd

from shopkeep.streaming import jobs

MINUTE = 60_000_000


class State:
    """Stands in for Spark's group state."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_one_state_holds_the_open_sessions_of_many_customers():
    state = State()

    def arrive(*requests):
        new = pd.DataFrame(requests, columns=["customer_id", "request_id", "t_us", "units"])
        return pd.concat(jobs._sessions((0,), iter([new]), state))

    first = arrive((1, 10, 0, 1), (2, 11, 5 * MINUTE, 2), (1, 12, 40 * MINUTE, 3))
    second = arrive((1, 13, 69 * MINUTE, 4), (2, 14, 0, 5))
    third = arrive((3, 15, 0, 6), (2, 16, 6 * MINUTE, 7))

    def sessions(rows):
        kept = rows[rows["kind"] == "session"]
        return sorted(kept[["customer_id", "start_us", "last_us", "requests", "units"]].itertuples(index=False, name=None))

    assert sessions(first) == [(1, 0, 0, 1, 1), (1, 40 * MINUTE, 40 * MINUTE, 1, 3), (2, 5 * MINUTE, 5 * MINUTE, 1, 2)]
    assert sessions(second) == [(1, 40 * MINUTE, 69 * MINUTE, 2, 7), (2, 5 * MINUTE, 5 * MINUTE, 1, 2)]
    assert second.loc[second["kind"] == "late", "customer_id"].tolist() == [2]
    assert sessions(third) == [(2, 5 * MINUTE, 6 * MINUTE, 2, 9), (3, 0, 0, 1, 6)]
