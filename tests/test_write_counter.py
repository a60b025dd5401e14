"""The per-order counter of the attribution stream (made-up writes)."""

from __future__ import annotations

import pandas as pd

from cartwright.streaming.session_attribution import WRITE_COLUMNS, _count_writes


class State:
    """Stands in for the state of one order."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def _writes(*at):
    rows = [{"shop_id": 1, "order_id": 7, "key": "s", "seq": seq, "us": us, "ts": pd.Timestamp(us * 1000, tz="UTC")} for us, seq in at]
    return pd.DataFrame(rows, columns=[*WRITE_COLUMNS, "us"])


def _numbered(state, *frames):
    return [(r.seq, r.revision) for out in _count_writes((1, 7), iter(frames), state) for r in out.itertuples()]


def test_numbers_go_on_and_a_write_read_twice_is_counted_once():
    state = State()
    assert _numbered(state, _writes((20, 5), (10, 9)), _writes((20, 4))) == [(9, 1), (4, 2), (5, 3)]
    assert _numbered(state, _writes((10, 9), (20, 4), (20, 5))) == []
    assert _numbered(state, _writes((20, 5), (20, 6), (30, 1))) == [(6, 4), (1, 5)]
