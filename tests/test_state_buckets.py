"""Sessions and orders that share a state row keep apart (made-up calls)."""

from __future__ import annotations

import pandas as pd

from cartwright.streaming import report_lifecycle, session_attribution

HOUR = 3_600_000_000


class State:
    """Stands in for the state row of a bucket."""

    exists, get, timeout = False, None, None

    def __init__(self):
        self.watermark = 0

    def getCurrentWatermarkMs(self):
        return self.watermark

    def update(self, value):
        self.exists, self.get = True, value

    def remove(self):
        self.exists, self.get = False, None

    def setTimeoutTimestamp(self, at):
        self.timeout = at


def test_sessions_in_one_state_row_see_their_own_adds():
    state, step = State(), session_attribution._stateful(604_800, 25)
    calls = [(1, "a", 1, HOUR, "add", 10, "lamp"), (1, "b", 2, HOUR, "add", 20, "sofa"),
             (1, "a", 3, 2 * HOUR, "write", 7, None), (2, "a", 4, 2 * HOUR, "write", 7, None)]
    frame = pd.DataFrame(calls, columns=["shop_id", "key", "seq", "us", "kind", "ref", "q"])
    assert list(step((0,), iter([frame, frame]), state)) == []
    assert state.timeout == HOUR // 1000 + 999
    state.watermark = 3 * HOUR // 1000
    [writes] = step((0,), iter([]), state)
    assert [(r.shop_id, r.key, r.order_id, r.q) for r in writes.itertuples()] == [(1, "a", 7, ["lamp"]), (2, "a", 7, [])]
    assert [s[:2] for s in session_attribution.json.loads(state.get[0])] == [[1, "a"], [1, "b"]]
    state.watermark = (700_000 * 1_000_000) // 1000
    assert list(step((0,), iter([]), state)) == [] and not state.exists


def test_orders_in_one_state_row_are_promoted_apart():
    state, step = State(), report_lifecycle._lifecycle(604_800)
    events = [(1, 7, 1, HOUR, "rev", "set", 500, "EUR", ["10"], "lamp"), (1, 8, 2, HOUR, "rev", "set", 900, "EUR", ["20"], "sofa"),
              (1, 8, 3, 2 * HOUR, "confirm", None, None, None, None, None), (1, 8, 4, 3 * HOUR, "rev", "set", 1, "EUR", ["20"], "sofa")]
    frame = pd.DataFrame(events, columns=["shop_id", "order_id", "seq", "us", "kind", "action", "value_cents", "currency", "item_ids", "q"])
    assert list(step((0,), iter([frame]), state)) == []
    state.watermark = 4 * HOUR // 1000
    [changes] = step((0,), iter([]), state)
    assert [(r.order_id, r.status, r.value_cents) for r in changes.itertuples()] == [(7, "pending", 500), (8, "pending", 900), (8, "ready", 900)]
    state.watermark = (700_000 * 1_000_000) // 1000
    assert list(step((0,), iter([]), state)) == []
    assert [o[:2] for o in report_lifecycle.json.loads(state.get[0])] == [[1, 8]]  # promoted once, so it is remembered
