"""Small hand-built inputs with the declared table schemas.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from cartwright.sources import SCHEMAS

T0 = dt.datetime(2026, 3, 10, 12, 0, 0, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def frame(spark, table: str, rows: list[dict]):
    schema = SCHEMAS[table]
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


class Hooks:
    """Builds hook-log rows; seq increases with each call unless given."""

    def __init__(self, shop_id: int = 1):
        self.shop_id, self.seq, self.rows = shop_id, 0, []

    def call(self, route, args, output=None, ts=0.0, session=None, seq=None, shop_id=None):
        self.seq = self.seq + 1 if seq is None else seq
        self.rows.append({"seq": self.seq, "ts": at(ts), "shop_id": shop_id or self.shop_id,
                          "session_id": session, "route": route,
                          "args": args if isinstance(args, str) else json.dumps(args),
                          "output": None if output is None else json.dumps(output)})
        return self

    def add(self, product, q="", ts=0.0, session="s1", search="1", **kw):
        form = {"product_id": str(product), "quantity": "1"}
        if search is not None:
            form["ns_search"] = search
        if q is not None:
            form["ns_q"] = q
        return self.call("checkout/cart.add", form, ts=ts, session=session, **kw)

    def create(self, order, ts=0.0, session="s1", **kw):
        return self.call("checkout/order.addOrder", [{"store_id": 0}], output=order, ts=ts,
                         session=session, **kw)

    def edit(self, order, ts=0.0, session="s1", **kw):
        return self.call("checkout/order.editOrder", [order, {}], ts=ts, session=session, **kw)

    def status(self, order, status, ts=0.0, session=None, **kw):
        return self.call("checkout/order.addHistory", [order, status, "", False], ts=ts,
                         session=session, **kw)

    def product(self, method, pid=None, output=None, ts=0.0, **kw):
        args = [pid, {}] if pid is not None else [{}]
        return self.call(f"catalog/product.{method}", args, output=output, ts=ts, **kw)

    def df(self, spark):
        return frame(spark, "hook_events", self.rows)
