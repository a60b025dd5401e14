"""Differences between two states of a table, on made-up rows and on rebuilt documents."""

from __future__ import annotations

import datetime as dt

from cartwright.config import PRODUCT_ROUTES
from cartwright.operators import changes as ch
from cartwright.operators.drift import differing_rows, table_drift
from cartwright.plans import jobs
from cartwright.plans.catalog import Catalog
from cartwright.sources import hook_calls


def test_only_ranges_that_differ_are_compared(spark):
    old = spark.range(20_000).selectExpr("id", "id % 7 as n", "array(id, null) as list", "cast(null as string) as note", "0 as version")
    new = old.selectExpr("id", "if(id = 77, -1, n) as n", "list", "if(id = 77, '', note) as note", "1 as version")
    rows = differing_rows(old, new, ["id"], ["n", "list", "note"], ranges=500)
    assert [r.count() for r in rows] == [rows[0].count()] * 2 and 0 < rows[0].count() < 100
    assert [tuple(r) for r in table_drift(old, new, ["id"], ignore=["version"]).collect()] == [(77, "changed", ["n", "note"])]
    assert table_drift(old, old, ["id"]).isEmpty()
    found = table_drift(old.where("id != 5"), new.where("id not in (6, 77)"), ["id"], ignore=["version"]).orderBy("id").collect()
    assert [tuple(r) for r in found] == [(5, "missing", None), (6, "gone", None), (77, "gone", None)]


def test_document_drift_equals_comparing_all_documents(spark, sf001):
    c = Catalog(spark, sf001)
    early, late = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    compacted = ch.change_compaction(ch.all_changes(hook_calls(spark, sf001, *PRODUCT_ROUTES), c.t("product")))
    stored = {(r.shop_id, r.id): r.asDict(True) for r in jobs.full_sync_documents(c, early).collect()}
    sending = {r.shop_id for r in jobs.connected_shops(c.setting).collect()}
    for r in ch.change_hydration(compacted, c.t("product"), c.documents(late)).drop("queue_pos").collect():
        before = stored.get((r.shop_id, r.id))
        if r.shop_id in sending and (before is None or r.version > before["version"]):
            stored[r.shop_id, r.id] = r.asDict(True)
    fresh = {(r.shop_id, r.id): r.asDict(True) for r in jobs.full_sync_documents(c, late).collect()}
    published = {k: v for k, v in stored.items() if v["op"] != "delete"}
    want = {(*k, "missing", None) for k in fresh.keys() - published.keys()} | {(*k, "gone", None) for k in published.keys() - fresh.keys()}
    for k in fresh.keys() & published.keys():
        fields = tuple(f for f in fresh[k] if f != "version" and fresh[k][f] != published[k][f])
        if fields:
            want.add((*k, "changed", fields))
    found = {(r.shop_id, r.id, r.state, r.changed_fields and tuple(r.changed_fields)) for r in jobs.snapshot_drift(spark, sf001).collect()}
    assert found == want and want
