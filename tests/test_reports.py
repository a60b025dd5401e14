"""Report lifecycle, confirmations, pseudonyms and exports on made-up logs."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from decimal import Decimal

from pyspark.sql import functions as F

from builders import Hooks, at, frame
from cartwright.operators import attribution as attr
from cartwright.operators import reports as rep
from cartwright.operators import shops
from test_attribution import line, order


def setting_rows(shop=1, processing='["2"]', complete="3", share="1", secret="s", key="k", install="inst"):
    rows = [("config", "config_processing_status", processing), ("config", "config_complete_status", complete),
            ("module_searchsync", "module_searchsync_share_search_data", share),
            ("module_searchsync", "module_searchsync_sync_secret", secret),
            ("module_searchsync", "module_searchsync_sync_key_id", key),
            ("module_searchsync", "module_searchsync_install_id", install)]
    return [{"setting_id": i + 1 + shop * 100, "shop_id": shop, "store_id": 0, "code": c, "key": k,
             "value": v, "serialized": 0} for i, (c, k, v) in enumerate(rows)]


def test_confirmed_status_parsing(spark):
    vals = ['["2",3]', 'a:1:{i:0;s:1:"5";}', "7", "junk", "", "[]", "null", '{"a":"9"}', "-1"]
    rows = [{"setting_id": i, "shop_id": 1, "store_id": i % 2, "code": "config",
             "key": "config_processing_status", "value": v, "serialized": 0} for i, v in enumerate(vals)]
    got = sorted(r.status_id for r in rep.confirmed_status_set(frame(spark, "shop_setting", rows)).collect())
    assert got == [2, 3, 5, 7, 9]


def _chain(spark, hooks, lines, orders, setting, as_of):
    h = hooks.df(spark)
    adds = attr.adds_with_time(h)
    events = attr.order_event_feed(h)
    values = attr.attributed_line_values(adds, events, frame(spark, "order_product", lines))
    att = attr.order_attribution(values, frame(spark, "shop_order", orders))
    capped = attr.report_value_cap(att)
    gate = shops.consent_gate(setting)
    revisions = rep.pending_report_revisions(events, capped, att, gate)
    promoted = rep.first_confirmation(revisions, rep.confirmed_orders(events, rep.confirmed_status_set(setting)),
                                      gate)
    return revisions, promoted, rep.report_expiry(revisions, promoted, as_of)


def test_one_report_stamped_at_first_live_confirmation(spark):
    # confirm, create (100), edit (200), confirm, edit (300), confirm
    h = (Hooks().add(1, q="x", ts=0).status(50, 2, ts=1).create(50, ts=2).edit(50, ts=3)
         .status(50, 2, ts=4).edit(50, ts=5).status(50, 3, ts=6))
    lines = [line(1, 50, 1, 1, 1, "1", "0"), line(2, 50, 2, 1, 1, "2", "0"), line(3, 50, 3, 1, 1, "3", "0")]
    setting = frame(spark, "shop_setting", setting_rows())
    revisions, promoted, alive = _chain(spark, h, lines, [order(50)], setting, at(100))
    assert [r.action for r in revisions.orderBy("event_seq").collect()] == ["set", "set", "set"]
    p = promoted.collect()
    assert len(p) == 1
    assert (p[0].value_cents, p[0].confirm_seq) == (200, 5)
    assert p[0].occurred_at == at(4).strftime("%Y-%m-%dT%H:%M:%S+00:00")
    a = alive.collect()
    assert [(r.status, r.value_cents) for r in a] == [("ready", 200)]


def test_expiry_and_discard(spark):
    h = Hooks().add(1, ts=0).create(60, ts=1).add(2, ts=2).create(61, ts=3).edit(61, ts=4, session=None)
    lines = [line(1, 60, 1, 1, 1, "1", "0"), line(2, 61, 1, 2, 1, "1", "0"), line(3, 61, 2, 2, 1, "1", "0")]
    setting = frame(spark, "shop_setting", setting_rows())
    revisions, _, alive = _chain(spark, h, lines, [order(60), order(61)], setting, at(1 + 604_800))
    acts = {(r.order_id, r.event_seq): r.action for r in revisions.collect()}
    assert acts[(61, 5)] == "discard"
    assert [(r.order_id, r.status) for r in alive.collect()] == [(60, "pending")]
    _, _, later = _chain(spark, h, lines, [order(60), order(61)], setting, at(2 + 604_800))
    assert later.count() == 0


def test_consent_gate_blocks_reports(spark):
    h = Hooks().add(1, ts=0).create(70, ts=1)
    setting = frame(spark, "shop_setting", setting_rows(share="0"))
    revisions, _, _ = _chain(spark, h, [line(1, 70, 1, 1, 1, "1", "0")], [order(70)], setting, at(10))
    assert revisions.count() == 0
    g = shops.consent_gate(frame(spark, "shop_setting", setting_rows(share="", secret=""))).first()
    assert (g.share, g.connected, g.report_allowed, g.catalog_allowed) == (True, False, False, False)


def test_pseudonym_and_export_record(spark):
    setting = frame(spark, "shop_setting", setting_rows(install="abc"))
    orders = frame(spark, "shop_order", [order(42)])
    ref = rep.order_pseudonyms(orders, setting).first().order_ref
    assert ref == hashlib.sha256(b"abc|order|42").hexdigest()
    alive = spark.createDataFrame(
        [(1, 42, "ready", 500, "usd", [], "", dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc),
          "2026-03-02T00:00:00+00:00")],
        "shop_id long, order_id long, status string, value_cents long, currency string, "
        "item_ids array<string>, q string, created_at timestamp, occurred_at string")
    out = rep.order_report_export(alive, setting, shops.consent_gate(setting)).first()
    assert json.loads(out.record) == {"order_ref": ref, "value_cents": 500, "currency": "USD",
                                      "occurred_at": "2026-03-02T00:00:00+00:00"}
    assert out.item_ids is None and out.q is None


def test_top_terms_ranking(spark):
    rev = spark.createDataFrame(
        [(1, "b", "EUR", dt.date(2026, 3, 1), 1, 100), (1, "a", "EUR", dt.date(2026, 3, 2), 2, 100),
         (1, "c", "EUR", dt.date(2026, 3, 1), 2, 100), (1, "", "EUR", dt.date(2026, 3, 1), 5, 999),
         (1, "z", "USD", dt.date(2026, 3, 1), 1, 1)],
        "shop_id long, q string, currency string, day date, orders long, value_cents long")
    out = rep.top_converting_terms(rev, k=2).orderBy("currency", "rank").collect()
    assert [(r.currency, r.rank, r.q) for r in out] == [("EUR", 1, "a"), ("EUR", 2, "c"), ("USD", 1, "z")]


def test_term_reach_estimate_error_bound(spark, sf01):
    from cartwright.plans import reports as plan
    from cartwright.sources import hook_calls

    est = {(r.shop_id, r.q): r.sessions for r in plan.term_reach_estimate(spark, sf01).collect()}
    exact = (attr.search_cart_adds(hook_calls(spark, sf01)).filter(F.col("q") != "")
             .groupBy("shop_id", "q").agg(F.countDistinct("session_id").alias("n")).collect())
    for r in exact:
        assert abs(est[(r.shop_id, r.q)] - r.n) <= 0.05 * r.n + 1
