"""Outage, latency, outcome and search-term reports, against plain replays of their inputs."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F

from builders import at, frame
from cartwright.config import PRODUCT_ROUTES
from cartwright.operators import changes as ch
from cartwright.operators import delivery as dl
from cartwright.plans import attribution, delivery, reports
from cartwright.sources import delivery_rows, hook_calls, read_table


def _calls(spark, specs):
    """Made-up ingest calls of shop 1: (seconds, status, kind)."""
    return frame(spark, "delivery_log", [
        {"seq": i, "ts": at(s), "shop_id": 1, "run_id": i, "kind": kind, "items": 1, "status": status,
         "body": f"call {i}"} for i, (s, status, kind) in enumerate(specs)])


def test_outage_runs_over_days_and_other_calls(spark):
    day = 86_400
    log = _calls(spark, [(0, 200, "ingest"), (10, 500, "ingest"), (20, 200, "status"), (day, 0, "ingest"),
                         (3 * day, 200, "ingest"), (3 * day + 5, 503, "ingest")])
    out = sorted(tuple(r)[1:] for r in dl.sync_outage_report(log).withColumn(
        "open", F.col("ended").isNull()).drop("started", "ended").collect())
    assert out == [(1, 2, "HTTP 0: call 3", False), (5, 1, "HTTP 503: call 5", True)]


def test_outages_match_replay(spark, sf001):
    log = delivery_rows(spark, sf001)
    errors = {r.seq: r.error for r in dl.delivery_error_extraction(log).collect()}
    by_shop = defaultdict(list)
    for r in log.filter("kind = 'ingest'").select("shop_id", "ts", "seq", "status").collect():
        by_shop[r.shop_id].append((r.ts, r.seq, 200 <= r.status <= 299))
    want = set()
    for shop, calls in by_shop.items():
        run = []
        for ts, seq, ok in sorted(calls) + [(None, None, True)]:
            if ok and run:
                want.add((shop, run[0][1], run[0][0], ts, len(run), errors[run[-1][1]]))
            run = [] if ok else [*run, (ts, seq)]
    assert want and {tuple(r) for r in delivery.sync_outage_report(spark, sf001).collect()} == want


def test_latency_matches_replay(spark, sf001):
    changes = ch.all_changes(hook_calls(spark, sf001, *PRODUCT_ROUTES), read_table(spark, sf001, "product")).collect()
    sent_at = {(r.shop_id, r.seq): r.ts for r in delivery_rows(spark, sf001).collect()
               if r.kind == "ingest" and 200 <= r.status <= 299}
    sent = defaultdict(list)
    for r in read_table(spark, sf001, "delivery_item").collect():
        if r.built and (r.shop_id, r.call_seq) in sent_at:
            sent[r.shop_id, r.object_id].append((r.queue_seq, sent_at[r.shop_id, r.call_seq]))
    days = defaultdict(list)
    for c in changes:
        first = min((t for q, t in sent[c.shop_id, c.object_id] if q >= c.seq), default=None)
        utc = c.ts.astimezone(dt.timezone.utc).date()
        days[c.shop_id, utc].append(None if first is None else max(0, math.floor((first - c.ts).total_seconds())))
    want = set()
    for (shop, day), waits in days.items():
        done = sorted(w for w in waits if w is not None)
        ranks = [done[-(-len(done) * p // 100) - 1] if done else None for p in (50, 95, 100)]
        want.add((shop, day, len(waits), len(done), *ranks))
    assert any(w[3] for w in want)
    assert {tuple(r) for r in delivery.sync_latency_report(spark, sf001).collect()} == want


def test_every_written_order_has_one_outcome(spark, sf001):
    out = reports.order_outcome_trace(spark, sf001, as_of="2026-06-01 00:00:00").collect()
    events = [r for r in attribution.order_event_feed(spark, sf001).collect() if r.kind in ("created", "edited")]
    assert sorted((r.shop_id, r.order_id) for r in out) == sorted({(r.shop_id, r.order_id) for r in events})
    ledger = {(r.shop_id, r.order_id): r.state for r in delivery.report_retry_ledger(spark, sf001).collect()}
    alive = {(r.shop_id, r.order_id): r.status for r in reports.report_expiry(spark, sf001).collect()}
    promoted = {(r.shop_id, r.order_id): r for r in reports.first_confirmation(spark, sf001).collect()}
    last = {}
    for r in reports.pending_report_revisions(spark, sf001).collect():
        key = (r.shop_id, r.order_id)
        last[key] = max(last.get(key, r), r, key=lambda x: (x.created_at, x.event_seq))
    lines = {r.event_seq for r in attribution.attributed_lines(spark, sf001).collect()}
    refused = {r.event_seq for r in attribution.report_value_cap(spark, sf001).collect() if not r.accepted}

    def expected(key):
        if key in promoted:
            state = ledger.get(key)
            return (state if state in ("delivered", "refused", "abandoned") else "expired" if key not in alive
                    else state or "ready")
        if key in alive or key not in last:
            return "pending" if key in alive else "not_allowed"
        if last[key].action == "set":
            return "expired"
        seq = last[key].event_seq
        return "not_searched" if seq not in lines else "over_cap" if seq in refused else "bad_currency"

    for r in out:
        key = (r.shop_id, r.order_id)
        source = promoted.get(key) or last.get(key)
        assert (r.outcome, r.value_cents, r.currency) == (
            expected(key), source and source.value_cents, source and source.currency)


def test_search_term_products_match_parts(spark, sf001):
    shared = {r.shop_id for r in reports.shops.consent_gate(read_table(spark, sf001, "shop_setting")).collect()
              if r.capture_allowed}
    adds, sessions, orders, units = defaultdict(int), defaultdict(set), defaultdict(set), defaultdict(int)
    for r in attribution.search_cart_adds(spark, sf001).collect():
        if r.shop_id in shared:
            adds[r.shop_id, r.q, r.product_id] += 1
            sessions[r.shop_id, r.q, r.product_id].add(r.session_id)
    promoted = {(r.shop_id, r.order_id, r.created_at) for r in reports.first_confirmation(spark, sf001).collect()}
    writes = {r.event_seq for r in reports.pending_report_revisions(spark, sf001).collect()
              if (r.shop_id, r.order_id, r.created_at) in promoted}
    quantity = {r.order_product_id: r.quantity for r in read_table(spark, sf001, "order_product").collect()}
    for r in attribution.attributed_lines(spark, sf001).collect():
        if r.event_seq in writes:
            orders[r.shop_id, r.q, r.product_id].add(r.order_id)
            units[r.shop_id, r.q, r.product_id] += quantity[r.order_product_id]
    want = {(*k, adds[k], len(sessions[k]), len(orders[k]), units[k]) for k in set(adds) | set(orders)}
    assert orders and {tuple(r) for r in reports.search_term_products(spark, sf001).collect()} == want


def test_resync_acts_once_per_stored_token(spark):
    setting = frame(spark, "shop_setting", [])
    body = '{"resync": {"required": true, "token": "%s"}}'
    log = frame(spark, "delivery_log", [
        {"seq": i, "ts": at(i), "shop_id": 1, "run_id": i, "kind": "status", "items": 0, "status": 200,
         "body": body % token} for i, token in enumerate(["a", "b", "b", "a"])])
    first = dl.resync_request_dedup(log.filter("seq < 2"), setting).collect()
    assert [r.action for r in first] == ["start_backfill", "start_backfill"]
    handled = spark.createDataFrame([(1, "b", at(1), 1)], "shop_id long, token string, ts timestamp, seq long")
    later = {r.seq: r.action for r in dl.resync_request_dedup(log, setting, handled).collect()}
    assert later == {2: "acknowledge", 3: "start_backfill"}


def test_only_carried_changes_are_settled(spark):
    log = _calls(spark, [(0, 200, "ingest"), (10, 500, "ingest")])
    carried = [(1, 0, 10, True), (2, 0, 5, True), (3, 1, 10, True), (4, 0, 10, False)]
    items = frame(spark, "delivery_item", [
        {"delivery_item_id": i, "shop_id": 1, "object_id": obj, "call_seq": call, "queue_seq": upto, "built": built}
        for i, (obj, call, upto, built) in enumerate(carried)])
    pending = spark.createDataFrame([(1, obj, 7) for obj in range(1, 6)], "shop_id long, object_id long, last_seq long")
    left = dl.unacknowledged_from_log(pending, log, items).collect()
    # 1 was sent; 2 changed after its call, 3's call failed, 4 was not built and 5 never sent.
    assert sorted(r.object_id for r in left) == [2, 3, 4, 5]


def test_credited_lines_are_matched_once(spark, sf001):
    values = reports.ReportChain(spark, sf001).values
    # Every reader of the lines gets the stored ones, not the orders and adds to match again.
    assert not [f for f in values.inputFiles() if "order_product" in f]
    assert values.count() > 0
