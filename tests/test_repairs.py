"""Repair queues and the revenue review, against plain replays of the tables they read."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from cartwright.config import ATTRIBUTION_ROUTES, PRODUCT_ROUTES
from cartwright.operators import attribution as attr
from cartwright.operators import changes as ch
from cartwright.operators import reports as rep
from cartwright.operators import shops
from cartwright.plans import attribution, delivery, reports
from cartwright.sources import delivery_rows, hook_calls, read_table


class Tables:
    def __init__(self, spark, root):
        self.spark, self.root = spark, root
        self.products = {(r.shop_id, r.product_id): r for r in read_table(spark, root, "product").collect()}
        gate = shops.consent_gate(read_table(spark, root, "shop_setting")).collect()
        self.sending = {r.shop_id for r in gate if r.catalog_allowed}
        self.confirmed = {tuple(r) for r in rep.confirmed_status_set(read_table(spark, root, "shop_setting")).collect()}
        calls = {(r.shop_id, r.seq): r.ts for r in delivery_rows(spark, root).collect() if r.kind == "ingest" and 200 <= r.status <= 299}
        self.sent = [(r.shop_id, r.object_id, r.queue_seq, calls[r.shop_id, r.call_seq])
                     for r in read_table(spark, root, "delivery_item").collect() if r.built and (r.shop_id, r.call_seq) in calls]

    def top(self, shop, product):
        """The product whose document holds this one."""
        row = self.products.get((shop, product))
        return row.master_id if row and row.master_id and (shop, row.master_id) in self.products else product


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_dir):
    return Tables(spark, f"{data_dir}/{request.param}")


def test_repair_queue_equals_a_replay(spark, tables):
    covered, changed, deleted = defaultdict(int), defaultdict(int), {}
    for shop, product, queue_seq, _ in tables.sent:
        key = shop, tables.top(shop, product)
        covered[key] = max(covered[key], queue_seq)
    for c in ch.all_changes(hook_calls(spark, tables.root, *PRODUCT_ROUTES), read_table(spark, tables.root, "product")).collect():
        key = c.shop_id, tables.top(c.shop_id, c.object_id)
        changed[key] = max(changed[key], c.seq)
        if c.op == "delete":
            deleted[key] = min(deleted.get(key, c.seq), c.seq)
    want = set()
    for key, row in tables.products.items():
        if not row.master_id and (key not in covered or changed[key] > covered[key]):
            want.add((*key, "upsert", "outdated" if key in covered else "missing"))
    want |= {(*key, "delete", "gone") for key in covered if key not in tables.products and not deleted.get(key, 1 << 60) <= covered[key]}
    want = {w for w in want if w[0] in tables.sending}
    assert {w[3] for w in want} == {"missing", "outdated", "gone"}
    assert sorted(tuple(r) for r in delivery.index_repair_queue(spark, tables.root).collect()) == sorted(want)


def test_sold_out_products_equal_a_replay(spark, tables):
    last_sent, sold = {}, defaultdict(int)
    for shop, product, _, ts in tables.sent:
        if (shop, product) in tables.products:
            key = shop, tables.top(shop, product)
            last_sent[key] = max(last_sent.get(key, ts), ts)
    orders = {(r.shop_id, r.order_id): r.date_added for r in read_table(spark, tables.root, "shop_order").collect()
              if (r.shop_id, r.order_status_id) in tables.confirmed}
    lines = read_table(spark, tables.root, "order_product").collect()
    revision = defaultdict(int)
    for r in lines:
        revision[r.shop_id, r.order_id] = max(revision[r.shop_id, r.order_id], r.revision)
    for r in lines:
        order, sent = (r.shop_id, r.order_id), last_sent.get((r.shop_id, tables.top(r.shop_id, r.product_id)))
        if r.revision == revision[order] and order in orders and sent and orders[order] > sent:
            sold[r.shop_id, r.product_id] += r.quantity
    want = []
    for (shop, product), row in tables.products.items():
        top = tables.top(shop, product)
        units, left = sold.get((shop, product), 0), row.quantity or 0
        if (shop in tables.sending and row.subtract == 1 and left <= 0 < left + units and (shop, top) in last_sent
                and not tables.products[shop, top].master_id):
            want.append((shop, product, top, "upsert", last_sent[shop, top], units))
    assert want
    assert sorted(tuple(r) for r in delivery.sold_out_requeue(spark, tables.root).collect()) == sorted(want)


def test_revenue_review_equals_a_replay(spark, tables):
    root = tables.root
    credited, revision, lines = defaultdict(set), defaultdict(int), defaultdict(list)
    for r in attribution.attributed_lines(spark, root).collect():
        credited[r.shop_id, r.event_seq].add(r.product_id)
    for r in attr.order_event_feed(hook_calls(spark, root, *ATTRIBUTION_ROUTES)).where("kind != 'status'").collect():
        revision[r.shop_id, r.order_id] = max(revision[r.shop_id, r.order_id], r.revision)
    for r in read_table(spark, root, "order_product").collect():
        lines[r.shop_id, r.order_id, r.revision].append(r)
    status = {(r.shop_id, r.order_id): r.order_status_id for r in read_table(spark, root, "shop_order").collect()}
    money = {(r.shop_id, r.order_id): r for r in attr.order_currency_check(read_table(spark, root, "shop_order")).collect()}
    chain, want = reports.ReportChain(spark, root), []
    for p in rep.promoted_writes(chain.revisions, chain.confirmations, chain.gate).collect():
        key = p.shop_id, p.order_id
        total = sum((max(x.total + x.tax * x.quantity, Decimal(0)) for x in lines[*key, revision[key]] if x.product_id in credited[p.shop_id, p.write_seq]),
                    Decimal(0))
        factor = {"JPY": 1, "KRW": 1, "KWD": 1000, "BHD": 1000}.get(p.currency, 100)
        now = int((total * money[key].rate * factor).quantize(Decimal(1), ROUND_HALF_UP))
        if (p.shop_id, status[key]) not in tables.confirmed:
            now, outcome = 0, "cancelled"
        else:
            outcome = "reduced" if now < p.value_cents else "raised" if now > p.value_cents else "kept"
        want.append((*key, p.currency, p.value_cents, now, outcome))
    assert {"kept", "cancelled"} <= {w[-1] for w in want}
    assert sorted(tuple(r) for r in reports.credited_revenue_review(spark, root).collect()) == sorted(want)
