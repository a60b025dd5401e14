"""Attribution on hand-built logs, and against a brute-force replay of the shipped tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from builders import Hooks, frame
from cartwright.operators import attribution as attr
from cartwright.plans import attribution as plan
from cartwright.sources import hook_calls, read_table

WEEK = 604_800


def lines_frame(spark, rows):
    return frame(spark, "order_product", rows)


def orders_frame(spark, rows):
    return frame(spark, "shop_order", rows)


def line(opid, order, rev, pid, qty, total, tax, shop=1):
    return {"order_product_id": opid, "order_id": order, "shop_id": shop, "revision": rev,
            "product_id": pid, "quantity": qty, "total": Decimal(total), "tax": Decimal(tax)}


def order(oid, cur="USD", rate="1", shop=1):
    return {"order_id": oid, "shop_id": shop, "store_id": 0, "currency_code": cur,
            "currency_value": Decimal(rate), "order_status_id": 0,
            "date_added": dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)}


def attribute(spark, hooks, lines, orders, cap=25):
    h = hooks.df(spark)
    values = attr.attributed_line_values(attr.adds_with_time(h), attr.order_event_feed(h),
                                         lines_frame(spark, lines), cap=cap)
    return values, attr.order_attribution(values, orders_frame(spark, orders))


def test_capped_marker_keeps_first_insertion_order(spark):
    h = Hooks().add("A", ts=0).add(1, ts=1).add(2, ts=2).add(1, ts=3).add(3, ts=4)
    adds = attr.search_cart_adds(h.df(spark))
    rows = attr.capped_session_markers(adds, cap=2).orderBy("seq").collect()
    # 'A' is not an id; adds of products 1, 2, 1, 3 with cap 2 leave 2 and 3.
    assert [[e.product_id for e in r.marker] for r in rows] == [[1], [1, 2], [1, 2], [2, 3]]


@pytest.mark.parametrize("window", [WEEK, 100])
def test_segmented_replay_matches_whole_session_replay(spark, window):
    day = 86_400
    h = Hooks()
    # Session s1: a gap of exactly the window (no cut), gaps just above it (cuts),
    # ties in time, adds spread over many days; s2 interleaves on the same days.
    for pid, ts in [(1, 0), (2, 10), (3, 20), (4, 20 + WEEK), (1, 21 + 2 * WEEK), (2, 21 + 2 * WEEK),
                    (3, 21 + 2 * WEEK + 3 * day), (4, 521 + 2 * WEEK + 3 * day), (5, 1021 + 2 * WEEK + 3 * day),
                    (5, 21 + 2 * WEEK + 8 * day), (1, 22 + 3 * WEEK + 8 * day),
                    (6, 30 + 4 * WEEK + 8 * day), (7, 30 + 4 * WEEK + 8 * day + 1)]:
        h.add(pid, q=f"t{pid}", ts=ts)
        h.add(pid + 10, q="other", ts=ts + 5, session="s2")
    adds = attr.search_cart_adds(h.df(spark))
    segments = attr.marker_segments(adds, window).filter(F.col("session_id") == "s1")
    # A one-week window cuts s1 three times across days; 100 s also cuts inside days.
    assert segments.select("_seg").distinct().count() == (4 if window == WEEK else 9)

    got = {r.seq: [(e.product_id, e.q, e.t) for e in r.marker]
           for r in attr.capped_session_markers(adds, window, cap=2).collect()}
    want, markers = {}, {}
    for r in sorted(adds.collect(), key=lambda r: (r.session_id, r.t, r.seq)):
        m = attr.apply_add(markers.get(r.session_id, []), r.product_id, r.q, r.t, window, 2)
        markers[r.session_id] = m
        want[r.seq] = [tuple(e) for e in m]
    assert got == want


def test_a_session_without_pauses_is_cut_and_equals_the_whole_replay(spark):
    # A made-up bot session: an add every 20 seconds, mostly of new products, sometimes of recent ones.
    rng = random.Random(1)
    rows = [(1, "bot", i, 20 * i, rng.choice([i, i, i, i, i, i, i, i, i, i, i, i, i, rng.randrange(max(0, i - 40), i + 1)]), f"t{i}") for i in range(6000)]
    adds = spark.createDataFrame(rows, "shop_id long, session_id string, seq long, t long, product_id long, q string")
    segments = attr.marker_segments(adds, cap=9).where("not _warm")
    assert segments.count() == 6000 and segments.groupBy("_seg").count().agg({"count": "max"}).first()[0] < 600
    marker, want = [], {}
    for _, _, seq, t, product_id, q in rows:
        marker = attr.apply_add(marker, product_id, q, t, WEEK, 9)
        want[seq] = [tuple(e) for e in marker]
    got = {r.seq: [tuple(e) for e in r.marker] for r in attr.capped_session_markers(adds, cap=9).collect()}
    assert got == want


def test_window_is_inclusive(spark):
    h = (Hooks().add(7, q="mug", ts=0)
         .create(1, ts=WEEK).create(2, ts=WEEK + 1))
    lines = [line(1, 1, 1, 7, 1, "10", "0"), line(2, 2, 1, 7, 1, "10", "0")]
    values, _ = attribute(spark, h, lines, [order(1), order(2)])
    assert sorted(r.order_id for r in values.collect()) == [1]


def test_value_rounds_once_and_takes_first_term(spark):
    h = Hooks().add(1, q="", ts=0).add(2, q="mug", ts=1).create(10, ts=5)
    lines = [line(1, 10, 1, 1, 2, "20", "2"), line(2, 10, 1, 2, 1, "-5", "0")]
    _, att = attribute(spark, h, lines, [order(10, "usd", "1.5")])
    r = att.collect()[0]
    assert (r.value_cents, r.q, r.item_ids, r.currency) == (3600, "mug", ["1", "2"], "USD")

    h2 = Hooks().add(1, ts=0).add(2, ts=0).create(11, ts=5)
    lines2 = [line(3, 11, 1, 1, 1, "0.0040", "0"), line(4, 11, 1, 2, 1, "0.0040", "0")]
    _, att2 = attribute(spark, h2, lines2, [order(11)])
    assert att2.collect()[0].value_cents == 1


def test_invalid_currency_gives_no_report(spark):
    h = Hooks().add(1, ts=0).create(12, ts=5)
    _, att = attribute(spark, h, [line(1, 12, 1, 1, 1, "3", "0")], [order(12, "EURO")])
    assert att.count() == 0


def test_edit_uses_its_own_revision(spark):
    h = Hooks().add(1, ts=0).create(20, ts=5).add(2, ts=6).edit(20, ts=7)
    lines = [line(1, 20, 1, 1, 1, "1", "0"), line(2, 20, 2, 2, 1, "2", "0"), line(3, 20, 2, 1, 1, "4", "0")]
    _, att = attribute(spark, h, lines, [order(20)])
    got = {r.revision: r.value_cents for r in att.collect()}
    assert got == {1: 100, 2: 600}


def test_order_event_feed_revision_and_status(spark):
    h = (Hooks().create(5, ts=0).status(5, 2, ts=1).edit(5, ts=2).status("5", "3", ts=3)
         .call("checkout/order/addOrder", [[9]], output=None, ts=4))
    ev = attr.order_event_feed(h.df(spark)).orderBy("seq").collect()
    assert [(e.kind, e.revision, e.stored_status) for e in ev] == [
        ("created", 1, 0), ("status", None, 2), ("edited", 2, 2), ("status", None, 3)]


def test_search_cart_add_filters(spark):
    h = (Hooks().add(1, search="1").add(2, search=" 1").add(3, search="0").add(4, search=None)
         .add("12abc").add("").add(5, session="").call("checkout/cart/add",
                                                       {"product_id": 6, "ns_search": 1, "ns_q": ["x"]},
                                                       session="s2"))
    adds = attr.search_cart_adds(h.df(spark)).orderBy("seq").collect()
    assert [(a.product_id, a.q) for a in adds] == [(1, ""), (12, ""), (6, "")]


# --- brute force ------------------------------------------------------------------------

def _method_path(route):
    if "." in route:
        p, m = route.rsplit(".", 1)
    else:
        p, m = route.rsplit("/", 1) if "/" in route else ("", route)
    return p, m.lower()


def _intval(s):
    m = re.match(r"^[ \t\n\r\x0b\f]*([+-]?[0-9]+)", s or "")
    return int(m.group(1)) if m else 0


def _scalar_text(v):
    if isinstance(v, bool):
        return "1" if v else ""
    if v is None or isinstance(v, (list, dict)):
        return None
    return str(v)


def _clean(q):
    if q is None:
        return ""
    q = re.sub(r"[\x00-\x1f\x7f]+", " ", q)
    q = re.sub(r"\s+", " ", q)
    return q.strip(" ")[:128]


def _json_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        return int(v)
    return None


def brute_force_attribution(hooks, lines, orders, window=WEEK, cap=25):
    seen, calls = set(), []
    for h in sorted(hooks, key=lambda r: r["seq"]):
        if h["seq"] not in seen:
            seen.add(h["seq"])
            calls.append(h)
    adds, order_ev = [], []
    for h in calls:
        path, method = _method_path(h["route"])
        args = json.loads(h["args"])
        if path.endswith("checkout/cart") and method == "add" and isinstance(args, dict):
            flag = args.get("ns_search")
            pid = _intval(_scalar_text(args.get("product_id")))
            if (not isinstance(flag, bool) and _scalar_text(flag) == "1" and pid > 0
                    and h["session_id"]):
                adds.append((h["shop_id"], h["session_id"], math.floor(h["ts"].timestamp()), h["seq"],
                             pid, _clean(_scalar_text(args.get("ns_q")))))
        if path.endswith("checkout/order") and method in ("addorder", "editorder", "addorderhistory",
                                                          "addhistory"):
            out = _json_int(json.loads(h["output"])) if h["output"] is not None else None
            first = _json_int(args[0]) if isinstance(args, list) and args else None
            oid = out if out is not None and out > 0 else (first if first is not None and first > 0 else None)
            if oid is not None:
                kind = {"addorder": "created", "editorder": "edited"}.get(method, "status")
                order_ev.append((h["shop_id"], oid, h["ts"], h["seq"], kind, h["session_id"]))
    revision = {}
    counts = {}
    for shop, oid, ts, seq, kind, sess in sorted(order_ev, key=lambda e: (e[0], e[1], e[2], e[3])):
        if kind != "status":
            counts[(shop, oid)] = counts.get((shop, oid), 0) + 1
            revision[seq] = counts[(shop, oid)]
    by_session = {}
    for a in adds:
        by_session.setdefault((a[0], a[1]), []).append(a)
    markers = {}
    for key, lst in by_session.items():
        marker = []
        for shop, sess, t, seq, pid, q in sorted(lst, key=lambda a: (a[2], a[3])):
            marker = [e for e in marker if e[2] >= t - window]
            for e in marker:
                if e[0] == pid:
                    e[1], e[2] = q, t
                    break
            else:
                marker.append([pid, q, t])
            marker = marker[-cap:]
            markers[seq] = [tuple(e) for e in marker]
    by_order_rev = {}
    for ln in lines:
        by_order_rev.setdefault((ln["shop_id"], ln["order_id"], ln["revision"]), []).append(ln)
    out = set()
    for shop, oid, ts, seq, kind, sess in order_ev:
        if kind == "status" or not sess:
            continue
        before = [a for a in by_session.get((shop, sess), []) if (a[2], a[3]) < (math.floor(ts.timestamp()), seq)]
        if not before:
            continue
        anchor = max(before, key=lambda a: (a[2], a[3]))
        entries = {e[0]: e for e in markers[anchor[3]]}
        for ln in by_order_rev.get((shop, oid, revision[seq]), []):
            e = entries.get(ln["product_id"])
            if e is not None and e[2] >= math.floor(ts.timestamp()) - window:
                out.add((shop, seq, ln["order_product_id"], ln["product_id"], e[1], e[2]))
    return out


def test_attributed_lines_match_brute_force(spark, sf001):
    hooks = [r.asDict() for r in read_table(spark, sf001, "hook_events").collect()]
    lines = [r.asDict() for r in read_table(spark, sf001, "order_product").collect()]
    expected = brute_force_attribution(hooks, lines, None)
    got = {(r.shop_id, r.event_seq, r.order_product_id, r.product_id, r.q, r.touch_t)
           for r in plan.attributed_lines(spark, sf001).collect()}
    assert got == expected
    assert len(got) > 0


def test_small_cap_matches_brute_force(spark, sf001):
    hooks = [r.asDict() for r in read_table(spark, sf001, "hook_events").collect()]
    lines = [r.asDict() for r in read_table(spark, sf001, "order_product").collect()]
    expected = brute_force_attribution(hooks, lines, None, cap=2)
    got = {(r.shop_id, r.event_seq, r.order_product_id, r.product_id, r.q, r.touch_t)
           for r in plan.attributed_lines(spark, sf001, cap=2).collect()}
    assert got == expected


def test_order_values_are_exact(spark, sf001):
    att = plan.order_attribution(spark, sf001)
    values = plan._line_values(spark, sf001, WEEK, 25).collect()
    orders = {(r.shop_id, r.order_id): r for r in plan.order_currency_check(spark, sf001).collect()}
    sums = {}
    for v in values:
        x = v.total + v.tax * v.quantity
        sums[(v.shop_id, v.order_id, v.event_seq)] = sums.get((v.shop_id, v.order_id, v.event_seq),
                                                               Decimal(0)) + max(x, Decimal(0))
    for r in att.collect():
        o = orders[(r.shop_id, r.order_id)]
        exp = {"JPY": 0, "KRW": 0, "KWD": 3, "BHD": 3}.get(o.currency, 2)
        want = (sums[(r.shop_id, r.order_id, r.event_seq)] * o.rate * (10 ** exp)).quantize(
            Decimal(1), rounding=ROUND_HALF_UP)
        assert r.value_cents == int(want)
    assert att.count() > 0


def test_report_value_cap_keeps_refused(spark, sf001):
    capped = plan.report_value_cap(spark, sf001, value_cap=10_000).collect()
    assert any(not r.accepted and r.reason == "over_cap" for r in capped)
    assert all((r.value_cents <= 10_000) == r.accepted for r in capped)


def test_last_search_touch_spans(spark):
    h = Hooks().add(1, q="a", ts=0).add(1, q="", ts=0.5).add(1, q="b", ts=10)
    rows = attr.last_search_touch(attr.search_cart_adds(h.df(spark))).orderBy("seq").collect()
    assert [(r.q, r.valid_until) for r in rows] == [("a", rows[0].t), ("", rows[0].t + 10), ("b", None)]


def test_consistent_with_order_attribution_columns(spark, sf001):
    df = plan.order_attribution(spark, sf001)
    assert df.columns == ["shop_id", "order_id", "event_seq", "revision", "value_cents", "currency",
                          "item_ids", "q"]
    assert df.filter(F.size("item_ids") > 100).count() == 0


def test_only_buyers_adds_are_matched(spark):
    h = Hooks().add(1, "lamp", ts=0).add(2, "rug", ts=1, session="s2").create(5, ts=2).add(3, ts=3).status(5, 2, ts=4, session="s2")
    adds, events = attr.adds_with_time(h.df(spark)), attr.order_event_feed(h.df(spark))
    bought = attr.buyers_adds(adds, events)
    assert sorted(r.product_id for r in bought.collect()) == [1, 3]
    lines = lines_frame(spark, [line(1, 5, 1, 1, 1, "4", "0"), line(2, 5, 1, 2, 1, "4", "0"), line(3, 5, 1, 3, 1, "4", "0")])
    got = [attr.attributed_line_values(a, events, lines).collect() for a in (adds, bought)]
    assert got[0] == got[1] and [r.product_id for r in got[0]] == [1]
