"""The merge of setting updates on made-up ones, and on all received updates against a plain replay."""

import re

from cartwright.config import MODULE_PREFIX
from cartwright.operators import patches
from cartwright.operators.shops import SECRET_KEYS
from cartwright.plans import catalog
from cartwright.sources import read_table

SERVICE = ["collection", "engine_host", "search_public_id", "widget_loader_url", "widget_bundle_url"]
OFFERED = {"design_look": "roomy compact images text", "design_scheme": "light dark auto", "design_corners": "rounded soft square",
           "design_width": "auto wide match", "design_filters": "auto top off"}


def replayed(stored: dict, updates: list[tuple]) -> dict:
    """Settings by (shop, KEY) after applying each (seq, shop, source, fields) in order."""
    out = dict(stored)
    for _, shop, source, fields in sorted(updates, key=lambda u: u[0]):
        new = {}
        if source == "form":
            posted = {k: v.strip(" \t\n\r\0\v") for k, v in fields.items()}
            new = {k: posted[k] for k, offered in OFFERED.items() if posted.get(k) in offered.split()}
            new |= {box: "0" if fields.get(box, "") in ("", "0") else "1" for box in ("results_takeover", "show_badge")}
            accent = posted.get("design_accent")
            if accent is not None and re.fullmatch("(#?([0-9a-fA-F]{3}|[0-9a-fA-F]{6}))?", accent):
                new["design_accent"] = accent and "#" + accent.lstrip("#").lower()
            url = posted.get("api_url", "")
            if not (out.get((shop, "SYNC_KEY_ID")) and out.get((shop, "SYNC_SECRET"))) and re.fullmatch("https://[a-z0-9.-]+(:[0-9]+)?(/.*)?", url, re.I):
                new["api_url"] = url.rstrip("/")
        elif fields.get("scoped_search_key"):
            new = {k: fields[k] for k in SERVICE + ["scoped_search_key"] if fields.get(k)}
            if fields.get("events_url") and fields.get("events_token"):
                new |= {k: fields[k] for k in ("events_url", "events_token")}
        out |= {(shop, k.upper()): v for k, v in new.items()}
    return {k: v for k, v in out.items() if k[1] not in SECRET_KEYS}


def test_reasons_on_made_up_updates(spark):
    current = spark.createDataFrame([(1, "SYNC_KEY_ID", "k0"), (1, "SYNC_SECRET", "s0"), (1, "API_URL", "https://old"), (2, "SYNC_KEY_ID", "k")],
                                    "shop_id long, key string, value string")
    posted = spark.createDataFrame([
        (1, 1, "form", "api_url", "https://new"), (2, 2, "form", "api_url", " https://new:80/a// "), (2, 3, "form", "api_url", "http://plain"),
        (1, 4, "form", "design_look", "huge"), (1, 4, "form", "show_badge", "on"), (1, 5, "form", "design_accent", "0F0"), (1, 5, "form", "plan", "gold"),
        (1, 6, "service", "scoped_search_key", "a"), (1, 6, "service", "events_url", "https://e"), (1, 6, "service", "events_token", ""),
        (1, 6, "service", "collection", "c1"), (1, 7, "service", "scoped_search_key", ""), (1, 7, "service", "collection", "c2"),
        (1, 8, "service", "engine_host", "h"), (1, 9, "service", "scoped_search_key", "b"), (1, 9, "service", "collection", "")],
        "shop_id long, seq long, source string, field string, value string")
    merged = {(r.shop_id, r.key): tuple(r)[2:] for r in patches.guarded_patch_merge(current, posted).collect()}
    assert merged == {
        (1, "API_URL"): ("https://old", False, 1, "connected"), (2, "API_URL"): ("https://new:80/a", True, 1, "invalid_value"),
        (1, "DESIGN_LOOK"): (None, False, 1, "invalid_value"), (1, "DESIGN_ACCENT"): ("#0f0", True, 0, None), (1, "PLAN"): (None, False, 1, "unknown_field"),
        (1, "RESULTS_TAKEOVER"): ("0", True, 0, None), (2, "RESULTS_TAKEOVER"): ("0", True, 0, None),
        (1, "SHOW_BADGE"): ("0", True, 0, None), (2, "SHOW_BADGE"): ("0", True, 0, None),  # ticked once, then absent
        (1, "EVENTS_URL"): (None, False, 1, "pair_incomplete"), (1, "COLLECTION"): ("c1", True, 1, "no_search_key"),
        (1, "ENGINE_HOST"): (None, False, 1, "no_search_key"), (1, "SYNC_KEY_ID"): ("k0", False, 0, None), (2, "SYNC_KEY_ID"): ("k", False, 0, None)}


def test_received_updates_equal_a_replay(spark, sf01):
    out = catalog.guarded_patch_merge(spark, sf01).collect()
    assert {r.key for r in out if r.last_refusal == "unknown_field"} == {"SUBMIT", "PLAN"}
    stored = {(r.shop_id, r.key.removeprefix(MODULE_PREFIX).upper()): r.value
              for r in read_table(spark, sf01, "shop_setting").where("store_id = 0").orderBy("setting_id").collect() if r.key.startswith(MODULE_PREFIX)}
    updates: dict = {}
    for r in read_table(spark, sf01, "settings_patch").collect():
        updates.setdefault((r.patch_seq, r.shop_id, r.source), {})[r.field] = r.value
    expected = replayed(stored, [(*key, fields) for key, fields in updates.items()])
    assert {(r.shop_id, r.key): r.value for r in out if r.value is not None} == expected
    assert len(out) == len({(r.shop_id, r.key) for r in out})
