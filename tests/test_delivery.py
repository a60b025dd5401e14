"""Delivery outcomes, errors, retry ledger, resync decisions and signatures (made-up rows)."""

from __future__ import annotations

import datetime as dt

from builders import frame
from cartwright.operators import delivery as dl
from cartwright.operators import translations as tr

T0 = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def log_rows(specs):
    rows = []
    for i, (kind, ref, status, body, *rest) in enumerate(specs):
        rows.append({"seq": i + 1, "ts": T0 + dt.timedelta(minutes=i), "shop_id": 1,
                     "run_id": rest[0] if rest else 1, "kind": kind, "ref_id": ref, "items": 3,
                     "status": status, "body": body, "backfill_active": rest[1] if len(rest) > 1 else None})
    return rows


def test_outcomes(spark):
    statuses = [202, 403, 422, 302, 0, 401, 429, 503]
    df = frame(spark, "delivery_log", log_rows([("report", 1, s, "") for s in statuses]))
    out = [r.outcome for r in dl.delivery_outcomes(df).orderBy("seq").collect()]
    assert out == ["accepted", "refused", "refused", "refused", "retry", "retry", "retry", "retry"]


def test_error_texts(spark):
    df = frame(spark, "delivery_log", log_rows([
        ("ingest", None, 422, '{"message": "bad item"}'), ("ingest", None, 500, '{"error": {"message": "x"}}'),
        ("ingest", None, 0, ""), ("ingest", None, 502, "<html" + "é" * 600),
        ("ingest", None, 400, '{"message": ""}')]))
    out = [r.error for r in dl.delivery_error_extraction(df).orderBy("seq").collect()]
    assert out[0] == "HTTP 422: bad item"
    assert out[1] == 'HTTP 500: {"error": {"message": "x"}}'
    assert out[2] == "HTTP 0: "
    assert out[3] == "HTTP 502: <html" + "é" * 247  # 499 bytes: the next character would be cut
    assert out[4] == 'HTTP 400: {"message": ""}'


def test_retry_ledger(spark):
    specs = [("report", 1, 503, "")] * 3 + [("report", 1, 202, ""), ("report", 1, 500, "")] + \
            [("report", 2, 429, "")] * 9 + [("report", 3, 403, ""), ("report", 4, 0, "")]
    df = frame(spark, "delivery_log", log_rows(specs))
    out = {r.order_id: (r.state, r.attempts, r.last_seq) for r in dl.report_retry_ledger(df, 8).collect()}
    assert out[1] == ("delivered", 3, 4)
    assert out[2] == ("abandoned", 8, 13)
    assert out[3] == ("refused", 0, 15)
    assert out[4] == ("retrying", 1, 16)


def test_summary_clears_error_after_success(spark):
    df = frame(spark, "delivery_log", log_rows([
        ("ingest", None, 500, '{"message":"down"}', 1), ("ingest", None, 200, "", 1),
        ("ingest", None, 200, "", 2), ("report", 5, 409, "no", 2), ("report", 6, 403, "", 2)]))
    out = {r.run_id: r for r in dl.delivery_summary(df).collect()}
    assert (out[1].batches, out[1].items_delivered, out[1].last_error) == (2, 3, None)
    assert out[2].last_error == "HTTP 403: " and out[2].reports_refused == 1


def test_resync_tokens(spark):
    body = '{{"connected":true,"resync":{{"required":true,"token":"{}"}}}}'
    df = frame(spark, "delivery_log", log_rows(
        [("status", None, 200, body.format(t), 1, False) for t in ["a", "a", "b", "a"]]
        + [("status", None, 200, '{"resync":{"required":"0","token":"c"}}', 1, False)]))
    setting = frame(spark, "shop_setting", [])
    out = [r.action for r in dl.resync_request_dedup(df, setting).orderBy("seq").collect()]
    assert out == ["start_backfill", "acknowledge", "start_backfill", "start_backfill"]


def test_signature_vector():
    text = dl.canonical_request(1700000000, "00112233445566778899aabbccddeeff", "ns_sec_test", "post",
                                "/v1/ingest/batch", __import__("hashlib").sha256(b'{"items":[]}').hexdigest(),
                                "https://shop.test", "install-xyz")
    assert dl.sign("supersecret", text) == "7bd1738acad15bb990dfaa26f2be887d6b7731ce34fec914b0b67fb56343909d"


def test_signed_delivery_keeps_secrets_out(spark):
    batches = spark.createDataFrame([(1, "0-0", '{"items":[]}')], "shop_id long, batch_id string, body string")
    creds = spark.createDataFrame([(1, "kid", "topsecret", "inst", "https://shop.test")],
                                  "shop_id long, key_id string, secret string, install_id string, site_url string")

    def flaky(request):
        return 503, ""

    sent = dl.signed_batch_delivery(batches, creds, flaky, max_tries=3).collect()
    assert len(sent) == 3 and len({r.nonce for r in sent}) == 3
    assert all("topsecret" not in str(r) for r in sent)


def test_locale_vectors(spark):
    codes = ["de-de", "pt-br", "pt-pt", "zh-cn", "en-gb", "en", "en-us", "EN-US", "en-au", "de-at",
             "fr-be", "ja-jp", "uk-ua", "pt-ao", "", "xx-yy", "klingon", "zz", "../etc"]
    langs = spark.createDataFrame([(i, 1, c, "n", 1, 0) for i, c in enumerate(codes)],
                                  "language_id int, shop_id long, code string, name string, status int, "
                                  "sort_order int")
    out = [r.catalogue for r in tr.locale_fallback_join(langs).orderBy("language_id").collect()]
    assert out == ["de_DE", "pt_BR", "pt_PT", "zh_CN", "en_GB", None, None, None, None, "de_DE", "fr_FR",
                   "ja", "uk", None, None, None, None, None, None]


def test_translation_bundles(spark):
    # Made-up texts: three plural forms with few equal to many, a single form, a blank.
    texts = spark.createDataFrame(
        [("ro", "items", 0, "un produs"), ("ro", "items", 1, "produse"), ("ro", "items", 2, "de produse"),
         ("ro", "title", 0, "Căutare"), ("ro", "empty", 0, "  "), ("xx", "hello", 0, "hi")],
        "locale string, key string, form_index int, text string")
    forms = spark.createDataFrame(
        [("ro", "one", 0), ("ro", "few", 1), ("ro", "many", 1), ("ro", "other", 2)],
        "locale string, category string, form_index int")
    out = {(r.locale, r.key): r.forms for r in tr.translation_bundles(texts, forms).collect()}
    assert out[("ro", "items")] == {"one": "un produs", "few": "produse", "many": "produse", "other": "de produse"}
    assert out[("ro", "title")] == {"other": "Căutare"}
    assert ("ro", "empty") not in out
    assert out[("xx", "hello")] == {"other": "hi"}
