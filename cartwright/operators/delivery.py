"""Delivery bookkeeping over the outbound call log, and signed sending.

The delivery log has one row per outbound call (ingest batch, order report,
status poll) with the HTTP status and response body.  The jobs here classify
attempts, extract readable errors, follow each report to a final state,
summarise runs, and decide which resync requests start a backfill.
Signing and sending run on executors inside ``mapInPandas`` over a
pluggable transport, so a run scales with the number of partitions.
"""

from __future__ import annotations

import hashlib
import hmac
import os
import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.config import MAX_ATTEMPTS, MODULE_PREFIX
from cartwright.functions import parse_json, variant_at, variant_type

RETRY_STATUSES = (0, 401, 408, 409, 423, 425, 429)
INGEST_PATH = "/v1/ingest/batch"


def is_2xx(c: Column) -> Column:
    return c.between(200, 299)


def outcome_col(status: Column) -> Column:
    """accepted (2xx), retry (0, 401, 408, 409, 423, 425, 429, >= 500) or refused."""
    return (F.when(is_2xx(status), "accepted")
            .when(status.isin(*RETRY_STATUSES) | (status >= 500), "retry")
            .otherwise("refused"))


def delivery_outcomes(log: DataFrame) -> DataFrame:
    return log.filter(F.col("kind") == "report").select(
        "shop_id", "seq", F.col("ref_id").alias("order_id"), "status",
        outcome_col(F.col("status")).alias("outcome"))


def head_bytes(text: Column, n: int) -> Column:
    """The longest start of ``text`` that takes at most ``n`` bytes and cuts no character."""
    raw = text.cast("binary")

    def inside(i: int) -> Column:  # byte i continues a character
        return F.hex(F.substring(raw, i, 1)).rlike("^[89AB]")

    end = F.when(~inside(n + 1), n).when(~inside(n), n - 1).when(~inside(n - 1), n - 2).otherwise(n - 3)
    return F.make_valid_utf8(F.substring(raw, F.lit(1), end).cast("string"))


def error_text(status: Column, body: Column) -> Column:
    """'HTTP n: ' + the body's top-level JSON message, else its first 500 bytes."""
    v = parse_json(body)
    msg = F.when(variant_type(v).startswith("OBJECT"), F.try_variant_get(v, "$.message", "string"))
    msg_ok = (variant_type(variant_at(v, "$.message")) == "STRING") & (msg != "")
    head = head_bytes(F.coalesce(body, F.lit("")), 500)
    detail = F.when(F.coalesce(msg_ok, F.lit(False)), msg).otherwise(head)
    return F.concat(F.lit("HTTP "), status.cast("string"), F.lit(": "), detail)


def delivery_error_extraction(log: DataFrame) -> DataFrame:
    return log.filter(~is_2xx(F.col("status"))).select(
        "shop_id", "seq", "kind", "status", error_text(F.col("status"), F.col("body")).alias("error"))


def report_retry_ledger(log: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Each report's state after its attempts: delivered, refused, abandoned or retrying.

    Attempts without an order (``attempts_without_order``) follow no report.
    """
    o = log.filter((F.col("kind") == "report") & F.col("ref_id").isNotNull()).select(
        "shop_id", F.col("ref_id").alias("order_id"), "seq", "ts",
        outcome_col(F.col("status")).alias("outcome"))
    w = (Window.partitionBy("shop_id", "order_id").orderBy("ts", "seq")
         .rowsBetween(Window.unboundedPreceding, 0))
    o = o.withColumn("_retries", F.sum((F.col("outcome") == "retry").cast("int")).over(w))
    closing = ((F.col("outcome") != "retry") | (F.col("_retries") >= max_attempts))
    state = (F.when(F.col("outcome") == "accepted", "delivered")
             .when(F.col("outcome") == "refused", "refused").otherwise("abandoned"))
    order_key = F.struct("ts", "seq")
    agg = o.groupBy("shop_id", "order_id").agg(
        F.min_by(F.struct(state.alias("state"), F.col("_retries").alias("attempts"), "seq"),
                 F.when(closing, order_key)).alias("_close"),
        F.max_by(F.struct("_retries", "seq"), order_key).alias("_last"))
    closed = F.col("_close").isNotNull() & F.col("_close.seq").isNotNull()
    return agg.select(
        "shop_id", "order_id",
        F.when(closed, F.col("_close.state")).otherwise("retrying").alias("state"),
        F.when(closed, F.col("_close.attempts")).otherwise(F.col("_last._retries")).cast("int")
        .alias("attempts"),
        F.when(closed, F.col("_close.seq")).otherwise(F.col("_last.seq")).alias("last_seq"))


def attempts_without_order(log: DataFrame) -> DataFrame:
    """Report attempts whose order is unknown, one row each."""
    return delivery_outcomes(log).filter(F.col("order_id").isNull()).drop("order_id")


def sync_outage_report(log: DataFrame) -> DataFrame:
    """Every unbroken run of failed ingest calls of a shop, with its last error.

    Failed calls belong together when the same successful call comes next.
    That call is looked up within the shop's day, and for the day's last calls
    among the first successes of later days, so a busy shop spreads over its days.
    """
    calls = log.filter(F.col("kind") == "ingest").select(
        "shop_id", "seq", "ts", "status", "body", F.to_date("ts").alias("_day"),
        F.when(is_2xx(F.col("status")), F.struct("ts", "seq")).alias("_ok"))
    after = Window.partitionBy("shop_id", "_day").orderBy("ts", "seq").rowsBetween(1, Window.unboundedFollowing)
    later_days = Window.partitionBy("shop_id").orderBy("_day").rowsBetween(1, Window.unboundedFollowing)
    days = (calls.groupBy("shop_id", "_day").agg(F.min("_ok").alias("_first_ok"))
            .select("shop_id", "_day", F.first("_first_ok", ignorenulls=True).over(later_days).alias("_later_ok")))
    failed = (calls.withColumn("_same_day", F.first("_ok", ignorenulls=True).over(after))
              .filter(F.col("_ok").isNull()).join(days, ["shop_id", "_day"])
              .withColumn("_end", F.coalesce("_same_day", "_later_ok")))
    at = F.struct("ts", "seq")
    return (failed.groupBy("shop_id", "_end")
            .agg(F.min(at).alias("_first"), F.count("*").alias("failed_calls"),
                 F.max_by(F.struct("status", "body"), at).alias("_last"))
            .select("shop_id", F.col("_first.seq").alias("first_seq"), F.col("_first.ts").alias("started"),
                    F.col("_end.ts").alias("ended"), "failed_calls",
                    error_text(F.col("_last.status"), F.col("_last.body")).alias("last_error")))


def delivered_items(log: DataFrame, items: DataFrame) -> DataFrame:
    """Products that a successful ingest call carried, with the call's time (``sent_at``)."""
    calls = log.filter((F.col("kind") == "ingest") & is_2xx(F.col("status"))) \
        .select("shop_id", F.col("seq").alias("call_seq"), F.col("ts").alias("sent_at"))
    return items.filter("built").join(calls, ["shop_id", "call_seq"])


def sync_latency_report(changes: DataFrame, log: DataFrame, items: DataFrame) -> DataFrame:
    """How long each day's catalogue changes waited for their first successful delivery.

    A delivery covers every change of its product that the queue had taken in
    (``seq`` up to ``queue_seq``), so the earliest one for a change is a running
    minimum from the product's last queue position down.  Waits are counted in
    whole seconds first; the percentiles are read from those counts exactly.
    """
    sent = (delivered_items(log, items).groupBy("shop_id", "object_id", F.col("queue_seq").alias("seq"))
            .agg(F.min("sent_at").alias("_sent")))
    down = (Window.partitionBy("shop_id", "object_id").orderBy(F.desc("seq"), F.desc_nulls_last("_sent"))
            .rowsBetween(Window.unboundedPreceding, 0))
    waited = (changes.select("shop_id", "object_id", "seq", "ts")
              .unionByName(sent, allowMissingColumns=True)
              .withColumn("_first", F.min("_sent").over(down)).filter(F.col("ts").isNotNull()))
    wait = F.greatest(F.floor((F.unix_micros("_first") - F.unix_micros("ts")) / 1_000_000), F.lit(0)).cast("bigint")
    counts = (waited.select("shop_id", F.to_date("ts").alias("day"),
                            F.when(F.col("_first").isNotNull(), wait).alias("wait"))
              .groupBy("shop_id", "day", "wait").agg(F.count("*").alias("n")))
    sent_n = F.when(F.col("wait").isNotNull(), F.col("n")).otherwise(0)
    whole_day = Window.partitionBy("shop_id", "day")
    upto = whole_day.orderBy("wait").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumns({"_upto": F.sum(sent_n).over(upto), "_all": F.sum(sent_n).over(whole_day)})

    def smallest(percent: int) -> Column:
        return F.min(F.when(F.col("_upto") * 100 >= F.col("_all") * percent, F.col("wait")))

    return ranked.groupBy("shop_id", "day").agg(
        F.sum("n").alias("changes"), F.max("_all").alias("delivered"), smallest(50).alias("median_wait_s"),
        smallest(95).alias("p95_wait_s"), F.max("wait").alias("max_wait_s"))


def delivery_summary(log: DataFrame) -> DataFrame:
    """Per run: batches tried, items and reports delivered, last success, last open error."""
    rows = log.filter(F.col("kind").isin("ingest", "report"))
    ok = is_2xx(F.col("status"))
    key = F.struct("ts", "seq")
    out = outcome_col(F.col("status"))
    agg = rows.groupBy("shop_id", "run_id").agg(
        F.count_if(F.col("kind") == "ingest").alias("batches"),
        F.coalesce(F.sum(F.when((F.col("kind") == "ingest") & ok, F.col("items"))), F.lit(0))
        .cast("bigint").alias("items_delivered"),
        F.count_if((F.col("kind") == "report") & (out == "accepted")).alias("reports_accepted"),
        F.count_if((F.col("kind") == "report") & (out == "refused")).alias("reports_refused"),
        F.max(F.when(ok, F.col("ts"))).alias("last_success"),
        F.max(F.when(ok, key)).alias("_last_ok"),
        F.max_by(F.struct(key.alias("k"), error_text(F.col("status"), F.col("body")).alias("e")),
                 F.when(~ok, key)).alias("_last_err"))
    open_err = F.col("_last_err.k").isNotNull() & (
        F.col("_last_ok").isNull() | (F.col("_last_ok") < F.col("_last_err.k")))
    return agg.select("shop_id", "run_id", "batches", "items_delivered", "reports_accepted",
                      "reports_refused", "last_success",
                      F.when(open_err, F.col("_last_err.e")).alias("last_error"))


def latest_backfill_flag(log: DataFrame) -> DataFrame:
    """Per shop, backfill_active of its latest status poll (false when none)."""
    st = log.filter(F.col("kind") == "status")
    return st.groupBy("shop_id").agg(
        F.coalesce(F.max_by("backfill_active", F.struct("ts", "seq")), F.lit(False)).alias("backfill_active"))


def sync_backlog(shop_ids: DataFrame, compacted: DataFrame, alive: DataFrame, log: DataFrame) -> DataFrame:
    pend = compacted.groupBy("shop_id").agg(F.count("*").alias("pending_changes"))
    ready = alive.filter(F.col("status") == "ready").groupBy("shop_id").agg(F.count("*").alias("ready_reports"))
    out = (shop_ids.join(pend, "shop_id", "left").join(ready, "shop_id", "left")
           .join(latest_backfill_flag(log), "shop_id", "left"))
    p = F.coalesce("pending_changes", F.lit(0)).cast("bigint")
    r = F.coalesce("ready_reports", F.lit(0)).cast("bigint")
    b = F.coalesce("backfill_active", F.lit(False))
    return out.select("shop_id", p.alias("pending_changes"), r.alias("ready_reports"),
                      b.alias("backfill_active"), ((p > 0) | (r > 0) | b).alias("has_work"))


def _truthy(v: Column) -> Column:
    t = variant_type(v)
    s = F.try_variant_get(v, "$", "string")
    return (F.when(t == "BOOLEAN", s == "true")
            .when(t.isin("BIGINT", "DOUBLE") | t.startswith("DECIMAL"),
                  F.try_variant_get(v, "$", "double") != 0)
            .when(t == "STRING", (s != "") & (s != "0"))
            .otherwise(F.lit(False)))


def resync_request_dedup(log: DataFrame, setting: DataFrame, handled: DataFrame | None = None) -> DataFrame:
    """Act once per new resync token: start a backfill (or only record it if one runs).

    ``handled`` has the last request (token, ts, seq) that an earlier run dealt
    with per shop; only later requests are decided then, going on from its token.
    """
    v = parse_json("body")
    token_v = variant_at(v, "$.resync.token")
    req = log.filter((F.col("kind") == "status") & variant_type(v).startswith("OBJECT")).select(
        "shop_id", "seq", "ts", "backfill_active",
        F.coalesce(_truthy(variant_at(v, "$.resync.required")), F.lit(False)).alias("_req"),
        F.when(variant_type(token_v) == "STRING", F.try_variant_get(token_v, "$", "string")).alias("token"))
    req = req.filter(F.col("_req") & (F.col("token") != ""))
    done_key = MODULE_PREFIX + "resync_token_done"
    initial = (setting.filter((F.col("store_id") == 0) & (F.col("key") == done_key))
               .groupBy("shop_id").agg(F.max_by("value", "setting_id").alias("_done")))
    if handled is not None:
        req = (req.join(handled.select("shop_id", F.struct("ts", "seq").alias("_upto")), "shop_id", "left")
               .filter(F.col("_upto").isNull() | (F.struct("ts", "seq") > F.col("_upto"))))
        initial = (initial.join(handled.select("shop_id", F.col("token").alias("_token")), "shop_id", "full_outer")
                   .select("shop_id", F.coalesce("_token", "_done").alias("_done")))
    w = Window.partitionBy("shop_id").orderBy("ts", "seq")
    last = F.coalesce(F.lag("token").over(w), F.coalesce(F.col("_done"), F.lit("")))
    action = (F.when(F.col("token") == last, "acknowledge")
              .when(F.coalesce(F.col("backfill_active"), F.lit(False)), "record_only")
              .otherwise("start_backfill"))
    return (req.join(initial, "shop_id", "left")
            .select("shop_id", "seq", "token", action.alias("action")))


def unacknowledged_from_log(compacted: DataFrame, log: DataFrame, items: DataFrame) -> DataFrame:
    """Pending changes that no successful ingest call has carried.

    A call settles a product's change when the queue had taken in the change's
    last arrival before the call; a product edited since then stays pending,
    and so does one whose document could not be built.
    """
    settled = delivered_items(log, items).groupBy("shop_id", "object_id").agg(F.max("queue_seq").alias("_upto"))
    return (compacted.join(settled, ["shop_id", "object_id"], "left")
            .filter(F.col("_upto").isNull() | (F.col("last_seq") > F.col("_upto"))).drop("_upto"))


# --- signing and sending ------------------------------------------------------------

def canonical_request(ts_sec: int, nonce: str, key_id: str, method: str, path: str,
                      body_sha256: str, site_url: str, install_id: str) -> str:
    """The nine newline-joined fields a request signature covers."""
    return "\n".join(["v1", str(ts_sec), nonce, key_id, method.upper(), path, body_sha256,
                      site_url, install_id])


def sign(secret: str, text: str) -> str:
    return hmac.new(secret.encode(), text.encode(), hashlib.sha256).hexdigest()


def accept_all(request: dict) -> tuple[int, str]:
    """A transport that records nothing and accepts every request."""
    return 202, ""


SENT_SCHEMA = ("shop_id long, batch_id string, ts_sec long, nonce string, key_id string, "
                "method string, path string, body_sha256 string, signature string, "
                "status int, response string, attempt int")


def _send_partition(transport: Callable[[dict], tuple[int, str]], max_tries: int):
    def send(batches):
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                body = r.body.encode()
                body_sha = hashlib.sha256(body).hexdigest()
                for attempt in range(1, max_tries + 1):
                    ts_sec = int(time.time())
                    nonce = os.urandom(16).hex()  # fresh on every attempt
                    sig = sign(r.secret, canonical_request(ts_sec, nonce, r.key_id, "POST", INGEST_PATH,
                                                           body_sha, r.site_url, r.install_id))
                    request = {"method": "POST", "path": INGEST_PATH, "body": body,
                               "headers": {"key_id": r.key_id, "ts": str(ts_sec), "nonce": nonce,
                                           "signature": sig}, "site_url": r.site_url}
                    status, response = transport(request)
                    rows.append((r.shop_id, r.batch_id, ts_sec, nonce, r.key_id, "POST", INGEST_PATH,
                                 body_sha, sig, int(status), response, attempt))
                    if not (status == 0 or status >= 500 or status in RETRY_STATUSES):
                        break
            yield pd.DataFrame(rows, columns=[f.split()[0] for f in SENT_SCHEMA.split(", ")])
    return send


def signed_batch_delivery(batches: DataFrame, credentials: DataFrame,
                          transport: Callable[[dict], tuple[int, str]] = accept_all,
                          max_tries: int = 1) -> DataFrame:
    """Sign and send each ingest body; one log row per attempt, secrets never in the output.

    ``credentials`` has (shop_id, key_id, secret, install_id, site_url) for shops
    allowed to send.  Retryable statuses are retried up to ``max_tries`` with a
    new timestamp and nonce each time.
    """
    j = batches.join(credentials, "shop_id")
    return j.select("shop_id", "batch_id", "body", "key_id", "secret", "install_id", "site_url") \
        .mapInPandas(_send_partition(transport, max_tries), SENT_SCHEMA)
