"""Order report lifecycle: pending, rewritten, discarded, promoted once, expired.

Every order write (create or edit) either sets the order's pending report or
discards it.  The first confirmation (a status call storing a confirmed
status) that finds a live pending report promotes it to *ready*, stamped
with the confirmation time.  Reports live seven days of event time.  All of
it is keyed by ``(shop_id, order_id)``: per-order windows over that key are
small, so a hot shop still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.config import DEFAULT_AS_OF, OLDEST_REPORTS, REPORT_LIFETIME_S, ts_lit
from cartwright.functions import json_integer, parse_json, variant_type
from cartwright.operators.attribution import order_attribution

REPORT_FIELDS = ["value_cents", "currency", "item_ids", "q"]


# --- confirmed statuses ------------------------------------------------------------

_PHP_VALUE = r'(?:i:-?[0-9]+|s:[0-9]+:"[^"]*");(i:-?[0-9]+|s:[0-9]+:"[^"]*"|[a-zA-Z]:[^;]*|N)'


def _php_element(tok: Column) -> Column:
    """An integer from a serialised scalar: i:N, or s:n:"digits"."""
    inner = F.regexp_extract(tok, r'^s:[0-9]+:"([^"]*)"\z', 1)
    return (F.when(tok.rlike(r"^i:-?[0-9]+\z"), F.substring(tok, 3, 64).try_cast("bigint"))
            .when(tok.startswith("s:") & inner.rlike(r"^[0-9]+\z"), inner.try_cast("bigint")))


def _json_status(e: Column) -> Column:
    """A JSON number, or a string of decimal digits only (no sign), as long."""
    unsigned = F.try_variant_get(e, "$", "string").rlike(r"^[0-9]+\z")
    return F.when((variant_type(e) != "STRING") | unsigned, json_integer(e))


def _json_elements(v: Column) -> Column:
    t = variant_type(v)
    return (F.when(t.startswith("ARRAY"), F.try_variant_get(v, "$", "array<variant>"))
            .when(t.startswith("OBJECT"),
                  F.map_values(F.try_variant_get(v, "$", "map<string,variant>"))))


def confirmed_status_set(setting: DataFrame) -> DataFrame:
    """Distinct positive status ids a shop counts as a confirmed sale.

    Each processing / complete status value (every store) is a JSON list or
    object, else a PHP-serialised array (its values), else one integer.
    """
    rows = setting.filter(F.col("key").isin("config_processing_status", "config_complete_status")) \
        .select("shop_id", "value")
    v = parse_json("value")
    json_ids = F.transform(_json_elements(v), _json_status)
    php_ids = F.transform(F.regexp_extract_all(F.col("value"), F.lit(_PHP_VALUE), 1), _php_element)
    plain = F.when(F.col("value").rlike(r"^-?[0-9]+\z"), F.array(F.col("value").try_cast("bigint")))
    ids = (F.when(_json_elements(v).isNotNull(), json_ids)
           .when(F.col("value").rlike(r"^a:[0-9]+:\{"), php_ids)
           .otherwise(plain))
    return (rows.select("shop_id", F.explode_outer(ids).alias("status_id"))
            .filter(F.col("status_id") > 0)
            .select("shop_id", F.col("status_id").cast("int").alias("status_id")).distinct())


def confirmed_orders(events: DataFrame, statuses: DataFrame) -> DataFrame:
    """Status events whose stored status is in the shop's confirmed set."""
    st = events.filter((F.col("kind") == "status") & (F.col("stored_status") > 0))
    return (st.join(statuses.withColumnRenamed("status_id", "stored_status"),
                    ["shop_id", "stored_status"], "left_semi")
            .select("shop_id", "order_id", "seq", "ts", "stored_status"))


# --- pending revisions ---------------------------------------------------------------

def pending_report_revisions(events: DataFrame, capped: DataFrame, attribution: DataFrame,
                             gate: DataFrame) -> DataFrame:
    """How each order write sets or discards the pending report.

    ``capped`` is report_value_cap; ``attribution`` is order_attribution (for
    the report fields); writes of shops whose reports are not allowed are
    ignored.
    """
    allowed = gate.filter(F.col("report_allowed")).select("shop_id")
    writes = (events.filter(F.col("kind").isin("created", "edited"))
              .join(allowed, "shop_id", "left_semi")
              .select("shop_id", "order_id", F.col("seq").alias("event_seq"),
                      F.col("ts").alias("created_at")))
    ok = (capped.filter(F.col("accepted")).select("shop_id", "event_seq")
          .join(attribution.select("shop_id", "event_seq", *REPORT_FIELDS), ["shop_id", "event_seq"]))
    out = writes.join(ok, ["shop_id", "event_seq"], "left")
    is_set = F.col("value_cents").isNotNull()
    return out.select("shop_id", "order_id", "event_seq", "created_at",
                      F.when(is_set, "set").otherwise("discard").alias("action"),
                      *REPORT_FIELDS)


def first_confirmation(revisions: DataFrame, confirmations: DataFrame, gate: DataFrame,
                       lifetime_s: int = REPORT_LIFETIME_S) -> DataFrame:
    """The first confirmation per order that finds a live pending report promotes it."""
    return promoted_writes(revisions, confirmations, gate, lifetime_s).drop("write_seq")


def promoted_writes(revisions: DataFrame, confirmations: DataFrame, gate: DataFrame,
                    lifetime_s: int = REPORT_LIFETIME_S) -> DataFrame:
    """``first_confirmation`` plus ``write_seq``, the order write whose report was promoted."""
    allowed = gate.filter(F.col("confirm_allowed")).select("shop_id")
    conf = confirmations.join(allowed, "shop_id", "left_semi")
    rev = revisions.select("shop_id", "order_id", F.col("created_at").alias("ts"),
                           F.col("event_seq").alias("seq"), F.lit(0).alias("_conf"),
                           F.struct("action", "created_at", "event_seq", *REPORT_FIELDS).alias("_rev"))
    cf = conf.select("shop_id", "order_id", "ts", "seq", F.lit(1).alias("_conf"),
                     F.lit(None).cast(rev.schema["_rev"].dataType).alias("_rev"))
    w = (Window.partitionBy("shop_id", "order_id").orderBy("ts", "seq")
         .rowsBetween(Window.unboundedPreceding, -1))
    seen = rev.unionByName(cf).withColumn("_pending", F.last("_rev", ignorenulls=True).over(w))
    alive = ((F.col("_conf") == 1) & (F.col("_pending.action") == "set")
             & (F.unix_micros("ts") - F.unix_micros("_pending.created_at") <= lifetime_s * 1_000_000))
    promoted = (seen.filter(alive)
                .groupBy("shop_id", "order_id")
                .agg(F.min_by(F.struct("seq", "ts", "_pending"), F.struct("ts", "seq")).alias("_p")))
    return promoted.select(
        "shop_id", "order_id", F.col("_p.seq").alias("confirm_seq"),
        *[F.col(f"_p._pending.{c}").alias(c) for c in REPORT_FIELDS],
        F.col("_p._pending.created_at").alias("created_at"),
        F.date_format(F.col("_p.ts"), "yyyy-MM-dd'T'HH:mm:ssxxx").alias("occurred_at"),
        F.col("_p._pending.event_seq").alias("write_seq"))


def credited_revenue_review(promoted: DataFrame, values: DataFrame, events: DataFrame, lines: DataFrame, orders: DataFrame,
                            statuses: DataFrame) -> DataFrame:
    """What each reported order is worth now, beside the value that was reported.

    ``promoted`` are ``promoted_writes``, ``values`` the attributed lines of
    all writes.  Products credited when the report was promoted are looked up
    in the order's last write and valued as the report was.
    """
    key = ["shop_id", "order_id"]
    write = promoted.select(*key, F.col("write_seq").alias("event_seq"))
    credited = values.select(*key, "event_seq", "product_id").distinct().join(write, [*key, "event_seq"], "left_semi")
    last = events.where(F.col("kind").isin("created", "edited")).groupBy(*key).agg(F.max("revision").alias("revision"))
    standing = (lines.join(last, [*key, "revision"]).join(credited, [*key, "product_id"])
                .select(*key, "event_seq", "revision", "order_product_id", "product_id", "quantity", "total", "tax", F.lit("").alias("q")))
    worth = order_attribution(standing, orders).select(*key, F.col("value_cents").alias("worth"))
    confirmed = (orders.join(statuses.withColumnRenamed("status_id", "order_status_id"), ["shop_id", "order_status_id"], "left_semi")
                 .select(*key, F.lit(True).alias("confirmed")).distinct())
    now = F.when(F.col("confirmed"), F.coalesce("worth", F.lit(0))).otherwise(0).cast("long")
    outcome = (F.when(F.col("confirmed").isNull(), "cancelled").when(F.col("standing_cents") < F.col("reported_cents"), "reduced")
               .when(F.col("standing_cents") > F.col("reported_cents"), "raised").otherwise("kept"))
    return (promoted.select(*key, "currency", F.col("value_cents").alias("reported_cents")).join(worth, key, "left").join(confirmed, key, "left")
            .withColumn("standing_cents", now).select(*key, "currency", "reported_cents", "standing_cents", outcome.alias("outcome")))


def occurred_instant(c: Column) -> Column:
    return F.to_timestamp(c, "yyyy-MM-dd'T'HH:mm:ssxxx")


def report_expiry(revisions: DataFrame, promoted: DataFrame, as_of=DEFAULT_AS_OF,
                  lifetime_s: int = REPORT_LIFETIME_S) -> DataFrame:
    """Reports alive at ``as_of``: ready ones by confirmation time, pending ones by write time.

    Both inputs must already be limited to events at or before ``as_of``.
    """
    at = ts_lit(as_of)

    def within(c):
        return (F.unix_micros(at) - F.unix_micros(c)) <= lifetime_s * 1_000_000

    ready = (promoted.filter(within(occurred_instant(F.col("occurred_at"))))
             .select("shop_id", "order_id", F.lit("ready").alias("status"), *REPORT_FIELDS,
                     "created_at", "occurred_at"))
    latest = (revisions.groupBy("shop_id", "order_id")
              .agg(F.max_by(F.struct("action", "created_at", *REPORT_FIELDS),
                            F.struct("created_at", "event_seq")).alias("_r")))
    pending = (latest.join(promoted.select("shop_id", "order_id"), ["shop_id", "order_id"], "left_anti")
               .filter((F.col("_r.action") == "set") & within(F.col("_r.created_at")))
               .select("shop_id", "order_id", F.lit("pending").alias("status"),
                       *[F.col(f"_r.{c}").alias(c) for c in REPORT_FIELDS],
                       F.col("_r.created_at").alias("created_at"),
                       F.lit(None).cast("string").alias("occurred_at")))
    return ready.unionByName(pending)


def oldest_ready_reports(alive: DataFrame, n: int = OLDEST_REPORTS) -> DataFrame:
    """The ``n`` ready reports per shop with the earliest write time (ties: lower order id)."""
    rank = F.row_number().over(Window.partitionBy("shop_id").orderBy("created_at", "order_id"))
    return (alive.filter(F.col("status") == "ready").select("shop_id", "order_id", "created_at")
            .withColumn("rank", rank).filter(F.col("rank") <= n)
            .withColumn("rank", F.col("rank").cast("int")))


def order_outcome_trace(events: DataFrame, values: DataFrame, capped: DataFrame, revisions: DataFrame,
                        promoted: DataFrame, alive: DataFrame, ledger: DataFrame) -> DataFrame:
    """How far each written order's search credit got, and why it stopped.

    A promoted order follows its report's delivery; any other one its latest
    write: still pending, expired, or the reason why that write earned nothing.
    """
    key = ["shop_id", "order_id"]
    orders = events.filter(F.col("kind").isin("created", "edited")).select(*key).distinct()
    latest = (revisions.groupBy(*key)
              .agg(F.max_by(F.struct("event_seq", "action", "value_cents", "currency"),
                            F.struct("created_at", "event_seq")).alias("_r")).select(*key, "_r.*"))
    write = ["shop_id", "event_seq"]
    latest = (latest.join(values.select(*write).distinct().withColumn("_lines", F.lit(True)), write, "left")
              .join(capped.filter(~F.col("accepted")).select(*write, F.lit(True).alias("_refused")), write, "left"))
    ready = promoted.select(*key, F.struct("value_cents", "currency").alias("_promoted"))
    found = (orders.join(latest, key, "left").join(ready, key, "left")
             .join(alive.select(*key, F.lit(True).alias("_alive")), key, "left")
             .join(ledger.select(*key, "state"), key, "left"))
    sent = (F.when(F.col("state").isin("delivered", "refused", "abandoned"), F.col("state"))
            .when(F.col("_alive").isNull(), "expired").when(F.col("state") == "retrying", "retrying")
            .otherwise("ready"))
    unsent = (F.when(F.col("_alive").isNotNull(), "pending").when(F.col("action").isNull(), "not_allowed")
              .when(F.col("action") == "set", "expired").when(F.col("_lines").isNull(), "not_searched")
              .when(F.col("_refused").isNotNull(), "over_cap").otherwise("bad_currency"))
    is_promoted = F.col("_promoted").isNotNull()
    return found.select(*key, F.when(is_promoted, sent).otherwise(unsent).alias("outcome"),
                        *[F.when(is_promoted, F.col(f"_promoted.{c}")).otherwise(F.col(c)).alias(c)
                          for c in ("value_cents", "currency")])


def search_term_products(adds: DataFrame, values: DataFrame, promoted: DataFrame) -> DataFrame:
    """Per search term, the products put in the cart and those bought in confirmed orders.

    ``promoted`` is ``promoted_writes``: an order counts with the lines of the
    write whose report was promoted, each under its own term.
    """
    key = ["shop_id", "q", "product_id"]
    carts = adds.groupBy(*key).agg(F.count("*").alias("adds"), F.countDistinct("session_id").alias("sessions"))
    bought = (values.join(promoted.select("shop_id", F.col("write_seq").alias("event_seq")),
                          ["shop_id", "event_seq"], "left_semi")
              .groupBy(*key).agg(F.countDistinct("order_id").alias("orders"), F.sum("quantity").alias("units")))
    return carts.join(bought, key, "full_outer").select(
        *key, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("adds", "sessions", "orders", "units")])


# --- export ---------------------------------------------------------------------------

def install_ids(setting: DataFrame) -> DataFrame:
    """Per shop, the store-0 install id ('' when absent); the salt of order references."""
    key = "module_searchsync_install_id"
    latest = (setting.filter((F.col("store_id") == 0) & (F.col("key") == key))
              .groupBy("shop_id").agg(F.max_by("value", "setting_id").alias("salt")))
    return setting.select("shop_id").distinct().join(latest, "shop_id", "left") \
        .select("shop_id", F.coalesce("salt", F.lit("")).alias("salt"))


def order_ref_col(salt: Column, order_id: Column) -> Column:
    return F.sha2(F.concat(salt, F.lit("|order|"), order_id.cast("string")), 256)


def order_pseudonyms(orders: DataFrame, setting: DataFrame) -> DataFrame:
    """Salted one-way order references: sha256(install_id | 'order' | order_id)."""
    return (orders.select("shop_id", "order_id").join(install_ids(setting), "shop_id", "left")
            .select("shop_id", "order_id",
                    order_ref_col(F.coalesce("salt", F.lit("")), F.col("order_id")).alias("order_ref")))


def order_report_export(alive: DataFrame, setting: DataFrame, gate: DataFrame) -> DataFrame:
    """Ready reports of consenting shops as outbound conversion records."""
    allowed = gate.filter(F.col("report_allowed")).select("shop_id")
    ready = alive.filter(F.col("status") == "ready").join(allowed, "shop_id", "left_semi") \
        .join(install_ids(setting), "shop_id", "left")
    item_ids = F.when(F.size("item_ids") > 0, F.col("item_ids"))
    q = F.when(F.col("q") != "", F.col("q"))
    cols = [order_ref_col(F.coalesce("salt", F.lit("")), F.col("order_id")).alias("order_ref"),
            F.col("value_cents"), F.upper("currency").alias("currency"), F.col("occurred_at"),
            item_ids.alias("item_ids"), q.alias("q")]
    out = ready.select("shop_id", "order_id", *cols)
    record = F.to_json(F.struct("order_ref", "value_cents", "currency", "occurred_at", "item_ids", "q"))
    return out.withColumn("record", record)


def conversion_dedup(export: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per accepted conversion, however often its report was delivered."""
    ok = deliveries.filter((F.col("kind") == "report") & F.col("status").between(200, 299)) \
        .select("shop_id", F.col("ref_id").alias("order_id"), "seq", "ts")
    j = export.join(ok, ["shop_id", "order_id"])
    return j.groupBy("shop_id", "order_ref", "occurred_at").agg(
        F.first("value_cents").alias("value_cents"), F.first("currency").alias("currency"),
        F.countDistinct("seq").alias("deliveries"), F.min("ts").alias("first_delivered"))


# --- reporting --------------------------------------------------------------------------

def search_revenue(promoted: DataFrame, gate: DataFrame) -> DataFrame:
    """Converted orders and attributed value per shop, term, currency and day."""
    allowed = gate.filter(F.col("report_allowed")).select("shop_id")
    day = F.to_date(F.substring("occurred_at", 1, 10))
    return (promoted.join(allowed, "shop_id", "left_semi")
            .groupBy("shop_id", "q", "currency", day.alias("day"))
            .agg(F.count("*").alias("orders"), F.sum("value_cents").alias("value_cents")))


def top_converting_terms(revenue: DataFrame, k: int = 10) -> DataFrame:
    """Each shop's ``k`` best search terms per currency by attributed value."""
    per_term = (revenue.filter(F.col("q") != "")
                .groupBy("shop_id", "currency", "q")
                .agg(F.sum("orders").alias("orders"), F.sum("value_cents").alias("value_cents")))
    rank = F.row_number().over(Window.partitionBy("shop_id", "currency")
                               .orderBy(F.desc("value_cents"), F.desc("orders"), F.asc("q")))
    return (per_term.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("shop_id", "currency", F.col("rank").cast("int").alias("rank"), "q", "orders",
                    "value_cents"))


def term_reach_estimate(adds: DataFrame, lg_k: int = 14) -> DataFrame:
    """Adds per search term and an estimate of its distinct sessions.

    The sketch of a term grows with its sessions, so a rare term's stays small
    in the shuffle.  With ``lg_k`` 14 its standard error is 0.8 %.
    """
    return (adds.filter(F.col("q") != "").groupBy("shop_id", "q")
            .agg(F.count("*").alias("adds"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("session_id", lg_k)).cast("double").alias("sessions")))


def session_search_funnel(adds: DataFrame, attribution: DataFrame, events: DataFrame,
                          promoted: DataFrame) -> DataFrame:
    """Per shop and UTC day: search adds and sessions, attributed writes and orders, conversions."""
    a = adds.groupBy("shop_id", F.to_date(F.timestamp_seconds("t")).alias("day")).agg(
        F.count("*").alias("search_adds"), F.countDistinct("session_id").alias("search_sessions"))
    writes = attribution.join(events.select("shop_id", F.col("seq").alias("event_seq"), "ts"),
                              ["shop_id", "event_seq"])
    w = writes.groupBy("shop_id", F.to_date("ts").alias("day")).agg(
        F.count("*").alias("attributed_writes"), F.countDistinct("order_id").alias("attributed_orders"))
    c = promoted.groupBy("shop_id", F.to_date(F.substring("occurred_at", 1, 10)).alias("day")) \
        .agg(F.count("*").alias("conversions"))
    out = a.join(w, ["shop_id", "day"], "full_outer").join(c, ["shop_id", "day"], "full_outer")
    counts = ["search_adds", "search_sessions", "attributed_writes", "attributed_orders", "conversions"]
    return out.select("shop_id", "day", *[F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(x)
                                          for x in counts])

