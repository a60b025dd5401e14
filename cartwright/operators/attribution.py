"""Search-to-order attribution.

A shopper's search-driven cart adds build a per-session *marker*: an ordered
list of at most 25 products with the term and time of their latest search
touch.  When an order is written (created or edited), its lines whose product
is in the marker and touched within seven days are *attributed*; their value,
in minor units of the order currency, is what a conversion report carries.

Scale notes
-----------
* Everything is keyed by ``(shop_id, session_id)`` or ``(shop_id, order_id)``.
* The marker's first-insertion eviction depends on a session's whole history,
  so it is replayed as a fold.  Only sessions that ever touch more distinct
  products than the cap need the fold; all others take a set-based as-of join
  (latest touch per session and product), which spreads even a hot session
  over its products.
* The fold streams each session's adds in sorted order through a bounded
  state of ``cap`` entries (``mapInPandas`` over hash-partitioned, sorted
  data): a session is never materialised as one array or one pandas frame.
* When two consecutive adds of a session are more than the window apart,
  every entry has expired and the marker is empty again, so a session is cut
  into independent segments there and each segment is folded on its own.  The
  cuts are found per (session, UTC day) with windows, plus one row per
  session and day, so a long-lived session spreads over many tasks.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.config import ATTRIBUTION_WINDOW_S, MARKER_CAP, REPORT_ITEM_IDS, REPORT_VALUE_CAP
from cartwright.functions import btrim_ws, clean_search_term, minor_factor, php_intval
from cartwright.functions.text import call_integer, call_text, parse_calls

_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


# --- cart adds ---------------------------------------------------------------------

def _is_cart_add() -> Column:
    return F.col("_path").endswith("checkout/cart") & (F.col("_method") == "add")


def _posted_term() -> Column:
    return F.coalesce(call_text("q"), F.lit(""))


def search_term_cleaning(hooks: DataFrame) -> DataFrame:
    """The cleaned search term of every cart-add call."""
    return parse_calls(hooks).filter(_is_cart_add()) \
        .select("shop_id", "seq", clean_search_term(_posted_term()).alias("q"))


def search_cart_adds(hooks: DataFrame) -> DataFrame:
    """Cart adds that came from a search.

    Kept when ``ns_search`` is exactly '1' (text or number), the posted
    product id reads as an integer above 0 and the call has a session.
    ``t`` is the call time in whole epoch seconds.
    """
    return adds_with_time(hooks).drop("_ts")


def add_columns() -> dict:
    """Expressions of a search cart add over ``parse_calls`` columns: keep, product id, term."""
    flag_ok = (F.col("_tflag") != "BOOLEAN") & (call_text("flag") == "1")
    pid = php_intval(call_text("pid"))
    has_session = F.col("session_id").isNotNull() & (F.col("session_id") != "")
    return {"keep": F.coalesce(_is_cart_add() & flag_ok & (pid > 0) & has_session, F.lit(False)),
            "product_id": pid, "q": clean_search_term(_posted_term())}


def adds_with_time(hooks: DataFrame) -> DataFrame:
    """Search adds plus their exact call time (``_ts``), for ordering against writes."""
    c = add_columns()
    return (parse_calls(hooks).filter(c["keep"])
            .select("shop_id", "seq", "session_id", F.unix_seconds("ts").alias("t"),
                    c["product_id"].alias("product_id"), c["q"].alias("q"), F.col("ts").alias("_ts")))


def shopper_calls(hook_rows: DataFrame) -> DataFrame:
    """Search adds and order calls of a raw hook log, parsed once.

    Cart adds that don't name the search flag are left out before their JSON is
    parsed (a JSON key can hide its letters behind ``\\u`` escapes only).  Only
    the narrow columns are compared to drop calls delivered twice, so the posted
    JSON isn't shuffled.  They come out of a generator, as Spark would compute
    them again for a filter on plain columns.
    """
    a, o = add_columns(), order_columns()
    flagged = F.col("args").contains("ns_search") | F.col("args").contains("\\u")
    call = F.struct(a["keep"].alias("is_add"), F.when(a["keep"], a["product_id"]).alias("product_id"), F.when(a["keep"], a["q"]).alias("q"),
                    o["kind"].alias("kind"), o["order_id"].alias("order_id"), o["status_arg"].alias("_status_arg"))
    key = ["shop_id", "seq", "ts", "session_id"]
    return (parse_calls(hook_rows.where(flagged | F.col("route").contains("checkout/order")))
            .select(*key, call.alias("_call")).select(*key, F.inline(F.array("_call")))
            .where("is_add or (kind is not null and order_id is not null)").distinct())


def search_adds_of(calls: DataFrame) -> DataFrame:
    """The search adds among ``shopper_calls``, as ``adds_with_time`` gives them."""
    return calls.where("is_add").select("shop_id", "seq", "session_id", F.unix_seconds("ts").alias("t"), "product_id", "q", F.col("ts").alias("_ts"))


def last_search_touch(adds: DataFrame) -> DataFrame:
    """Each add with the time span during which it is its product's latest touch."""
    w = Window.partitionBy("shop_id", "session_id", "product_id").orderBy("t", "seq")
    return adds.select("shop_id", "session_id", "product_id", "seq", "q", "t",
                       F.lead("t").over(w).alias("valid_until"))


# --- marker replay ------------------------------------------------------------------

_FOLD_SCHEMA = ("shop_id long, session_id string, seq long, "
                "product_id array<long>, q array<string>, t array<long>")


def apply_add(marker: list[list], product_id, q, t, window_s: int, cap: int) -> list[list]:
    """One search add applied to a marker (a list of [product_id, q, t] in insertion order)."""
    cutoff = t - window_s
    marker = [e for e in marker if e[2] >= cutoff]
    for e in marker:
        if e[0] == product_id:
            e[1], e[2] = q, t
            break
    else:
        marker.append([product_id, q, t])
    if len(marker) > cap:
        del marker[: len(marker) - cap]
    return marker


def _marker_fold(window_s: int, cap: int):
    """Per-partition replay of sorted adds; state is one session's marker."""

    def replay(batches):
        key = None
        marker: list[list] = []  # [product_id, q, t] in insertion order
        for pdf in batches:
            out_shop, out_sess, out_seq, out_p, out_q, out_t = [], [], [], [], [], []
            for shop, sess, seg, warm, seq, t, pid, q in zip(pdf["shop_id"], pdf["session_id"], pdf["_seg"], pdf["_warm"],
                                                             pdf["seq"], pdf["t"], pdf["product_id"], pdf["q"]):
                if (shop, sess, seg) != key:
                    key, marker = (shop, sess, seg), []
                marker = apply_add(marker, pid, q, t, window_s, cap)
                if warm:
                    continue
                out_shop.append(shop)
                out_sess.append(sess)
                out_seq.append(seq)
                out_p.append([e[0] for e in marker])
                out_q.append([e[1] for e in marker])
                out_t.append([e[2] for e in marker])
            yield pd.DataFrame({"shop_id": out_shop, "session_id": out_sess, "seq": out_seq,
                                "product_id": out_p, "q": out_q, "t": out_t})

    return replay


def marker_segments(adds: DataFrame, window_s: int = ATTRIBUTION_WINDOW_S, cap: int = MARKER_CAP, block_s: int = 3_600) -> DataFrame:
    """Each add with ``_seg``, the seq of the first add of its session segment.

    A segment starts where the marker doesn't depend on what came before:

    * at a session's first add, and at every add coming more than
      ``window_s`` seconds after the previous one, where the marker is empty;
    * at the last of ``cap`` adds in a row whose products the session didn't
      touch during the ``window_s`` seconds before: each of them went to the
      end of the marker, so they are all that it can hold.  The adds before
      it are repeated in its segment as ``_warm`` rows, which only fill the
      marker.  There is at most one such start in ``block_s`` seconds.

    Orders are found inside blocks of ``block_s`` seconds and carried from one
    block to the next over one row per session and block, so a session that
    never pauses is spread over many tasks here and in its replay.
    """
    key = ["shop_id", "session_id"]
    before = F.lag("t").over(Window.partitionBy(*key, "product_id").orderBy("t", "seq"))
    a = adds.withColumns({"_block": F.floor(F.col("t") / block_s), "_known": F.coalesce(before >= F.col("t") - window_s, F.lit(False))})
    in_block = Window.partitionBy(*key, "_block").orderBy("t", "seq")
    so_far, whole = in_block.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy(*key, "_block")
    a = a.withColumn("_n", F.row_number().over(in_block))
    a = a.withColumn("_row", F.col("_n") - F.coalesce(F.max(F.when(F.col("_known"), F.col("_n"))).over(so_far), F.lit(0)))
    a = a.withColumn("_full", F.min(F.when(F.col("_row") == cap, F.struct("_n", "seq"))).over(whole))
    # Starts found inside a block (the block's first add is decided below), and the latest so far.
    starts = (F.col("t") - F.lag("t").over(in_block) > window_s) | (F.col("seq") == F.col("_full.seq"))
    a = a.withColumn("_in_start", F.when(starts, F.col("seq")))
    a = a.withColumn("_run_start", F.last("_in_start", ignorenulls=True).over(so_far))
    order = F.struct("t", "seq")
    by_block = Window.partitionBy(*key).orderBy("_block")
    blocks = a.groupBy(*key, "_block").agg(
        F.min_by("seq", order).alias("_first_seq"), F.min("t").alias("_first_t"), F.max("t").alias("_last_t"),
        F.max_by("_in_start", F.when(F.col("_in_start").isNotNull(), order)).alias("_last_in_start"))
    prev_last = F.lag("_last_t").over(by_block)
    blocks = blocks.withColumn("_first_start", F.when(prev_last.isNull() | (F.col("_first_t") - prev_last > window_s),
                                                      F.col("_first_seq")))
    blocks = blocks.withColumn("_carry", F.last(F.coalesce("_last_in_start", "_first_start"), ignorenulls=True)
                               .over(by_block.rowsBetween(Window.unboundedPreceding, -1)))
    blocks = blocks.select(*key, "_block", F.coalesce("_first_start", "_carry").alias("_block_base"))
    own = F.struct(F.coalesce("_run_start", "_block_base").alias("_seg"), F.lit(False).alias("_warm"))
    warms = (F.col("_n") < F.col("_full._n")) & (F.col("_n") > F.col("_full._n") - cap)
    again = F.struct(F.col("_full.seq").alias("_seg"), F.lit(True).alias("_warm"))
    return (a.join(blocks, [*key, "_block"])
            .select(*adds.columns, F.inline(F.when(warms, F.array(own, again)).otherwise(F.array(own)))))


def capped_session_markers(adds: DataFrame, window_s: int = ATTRIBUTION_WINDOW_S,
                           cap: int = MARKER_CAP, partitions: int | None = None) -> DataFrame:
    """The marker after every search add, replayed per session in (t, seq) order.

    On each add: entries touched more than ``window_s`` seconds earlier expire;
    a present product gets the new term and time in place, a new one goes to
    the end; then the oldest insertions are evicted down to ``cap``.  Each
    session segment (``marker_segments``) is replayed on its own.
    """
    spark = adds.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    segs = marker_segments(adds.select("shop_id", "session_id", "seq", "t", "product_id", "q"), window_s, cap)
    folded = (segs.repartition(n, "shop_id", "session_id", "_seg")
              .sortWithinPartitions("shop_id", "session_id", "_seg", "t", "seq")
              .mapInPandas(_marker_fold(window_s, cap), _FOLD_SCHEMA))
    return folded.select(
        "shop_id", "session_id", "seq",
        F.arrays_zip(F.col("product_id"), F.col("q"), F.col("t")).alias("marker"))


# --- order events -------------------------------------------------------------------

def order_columns() -> dict:
    """Expressions of an order hook call over ``parse_calls`` columns: kind, order id, status.

    The order id is the call's positive integer output, else its scalar
    integer first argument; the status argument is the second argument read
    as an integer.
    """
    method = F.col("_method")
    is_order = F.col("_path").endswith("checkout/order")
    kind = (F.when(is_order & (method == "addorder"), "created")
            .when(is_order & (method == "editorder"), "edited")
            .when(is_order & method.isin("addorderhistory", "addhistory"), "status"))
    out_id, arg_id = call_integer("o"), call_integer("a0")
    return {"kind": kind, "order_id": F.when(out_id > 0, out_id).when(arg_id > 0, arg_id),
            "status_arg": php_intval(call_text("a1")).cast("int")}


def order_calls(hooks: DataFrame) -> DataFrame:
    """Order hook calls with kind and order id, before any per-order ordering (row-local)."""
    c = order_columns()
    return (parse_calls(hooks).filter(F.col("_path").endswith("checkout/order"))
            .select("shop_id", "seq", "ts", "session_id", c["order_id"].alias("order_id"),
                    c["kind"].alias("kind"), c["status_arg"].alias("_status_arg"))
            .filter(F.col("kind").isNotNull() & F.col("order_id").isNotNull()))


def order_event_feed(hooks: DataFrame) -> DataFrame:
    """Order hook calls as created / edited / status events.

    ``revision`` numbers the order's writes in (ts, seq) order;
    ``stored_status`` is the status a status call stores, and for writes the
    status stored by the latest earlier status call (else 0).
    """
    return order_events_of(order_calls(hooks))


def order_events_of(calls: DataFrame) -> DataFrame:
    """Revisions and stored statuses of order calls (see ``order_event_feed``)."""
    ev = calls.where("kind is not null")
    w = Window.partitionBy("shop_id", "order_id").orderBy("ts", "seq")
    is_write = F.col("kind").isin("created", "edited")
    revision = F.sum(is_write.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    prior_status = F.last(F.when(F.col("kind") == "status", F.col("_status_arg")), ignorenulls=True) \
        .over(w.rowsBetween(Window.unboundedPreceding, -1))
    return ev.select(
        "shop_id", "seq", "ts", "session_id", "order_id", "kind",
        F.when(is_write, revision).cast("int").alias("revision"),
        F.when(F.col("kind") == "status", F.col("_status_arg"))
        .otherwise(F.coalesce(prior_status, F.lit(0))).cast("int").alias("stored_status"))


def order_writes(events: DataFrame) -> DataFrame:
    return events.filter(F.col("kind").isin("created", "edited"))


# --- attributed lines ---------------------------------------------------------------

def _anchor_adds(adds: DataFrame, writes: DataFrame) -> DataFrame:
    """For each write with a session, the last search add before it in (t, seq).

    Both sides count in whole seconds, and ``seq`` decides within one.  The
    marker a write sees is the one left by that add.  Computed per (session,
    UTC day): a running ``last`` inside the day, and for writes with no earlier
    add that day, the last add of the latest earlier day (a window over one row
    per session and day).  A busy session is thereby spread over its days
    instead of one task.
    """
    key = ["shop_id", "session_id"]
    a = adds.select(*key, F.col("_ts").alias("ts"), "seq", F.lit(True).alias("_is_add"), "t",
                    F.lit(None).cast("long").alias("order_id"), F.lit(None).cast("int").alias("revision"))
    wr = writes.select(*key, "ts", "seq", F.lit(False).alias("_is_add"),
                       F.unix_seconds("ts").alias("t"), "order_id", "revision")
    rows = a.unionByName(wr).withColumn("_day", F.to_date("ts"))
    add_key = F.when(F.col("_is_add"), F.struct(F.col("t").alias("t"), F.col("seq").alias("seq")))
    in_day = (Window.partitionBy(*key, "_day").orderBy("t", "seq")
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_same_day", F.last(add_key, ignorenulls=True).over(in_day))
    day_last = rows.groupBy(*key, "_day").agg(F.max(add_key).alias("_last"))
    earlier = (Window.partitionBy(*key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))
    carry = day_last.withColumn("_carry", F.last("_last", ignorenulls=True).over(earlier)) \
        .select(*key, "_day", "_carry")
    anchored = (rows.filter(~F.col("_is_add")).join(carry, [*key, "_day"], "left")
                .withColumn("_anchor", F.coalesce("_same_day", "_carry"))
                .filter(F.col("_anchor").isNotNull()))
    return anchored.select(*key, "order_id", "revision", F.col("seq").alias("event_seq"), "ts",
                           F.col("_anchor.t").alias("anchor_t"), F.col("_anchor.seq").alias("anchor_seq"))


def _write_lines(anchored: DataFrame, lines: DataFrame) -> DataFrame:
    return anchored.join(
        lines.select("shop_id", "order_id", "revision", "order_product_id", "product_id",
                     "quantity", "total", "tax"),
        ["shop_id", "order_id", "revision"])


def buyers_adds(adds_with_ts: DataFrame, events: DataFrame) -> DataFrame:
    """The search adds of sessions that wrote an order; no others can earn credit."""
    key = ["shop_id", "session_id"]
    return adds_with_ts.join(order_writes(events).select(*key).distinct(), key, "left_semi")


def attributed_line_values(adds_with_ts: DataFrame, events: DataFrame, lines: DataFrame,
                           window_s: int = ATTRIBUTION_WINDOW_S, cap: int = MARKER_CAP) -> DataFrame:
    """Attributed order lines with their money columns.

    ``adds_with_ts`` are search adds carrying their call time as ``_ts``; those
    of ``buyers_adds`` are enough.
    """
    key = ["shop_id", "session_id"]
    writes = order_writes(events).filter(F.col("session_id").isNotNull() & (F.col("session_id") != ""))
    sizes = adds_with_ts.groupBy(*key).agg(F.countDistinct("product_id").alias("_n"))
    capped = sizes.filter(F.col("_n") > cap).select(*key)

    # Sessions that never hold more than ``cap`` products: the marker is just
    # each product's latest touch before the write.
    plain_writes = (writes.join(sizes.filter(F.col("_n") <= cap), key, "left_semi")
                    .select(*key, "order_id", "revision", F.col("seq").alias("event_seq"), "ts"))
    wl = _write_lines(plain_writes, lines)
    probe = wl.select("shop_id", "session_id", "product_id",
                      F.unix_seconds("ts").alias("_kt"), F.col("event_seq").alias("_ks"),
                      F.lit(1).alias("_side"), "order_id", "revision", "event_seq", "ts",
                      "order_product_id", "quantity", "total", "tax",
                      F.lit(None).cast("string").alias("q"), F.lit(None).cast("long").alias("t"))
    touches = (adds_with_ts.join(capped, ["shop_id", "session_id"], "left_anti")
               .select("shop_id", "session_id", "product_id", F.col("t").alias("_kt"),
                       F.col("seq").alias("_ks"), F.lit(0).alias("_side"),
                       F.lit(None).cast("long").alias("order_id"),
                       F.lit(None).cast("int").alias("revision"),
                       F.lit(None).cast("long").alias("event_seq"),
                       F.lit(None).cast("timestamp").alias("ts"),
                       F.lit(None).cast("long").alias("order_product_id"),
                       F.lit(None).cast("int").alias("quantity"),
                       F.lit(None).cast("decimal(15,4)").alias("total"),
                       F.lit(None).cast("decimal(15,4)").alias("tax"),
                       "q", "t"))
    w = (Window.partitionBy("shop_id", "session_id", "product_id")
         .orderBy("_kt", "_ks", "_side").rowsBetween(Window.unboundedPreceding, 0))
    latest = F.last(F.when(F.col("_side") == 0, F.struct("q", "t")), ignorenulls=True).over(w)
    plain = (probe.unionByName(touches).withColumn("_touch", latest)
             .filter((F.col("_side") == 1) & F.col("_touch").isNotNull())
             .select("shop_id", "order_id", "revision", "event_seq", "ts", "order_product_id",
                     "product_id", F.col("_touch.q").alias("q"), F.col("_touch.t").alias("touch_t"),
                     "quantity", "total", "tax"))

    # Sessions that can exceed the cap: replay the marker and read it at the
    # last add before the write.
    capped_adds = adds_with_ts.join(capped, key, "left_semi")
    markers = capped_session_markers(capped_adds, window_s, cap)
    anchored = _anchor_adds(capped_adds, writes.join(capped, key, "left_semi"))
    held = F.filter("marker", lambda e: e["product_id"] == F.col("_product"))
    folded = (_write_lines(anchored, lines).withColumnRenamed("product_id", "_product")
              .join(markers.select("shop_id", F.col("seq").alias("anchor_seq"), "marker"), ["shop_id", "anchor_seq"])
              .select("shop_id", "order_id", "revision", "event_seq", "ts", "order_product_id",
                      "quantity", "total", "tax", F.inline(held))
              .withColumnRenamed("t", "touch_t"))

    both = plain.unionByName(folded)
    return both.filter(F.col("touch_t") >= F.unix_seconds("ts") - F.lit(window_s))


def attributed_lines(values: DataFrame) -> DataFrame:
    return values.select("shop_id", "order_id", "revision", "event_seq", "order_product_id",
                         "product_id", "q", "touch_t")


# --- currency and value ---------------------------------------------------------------

def order_currency_check(orders: DataFrame) -> DataFrame:
    """Cleaned currency code, validity and exchange rate of each order."""
    cur = F.translate(btrim_ws("currency_code"), _ASCII_LOWER, _ASCII_LOWER.upper())
    rate = F.when(F.col("currency_value") > 0, F.col("currency_value")) \
        .otherwise(F.lit(1).cast("decimal(15,8)"))
    return orders.select(
        "shop_id", "order_id", cur.alias("currency"),
        F.coalesce(cur.rlike(r"^[A-Z]{3}\z"), F.lit(False)).alias("valid"),
        rate.cast("decimal(15,8)").alias("rate"))


def order_attribution(values: DataFrame, orders: DataFrame,
                      max_ids: int = REPORT_ITEM_IDS) -> DataFrame:
    """Value each order write's attributed lines.

    ``value_cents`` sums ``max(0, total + tax * quantity)`` over the lines,
    times the rate and ``10 ** exponent``, rounded half up once, exactly.
    ``item_ids`` are the first ``max_ids`` distinct products in line order;
    ``q`` the first non-empty term in line order.  One aggregation per write:
    its group is the attributed lines of one order write.
    """
    key = ["shop_id", "order_id", "event_seq", "revision"]
    line_value = F.greatest(F.col("total") + F.col("tax") * F.col("quantity"), F.lit(0))
    sums = values.groupBy(*key).agg(
        F.sum(line_value).alias("_sum"),
        F.min_by(F.when(F.col("q") != "", F.col("q")),
                 F.when(F.col("q") != "", F.col("order_product_id"))).alias("_q"),
        F.array_sort(F.collect_list(F.struct("order_product_id", "product_id"))).alias("_lines"))
    cur = order_currency_check(orders).filter("valid")
    exponent = F.when(F.col("currency").isin("JPY", "KRW"), 0) \
        .when(F.col("currency").isin("KWD", "BHD"), 3).otherwise(2)
    # decimal(22,4) x decimal(15,8) stays exact at decimal(38,12); what fits neither it nor a bigint has no value.
    scaled = (F.col("_sum") * minor_factor(exponent)).try_cast("decimal(22,4)") * F.col("rate")
    ids = F.slice(F.array_distinct(F.transform("_lines", lambda s: s["product_id"])), 1, max_ids)
    return (sums.join(cur, ["shop_id", "order_id"])
            .select("shop_id", "order_id", "event_seq", "revision",
                    F.round(scaled, 0).try_cast("bigint").alias("value_cents"),
                    "currency",
                    F.transform(ids, lambda p: p.cast("string")).alias("item_ids"),
                    F.coalesce("_q", F.lit("")).alias("q")))


def report_value_cap(attribution: DataFrame, cap: int = REPORT_VALUE_CAP) -> DataFrame:
    """Accept values up to ``cap`` (inclusive); refused rows keep the reason.

    A null value is one too large to be stated, and refused as well.
    """
    ok = F.coalesce(F.col("value_cents") <= cap, F.lit(False))
    return attribution.select("shop_id", "order_id", "event_seq", "value_cents",
                              ok.alias("accepted"),
                              F.when(~ok, F.lit("over_cap")).alias("reason"))
