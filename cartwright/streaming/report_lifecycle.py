"""Streaming report lifecycle per order: pending, rewritten, discarded, promoted once, expired.

Two streams meet here, each with its own event-time watermark (the global
watermark is the lower one, so the slower input holds the state back):

* the revisions the attribution stream writes (each order write sets or
  discards the order's pending report), read from its table;
* confirmations from the hook log: status calls whose stored status is in
  the shop's confirmed set, for shops that allow confirmation.

Per ``(shop_id, order_id)`` an ``applyInPandasWithState`` step applies the
events in (ts, seq) order once the watermark has passed them (many orders share
a state row, as sessions do in the attribution stream).  The first
confirmation that finds a live pending report (at most seven days old)
promotes it; a promoted order is remembered so it never converts twice.
Event-time timers drop a report's state seven days after its write
(pending) or confirmation (ready).  Every state change is appended to a
changelog, and each promotion to the ready-report table, in folders named
after the batch id.  Events that the watermarks have not passed yet are read
from the saved state (``pending_changes``), so a later run can go on.
"""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from cartwright.config import DEFAULT_AS_OF, REPORT_LIFETIME_S, new_run_dir, ts_lit
from cartwright.functions.text import parse_calls
from cartwright.operators import attribution as attr
from cartwright.operators import reports as rep
from cartwright.operators import shops
from cartwright.sources import SCHEMAS, calls_to, read_table, table_path
from cartwright.sources.store import exists, read_or_empty
from cartwright.streaming import session_attribution as x2
from cartwright.streaming.catalog_sync import stream_path

REVISION_SCHEMA = ("shop_id long, order_id long, event_seq long, ts timestamp, action string, "
                   "value_cents long, currency string, item_ids array<string>, q string")
CHANGE_SCHEMA = ("shop_id long, order_id long, event_ts timestamp, event_seq long, status string, "
                 "value_cents long, currency string, item_ids array<string>, q string, "
                 "created_at timestamp, occurred_at string")
EVENT_SCHEMA = ("shop_id long, order_id long, seq long, ts timestamp, kind string, action string, "
                "value_cents long, currency string, item_ids array<string>, q string")


def _iso(us: int) -> str:
    return dt.datetime.fromtimestamp(us // 1_000_000, tz=dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S+00:00")


def _orders(blob: str | None) -> dict:
    """Saved orders of a bucket by (shop_id, order_id); what a saved order lacks is empty."""
    return {(shop_id, order_id): _new_state() | st for shop_id, order_id, st in json.loads(blob or "[]")}


def _buffer(pdf: pd.DataFrame, orders: dict) -> None:
    """Add events to their orders' buffers; a redelivered one is there already."""
    for r in pdf.itertuples(index=False):
        items = None if r.item_ids is None else [str(x) for x in r.item_ids]
        buf = orders.setdefault((int(r.shop_id), int(r.order_id)), _new_state())["b"]
        buf.setdefault(str(int(r.seq)), [int(r.us), int(r.seq), r.kind, r.action,
                                         None if pd.isna(r.value_cents) else int(r.value_cents), r.currency, items, r.q])


def _apply(st: dict, events: list, life_us: int) -> list:
    """Apply events to one order's report in (ts, seq) order; returns its state changes."""
    out = []
    for ts_us, seq, kind, action, value, cur, items, q in sorted(events, key=lambda e: (e[0], e[1])):
        if st["done"]:
            continue  # promoted once: later writes and confirmations change nothing
        if kind == "rev":
            st["p"] = ([value, cur, items, q, ts_us] if action == "set" else None)
            p = st["p"]
            out.append((ts_us, seq, "pending" if p else "none",
                        *(p[:4] if p else [None] * 4), p[4] if p else None, None))
        elif st["p"] is not None and ts_us - st["p"][4] <= life_us:
            p = st["p"]
            st["r"], st["p"], st["done"] = p + [ts_us], None, True
            out.append((ts_us, seq, "ready", *p[:4], p[4], _iso(ts_us)))
    return out


def _changes(out: list) -> pd.DataFrame:
    df = pd.DataFrame(out, columns=["shop_id", "order_id", "event_ts", "event_seq", "status", "value_cents",
                                    "currency", "item_ids", "q", "created_at", "occurred_at"])
    df["event_ts"] = pd.to_datetime(df["event_ts"], unit="us", utc=True)
    df["created_at"] = pd.to_datetime(df["created_at"], unit="us", utc=True)
    return df


def _new_state() -> dict:
    """An order's buffered events by ``seq``, its pending and its ready report, and whether one was promoted."""
    return {"b": {}, "p": None, "r": None, "done": False}


def _lifecycle(lifetime_s: int):
    life_us = lifetime_s * 1_000_000

    def step(_, pdfs, state):
        orders = _orders(state.get[0] if state.exists else None)
        wm_us = state.getCurrentWatermarkMs() * 1000
        for pdf in pdfs:
            _buffer(pdf, orders)
        out, kept, due = [], [], []
        for order, st in orders.items():
            out += [(*order, *row) for row in _apply(st, [e for e in st["b"].values() if e[0] < wm_us], life_us)]
            st["b"] = {seq: e for seq, e in st["b"].items() if e[0] >= wm_us}
            due += [e[0] for e in st["b"].values()]
            # A report whose time is up is dropped from state; a promotion is kept as a flag.
            for report, since in (("p", 4), ("r", 5)):
                if st[report] is not None:
                    start_us = st[report][since]
                    ends = (start_us if report == "p" else start_us // 1_000_000 * 1_000_000) + life_us
                    if ends < wm_us:
                        st[report] = None
                    else:
                        due.append(ends)
            if any(st.values()):
                kept.append([*order, {k: v for k, v in st.items() if v}])
        if kept:
            state.update((json.dumps(kept),))
            if due:
                state.setTimeoutTimestamp(max(min(due) // 1000 + 1, state.getCurrentWatermarkMs() + 1))
        elif state.exists:
            state.remove()
        if out:
            yield _changes(out)

    return step


def pending_changes(spark: SparkSession, attribution_store: str, store: str, root: str,
                    lifetime_s: int = REPORT_LIFETIME_S) -> DataFrame:
    """State changes still to come if the log ended here.

    Takes the events buffered in this stream's saved state and the writes that
    the attribution stream still buffers, and leaves both states as they are.
    """
    life_us = lifetime_s * 1_000_000
    writes = x2.pending_writes(spark, attribution_store)
    revisions = x2.report_revisions(spark, root, writes, x2.order_values(spark, root, writes))
    rows = _revision_events(revisions).withColumn("blob", F.lit(None).cast("string"))
    if exists(spark, f"{store}/changes"):
        state = spark.read.format("statestore").load(f"{store}/checkpoint")
        rows = rows.unionByName(state.select("key.bucket", "value.groupState.blob"),
                                allowMissingColumns=True)

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        saved = pdf["blob"].dropna()
        orders = _orders(saved.iloc[0] if len(saved) else None)
        _buffer(pdf[pdf["blob"].isna()], orders)
        return _changes([(*order, *row) for order, st in orders.items() for row in _apply(st, list(st["b"].values()), life_us)])

    # A set number of tasks: the rows are few and small, but each group takes a while.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n, "bucket").groupBy("bucket").applyInPandas(finish, CHANGE_SCHEMA)


def _revision_events(revisions: DataFrame) -> DataFrame:
    return revisions.select(x2.state_bucket("shop_id", "order_id"), "shop_id", "order_id", F.col("event_seq").alias("seq"), "ts", F.unix_micros("ts").alias("us"),
                            F.lit("rev").alias("kind"), "action", "value_cents", "currency", "item_ids", "q")


def confirmation_events(hooks: DataFrame, setting: DataFrame) -> DataFrame:
    """Status calls of a (streaming) hook log whose stored status counts as confirmed."""
    o = attr.order_columns()
    calls = parse_calls(calls_to(hooks, "checkout/order")).select("shop_id", o["order_id"].alias("order_id"), "seq", "ts",
                         o["kind"].alias("_kind"), o["status_arg"].alias("status_id")) \
        .filter((F.col("_kind") == "status") & F.col("order_id").isNotNull() & (F.col("status_id") > 0))
    statuses = rep.confirmed_status_set(setting)
    allowed = shops.consent_gate(setting).filter("confirm_allowed").select("shop_id")
    return (calls.join(statuses, ["shop_id", "status_id"], "left_semi").join(allowed, "shop_id", "left_semi")
            .select(x2.state_bucket("shop_id", "order_id"), "shop_id", "order_id", "seq", "ts", F.unix_micros("ts").alias("us"), F.lit("confirm").alias("kind"),
                    F.lit(None).cast("string").alias("action"), F.lit(None).cast("long").alias("value_cents"),
                    F.lit(None).cast("string").alias("currency"),
                    F.lit(None).cast("array<string>").alias("item_ids"), F.lit(None).cast("string").alias("q")))


def start(spark: SparkSession, source: str, attribution_store: str, store: str, root: str,
          max_delay: str = x2.DEFAULT_MAX_DELAY, lifetime_s: int = REPORT_LIFETIME_S):
    setting = read_table(spark, root, "shop_setting")
    revisions = f"{attribution_store}/revisions"
    if not exists(spark, revisions):
        spark.createDataFrame([], REVISION_SCHEMA).write.parquet(f"{revisions}/batch=-1")
    revs = _revision_events(spark.readStream.schema(REVISION_SCHEMA).parquet(revisions)
                            .withWatermark("ts", max_delay))
    hooks = spark.readStream.schema(SCHEMAS["hook_events"]).parquet(stream_path(source))
    confirmations = confirmation_events(hooks, setting).withWatermark("ts", max_delay)
    events = revs.unionByName(confirmations)
    changes = events.groupBy("bucket").applyInPandasWithState(
        _lifecycle(lifetime_s), CHANGE_SCHEMA, "blob string", "append", GroupStateTimeout.EventTimeTimeout)

    def each(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(f"{store}/changes/batch={batch_id}")
        spark.read.parquet(f"{store}/changes/batch={batch_id}").filter(F.col("status") == "ready") \
            .write.mode("overwrite").parquet(f"{store}/ready/batch={batch_id}")

    return (changes.writeStream.foreachBatch(each).option("checkpointLocation", f"{store}/checkpoint")
            .trigger(availableNow=True).start())


def changelog(spark: SparkSession, store: str) -> DataFrame:
    """The state changes that the watermark has passed."""
    schema = spark.createDataFrame([], CHANGE_SCHEMA).schema.add("batch", "long")
    return read_or_empty(spark, f"{store}/changes", schema).drop("batch")


def alive_reports(changes: DataFrame, as_of, lifetime_s: int = REPORT_LIFETIME_S) -> DataFrame:
    """Reports alive at ``as_of`` from a changelog (latest state change at or before it)."""
    ch = changes.filter(F.col("event_ts") <= ts_lit(as_of))
    w = Window.partitionBy("shop_id", "order_id").orderBy(F.desc("event_ts"), F.desc("event_seq"))
    latest = ch.withColumn("_n", F.row_number().over(w)).filter("_n = 1")
    at = ts_lit(as_of)
    life = lifetime_s * 1_000_000
    alive = (((F.col("status") == "pending") & (F.unix_micros(at) - F.unix_micros("created_at") <= life))
             | ((F.col("status") == "ready")
                & (F.unix_micros(at) - F.unix_micros(rep.occurred_instant(F.col("occurred_at"))) <= life)))
    return latest.filter(alive).select("shop_id", "order_id", "status", "value_cents", "currency", "item_ids",
                                       "q", "created_at", "occurred_at")


def _last_instant(spark: SparkSession, source: str):
    return spark.read.schema(SCHEMAS["hook_events"]).parquet(stream_path(source)).agg(F.max("ts")).first()[0]


def run_to_end(spark: SparkSession, source: str, store: str, root: str,
               max_delay: str = x2.DEFAULT_MAX_DELAY) -> DataFrame:
    """Consume what the log holds now and return the reports alive at its last instant.

    Run it again with the same ``store`` once the log has grown.
    """
    attribution, lifecycle = f"{store}/attribution", f"{store}/lifecycle"
    x2.advance(spark, source, attribution, root, max_delay)
    x2._run(start(spark, source, attribution, lifecycle, root, max_delay))
    changes = changelog(spark, lifecycle).unionByName(pending_changes(spark, attribution, lifecycle, root))
    return alive_reports(changes, _last_instant(spark, source) or DEFAULT_AS_OF)


def stream_report_lifecycle(spark: SparkSession, root: str, store: str | None = None,
                            max_delay: str = x2.DEFAULT_MAX_DELAY) -> DataFrame:
    """Run attribution and the report lifecycle as streams over ``root``'s hook log.

    Returns the reports alive at the log's last instant.
    """
    store = store or new_run_dir(spark, "stream_report_lifecycle")
    return run_to_end(spark, table_path(root, "hook_events"), store, root, max_delay)
