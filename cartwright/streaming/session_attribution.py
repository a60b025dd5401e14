"""Streaming attribution: per-session marker state over the hook log, valued as writes arrive.

Search adds and order writes are keyed by ``(shop_id, session)`` (a write
without a session gets a key of its own order, so it never shares a group)
and fed to ``applyInPandasWithState`` with event-time timeouts.  The state of
a session is its marker (at most ``cap`` entries) plus the events not yet
applied.  Sessions are spread over ``STATE_BUCKETS`` groups, whose members lie
in one state row: Spark hands each group over as pandas frames of its own, which
takes far longer than the few events of a session.  Events are applied in (whole second, seq) order once the watermark
(largest ts seen less ``max_delay``) has passed their second; a write reads the
marker left by the last add before it.  When every entry has expired the state
is dropped.

A second stream reads these writes and numbers them per order: an order may be
edited from another session, so its counter can't lie in a session's state.  It
keeps one small counter per order, in such groups too, and no batch rereads earlier writes.  Its
``foreachBatch`` sink joins the attributed lines and values them exactly as the
batch job does.  Each batch writes to folders named after its id, so a replayed
one changes nothing.

When the log ends, or at any time between runs, ``pending_writes`` reads the
events that the watermark has not passed yet from the stream's saved state and
values them as if nothing more arrived.  That changes neither the state nor the
watermark, so a later run goes on with the rest of the log.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from cartwright.config import ATTRIBUTION_ROUTES, ATTRIBUTION_WINDOW_S, MARKER_CAP, REPORT_VALUE_CAP, materialize, new_run_dir
from cartwright.functions.text import parse_calls
from cartwright.operators import attribution as attr
from cartwright.operators import shops
from cartwright.sources import SCHEMAS, calls_to, read_table, table_path
from cartwright.sources.store import exists, read_or_empty
from cartwright.streaming.catalog_sync import stream_path

DEFAULT_MAX_DELAY = "6 hours"
STATE_BUCKETS = 1024  # fixed for a stream by its first run
WRITE_SCHEMA = ("shop_id long, key string, seq long, ts timestamp, order_id long, "
                "product_id array<long>, q array<string>, t array<long>")


def state_bucket(*key: str) -> Column:
    """The group in whose state row a session or order lies."""
    return F.pmod(F.xxhash64(*key), F.lit(STATE_BUCKETS)).cast("int").alias("bucket")


def session_events(hooks: DataFrame) -> DataFrame:
    """Search adds and order writes of a (streaming) hook log, keyed for the marker state.

    One projection and one filter, so a stream has a single event-time
    watermark over every call that feeds the state.
    """
    a, o = attr.add_columns(), attr.order_columns()
    is_write = o["kind"].isin("created", "edited") & o["order_id"].isNotNull()
    has_session = F.col("session_id").isNotNull() & (F.col("session_id") != "")
    kind = F.when(a["keep"], "add").when(is_write, "write")
    key = (F.when(a["keep"] | has_session, F.col("session_id"))
           .otherwise(F.concat(F.lit("#order:"), o["order_id"].cast("string"))))
    return (parse_calls(calls_to(hooks, *ATTRIBUTION_ROUTES)).select("shop_id", key.alias("key"), "seq", "ts", F.unix_seconds("ts").alias("t"),
                         kind.alias("kind"),
                         F.when(a["keep"], a["product_id"]).alias("product_id"),
                         F.when(a["keep"], a["q"]).alias("q"),
                         F.when(~a["keep"], o["order_id"]).alias("order_id"))
            .filter(F.col("kind").isNotNull()))


def _replay(marker: list, events: list, window_s: int, cap: int) -> tuple[list, list]:
    """Apply buffered events in (t, seq) order: the marker they leave, and what each write saw."""
    seen = []
    for seq, ts_us, t, kind, product_id, q, order_id in sorted(events, key=lambda e: (e[2], e[0])):
        if kind == "add":
            marker = attr.apply_add(marker, product_id, q, t, window_s, cap)
            continue
        live = [x for x in marker if x[2] >= t - window_s]
        seen.append((seq, pd.Timestamp(ts_us * 1000, tz="UTC"), order_id,
                     [x[0] for x in live], [x[1] for x in live], [x[2] for x in live]))
    return marker, seen


WRITE_COLUMNS = [f.split()[0] for f in WRITE_SCHEMA.split(", ")]


def _sessions(blob: str | None) -> dict:
    """Saved sessions of a bucket: (shop_id, key) to the marker and the buffered events by ``seq``."""
    return {(shop_id, key): [marker, {e[0]: e for e in events}]
            for shop_id, key, marker, events in json.loads(blob or "[]")}


def _stateful(window_s: int, cap: int):
    def step(_, pdfs, state):
        sessions = _sessions(state.get[0] if state.exists else None)
        wm = state.getCurrentWatermarkMs()
        for pdf in pdfs:
            for shop_id, key, seq, us, kind, ref, q in zip(*[pdf[c].tolist() for c in ("shop_id", "key", "seq", "us", "kind", "ref", "q")]):
                if us // 1000 < wm:
                    continue  # later than allowed: a redelivery
                buffered = sessions.setdefault((shop_id, key), [[], {}])[1]
                product_id, order_id = (ref, None) if kind == "add" else (None, ref)
                buffered.setdefault(seq, [seq, us, us // 1_000_000, kind, product_id, q, order_id])
        limit = wm // 1000  # whole seconds before this one are complete
        writes, kept, due = [], [], []
        for (shop_id, key), (marker, buffered) in sessions.items():
            marker, seen = _replay(marker, [e for e in buffered.values() if e[2] < limit], window_s, cap)
            writes += [(shop_id, key, *w) for w in seen]
            rest = [e for e in buffered.values() if e[2] >= limit]
            marker = [x for x in marker if x[2] >= limit - window_s]
            if rest:
                due.append((min(e[2] for e in rest) + 1) * 1000 - 1)
            elif marker:
                due.append((max(x[2] for x in marker) + window_s + 1) * 1000)
            else:
                continue
            kept.append([shop_id, key, marker, rest])
        if kept:
            state.update((json.dumps(kept),))
            state.setTimeoutTimestamp(max(min(due), wm + 1))
        elif state.exists:
            state.remove()
        if writes:
            yield pd.DataFrame(writes, columns=WRITE_COLUMNS)

    return step


NUMBERED_SCHEMA = WRITE_SCHEMA + ", revision int"


def _count_writes(_, pdfs, state):
    """Number the writes of a bucket's orders, going on from each order's counter.

    Writes arrive in event-time order, batch by batch.  One that isn't later
    than the last one counted was counted before, and is left out.
    """
    counters = {(shop_id, order_id): last for shop_id, order_id, *last in json.loads(state.get[0] if state.exists else "[]")}
    writes = pd.concat(list(pdfs)).drop_duplicates(["shop_id", "seq"]).sort_values(["us", "seq"])
    revisions = []
    for shop_id, order_id, us, seq in zip(*[writes[c].tolist() for c in ("shop_id", "order_id", "us", "seq")]):
        n, *last = counters.get((shop_id, order_id), [0, -1, -1])
        is_new = [us, seq] > last
        if is_new:
            counters[shop_id, order_id] = [n + 1, us, seq]
        revisions.append(n + 1 if is_new else 0)
    writes = writes.assign(revision=revisions).query("revision > 0")
    if len(writes):
        state.update((json.dumps([[*order, *last] for order, last in counters.items()]),))
        yield writes[[*WRITE_COLUMNS, "revision"]]


def number_writes(writes: DataFrame, counts: DataFrame) -> DataFrame:
    """Number writes that follow those in ``counts`` (shop_id, order_id, n)."""
    key = ["shop_id", "order_id"]
    here = F.row_number().over(Window.partitionBy(*key).orderBy("ts", "seq"))
    return (writes.withColumn("_here", here).join(counts, key, "left")
            .withColumn("revision", (F.col("_here") + F.coalesce("n", F.lit(0))).cast("int")).drop("_here", "n"))


def order_values(spark: SparkSession, root: str, numbered: DataFrame) -> DataFrame:
    """The valued writes among ``numbered``, as the batch job values them."""
    entries = numbered.select("shop_id", "order_id", "revision", F.col("seq").alias("event_seq"), "ts",
                              F.inline(F.arrays_zip("product_id", "q", "t")))
    lines = read_table(spark, root, "order_product")
    values = (entries.withColumnRenamed("t", "touch_t")
              .join(lines.select("shop_id", "order_id", "revision", "order_product_id", "product_id",
                                 "quantity", "total", "tax"),
                    ["shop_id", "order_id", "revision", "product_id"]))
    return attr.order_attribution(values, read_table(spark, root, "shop_order"))


def report_revisions(spark: SparkSession, root: str, numbered: DataFrame, values: DataFrame,
                     value_cap: int = REPORT_VALUE_CAP) -> DataFrame:
    """How each write of a shop that allows reports sets or discards its order's pending report."""
    setting = read_table(spark, root, "shop_setting")
    allowed = shops.consent_gate(setting).filter("report_allowed").select("shop_id")
    ok = (values.filter(F.col("value_cents") <= value_cap)
          .select("shop_id", "event_seq", "value_cents", "currency", "item_ids", "q"))
    return (numbered.select("shop_id", "order_id", F.col("seq").alias("event_seq"), "ts")
            .join(allowed, "shop_id", "left_semi")
            .join(ok, ["shop_id", "event_seq"], "left")
            .select("shop_id", "order_id", "event_seq", "ts",
                    F.when(F.col("value_cents").isNotNull(), "set").otherwise("discard").alias("action"),
                    "value_cents", "currency", "item_ids", "q"))


def value_writes(spark: SparkSession, root: str, store: str, numbered: DataFrame, batch_id: int,
                 value_cap: int = REPORT_VALUE_CAP) -> None:
    """Sink of one micro-batch of numbered writes: value them.

    Also writes each write's effect on the pending report (``revisions``),
    the input of the report lifecycle stream.
    """
    numbered.write.mode("overwrite").parquet(f"{store}/numbered/batch={batch_id}")
    numbered = spark.read.schema(numbered.schema).parquet(f"{store}/numbered/batch={batch_id}")
    result = order_values(spark, root, numbered)
    result.write.mode("overwrite").parquet(f"{store}/results/batch={batch_id}")
    result = spark.read.schema(result.schema).parquet(f"{store}/results/batch={batch_id}")
    report_revisions(spark, root, numbered, result, value_cap) \
        .write.mode("overwrite").parquet(f"{store}/revisions/batch={batch_id}")


def pending_writes(spark: SparkSession, store: str, window_s: int = ATTRIBUTION_WINDOW_S,
                   cap: int = MARKER_CAP) -> DataFrame:
    """Numbered writes that the stream still buffers, replayed from its saved state.

    Call it while the stream is stopped; it leaves the state as it is.
    """
    if not exists(spark, f"{store}/writes"):  # no batch has run, so there is no state either
        return spark.createDataFrame([], NUMBERED_SCHEMA)

    def replay(pdfs):
        for pdf in pdfs:
            rows = []
            for r in pdf.itertuples(index=False):
                for session, (marker, buffered) in _sessions(r.blob).items():
                    rows += [(*session, *w) for w in _replay(marker, list(buffered.values()), window_s, cap)[1]]
            yield pd.DataFrame(rows, columns=WRITE_COLUMNS)

    state = spark.read.format("statestore").load(f"{store}/checkpoint")
    buffered = state.select("value.groupState.blob").mapInPandas(replay, WRITE_SCHEMA)
    counters = spark.read.format("statestore").load(f"{store}/numbering")
    counts = (counters.select(F.explode(F.from_json("value.groupState.blob", "array<array<long>>")).alias("c"))
              .select(*[F.col("c")[i].alias(name) for i, name in enumerate(("shop_id", "order_id", "n"))]))
    return materialize(number_writes(materialize(buffered), counts))


def start(spark: SparkSession, source: str, store: str, max_delay: str = DEFAULT_MAX_DELAY,
          window_s: int = ATTRIBUTION_WINDOW_S, cap: int = MARKER_CAP,
          max_files_per_trigger: int | None = None):
    """Start the stream that finds what each order write saw in its session's marker."""
    reader = spark.readStream.schema(SCHEMAS["hook_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = session_events(reader.parquet(stream_path(source)).withWatermark("ts", max_delay))
    events = events.select(state_bucket("shop_id", "key"), "shop_id", "key", "seq", "ts", F.unix_micros("ts").alias("us"), "kind",
                           F.coalesce("product_id", "order_id").alias("ref"), "q")
    emitted = events.groupBy("bucket").applyInPandasWithState(
        _stateful(window_s, cap), WRITE_SCHEMA, "blob string", "append", GroupStateTimeout.EventTimeTimeout)

    def each(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(f"{store}/writes/batch={batch_id}")

    return (emitted.writeStream.foreachBatch(each).option("checkpointLocation", f"{store}/checkpoint")
            .trigger(availableNow=True).start())


def start_valuing(spark: SparkSession, store: str, root: str):
    """Start the stream that numbers and values the writes found so far; run it while ``start`` rests."""
    writes = (spark.readStream.schema(WRITE_SCHEMA).parquet(f"{store}/writes")
              .select("*", F.unix_micros("ts").alias("us"), state_bucket("shop_id", "order_id")))
    numbered = writes.groupBy("bucket").applyInPandasWithState(
        _count_writes, NUMBERED_SCHEMA, "blob string", "append", GroupStateTimeout.NoTimeout)

    def each(batch_df: DataFrame, batch_id: int) -> None:
        value_writes(spark, root, store, batch_df, batch_id)

    return (numbered.writeStream.foreachBatch(each).option("checkpointLocation", f"{store}/numbering")
            .trigger(availableNow=True).start())


def results(spark: SparkSession, store: str) -> DataFrame:
    """The valued writes that the watermark has passed."""
    schema = ("shop_id long, order_id long, event_seq long, revision int, value_cents long, "
              "currency string, item_ids array<string>, q string, batch long")
    return read_or_empty(spark, f"{store}/results", spark.createDataFrame([], schema).schema).drop("batch")


def _run(q) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def advance(spark: SparkSession, source: str, store: str, root: str, max_delay: str = DEFAULT_MAX_DELAY,
            window_s: int = ATTRIBUTION_WINDOW_S, cap: int = MARKER_CAP, max_files_per_trigger: int | None = None) -> None:
    """Consume what the log holds now: find the order writes, then number and value them."""
    _run(start(spark, source, store, max_delay, window_s, cap, max_files_per_trigger))
    if exists(spark, f"{store}/writes"):
        _run(start_valuing(spark, store, root))


def run_to_end(spark: SparkSession, source: str, store: str, root: str, max_delay: str = DEFAULT_MAX_DELAY,
               max_files_per_trigger: int | None = None, window_s: int = ATTRIBUTION_WINDOW_S,
               cap: int = MARKER_CAP) -> DataFrame:
    """Consume what the log holds now and return every valued write, the buffered ones included.

    Run it again with the same ``store`` once the log has grown.
    """
    advance(spark, source, store, root, max_delay, window_s, cap, max_files_per_trigger)
    pending = order_values(spark, root, pending_writes(spark, store, window_s, cap))
    return results(spark, store).unionByName(pending)


def stream_session_attribution(spark: SparkSession, root: str, store: str | None = None,
                               max_delay: str = DEFAULT_MAX_DELAY) -> DataFrame:
    """Streaming form of order_attribution over ``root``'s hook log."""
    store = store or new_run_dir(spark, "stream_session_attribution")
    return run_to_end(spark, table_path(root, "hook_events"), store, root, max_delay)



