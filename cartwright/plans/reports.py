"""Report lifecycle and reporting queries: ``fn(spark, root, **params)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.config import (
    ATTRIBUTION_ROUTES,
    ATTRIBUTION_WINDOW_S,
    DEFAULT_AS_OF,
    MARKER_CAP,
    OLDEST_REPORTS,
    REPORT_VALUE_CAP,
    materialize,
    ts_lit,
)
from cartwright.operators import attribution as attr
from cartwright.operators import delivery as dl
from cartwright.operators import reports as rep
from cartwright.operators import shops
from cartwright.sources import delivery_rows, hook_calls, hook_rows, read_table


class ReportChain:
    """The attribution and report chain over one folder of tables.

    ``until`` limits the hook log to calls at or before an instant;
    ``capture_consent`` drops search adds of shops that do not share data.
    """

    def __init__(self, spark: SparkSession, root: str, until=None, capture_consent: bool = False,
                 window_s: int = ATTRIBUTION_WINDOW_S, cap: int = MARKER_CAP,
                 value_cap: int = REPORT_VALUE_CAP):
        self.spark, self.root = spark, root
        calls = materialize(attr.shopper_calls(hook_rows(spark, root, *ATTRIBUTION_ROUTES, until=until)))
        self.setting = read_table(spark, root, "shop_setting")
        self.orders = read_table(spark, root, "shop_order")
        self.lines = read_table(spark, root, "order_product")
        self.gate = shops.consent_gate(self.setting)
        adds = attr.search_adds_of(calls)
        if capture_consent:
            adds = adds.join(self.gate.filter("capture_allowed").select("shop_id"), "shop_id", "left_semi")
        self.adds = materialize(adds) if capture_consent else adds
        self.events = materialize(attr.order_events_of(calls))
        bought = materialize(attr.buyers_adds(self.adds, self.events))
        self.values = materialize(attr.attributed_line_values(bought, self.events, self.lines, window_s, cap))
        self.attribution = materialize(attr.order_attribution(self.values, self.orders))
        self.capped = attr.report_value_cap(self.attribution, value_cap)

    @property
    def revisions(self) -> DataFrame:
        return rep.pending_report_revisions(self.events, self.capped, self.attribution, self.gate)

    @property
    def confirmations(self) -> DataFrame:
        return rep.confirmed_orders(self.events, rep.confirmed_status_set(self.setting))

    @property
    def promoted(self) -> DataFrame:
        return rep.first_confirmation(self.revisions, self.confirmations, self.gate)

    def alive(self, as_of) -> DataFrame:
        return rep.report_expiry(self.revisions, self.promoted, as_of)

    def export(self, as_of) -> DataFrame:
        return rep.order_report_export(self.alive(as_of), self.setting, self.gate)


def confirmed_status_set(spark: SparkSession, root: str) -> DataFrame:
    return rep.confirmed_status_set(read_table(spark, root, "shop_setting"))


def confirmed_orders(spark: SparkSession, root: str) -> DataFrame:
    return rep.confirmed_orders(attr.order_event_feed(hook_calls(spark, root, *ATTRIBUTION_ROUTES)),
                                rep.confirmed_status_set(read_table(spark, root, "shop_setting")))


def pending_report_revisions(spark: SparkSession, root: str) -> DataFrame:
    return ReportChain(spark, root).revisions


def first_confirmation(spark: SparkSession, root: str) -> DataFrame:
    return ReportChain(spark, root).promoted


def report_expiry(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ReportChain(spark, root, until=as_of).alive(as_of)


def oldest_ready_reports(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                         n: int = OLDEST_REPORTS) -> DataFrame:
    return rep.oldest_ready_reports(report_expiry(spark, root, as_of), n)


def order_pseudonyms(spark: SparkSession, root: str) -> DataFrame:
    return rep.order_pseudonyms(read_table(spark, root, "shop_order"),
                                read_table(spark, root, "shop_setting"))


def order_report_export(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ReportChain(spark, root, until=as_of).export(as_of)


def conversion_dedup(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rep.conversion_dedup(order_report_export(spark, root, as_of), delivery_rows(spark, root))


def search_revenue(spark: SparkSession, root: str) -> DataFrame:
    chain = ReportChain(spark, root)
    return rep.search_revenue(chain.promoted, chain.gate)


def top_converting_terms(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return rep.top_converting_terms(search_revenue(spark, root), k)


def term_reach_estimate(spark: SparkSession, root: str) -> DataFrame:
    return rep.term_reach_estimate(attr.search_cart_adds(hook_calls(spark, root, *ATTRIBUTION_ROUTES)))


def order_outcome_trace(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    chain = ReportChain(spark, root, until=as_of)
    revisions = materialize(chain.revisions)
    promoted = materialize(rep.first_confirmation(revisions, chain.confirmations, chain.gate))
    ledger = dl.report_retry_ledger(delivery_rows(spark, root).filter(F.col("ts") <= ts_lit(as_of)))
    return rep.order_outcome_trace(chain.events, chain.values, chain.capped, revisions, promoted,
                                   rep.report_expiry(revisions, promoted, as_of), ledger)


def search_term_products(spark: SparkSession, root: str) -> DataFrame:
    chain = ReportChain(spark, root)
    shared = chain.gate.filter("capture_allowed").select("shop_id")
    return rep.search_term_products(chain.adds.join(shared, "shop_id", "left_semi"), chain.values,
                                    rep.promoted_writes(chain.revisions, chain.confirmations, chain.gate))


def session_search_funnel(spark: SparkSession, root: str) -> DataFrame:
    chain = ReportChain(spark, root)
    return rep.session_search_funnel(chain.adds.drop("_ts"), chain.attribution,
                                     chain.events, chain.promoted)


def credited_revenue_review(spark: SparkSession, root: str) -> DataFrame:
    """Reported orders whose worth fell, rose or stayed after later edits, cancellations and refunds."""
    chain = ReportChain(spark, root)
    promoted = materialize(rep.promoted_writes(chain.revisions, chain.confirmations, chain.gate))
    return rep.credited_revenue_review(promoted, chain.values, chain.events, chain.lines, chain.orders, rep.confirmed_status_set(chain.setting))
