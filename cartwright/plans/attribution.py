"""Attribution queries over a folder of shop tables: ``fn(spark, root, **params)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwright.config import (ATTRIBUTION_ROUTES, ATTRIBUTION_WINDOW_S, MARKER_CAP, REPORT_VALUE_CAP,
                               materialize)
from cartwright.operators import attribution as attr
from cartwright.sources import hook_calls, hook_rows, read_table


def search_term_cleaning(spark: SparkSession, root: str) -> DataFrame:
    return attr.search_term_cleaning(hook_calls(spark, root, *ATTRIBUTION_ROUTES))


def search_cart_adds(spark: SparkSession, root: str) -> DataFrame:
    return attr.search_cart_adds(hook_calls(spark, root, *ATTRIBUTION_ROUTES))


def last_search_touch(spark: SparkSession, root: str) -> DataFrame:
    return attr.last_search_touch(attr.search_cart_adds(hook_calls(spark, root, *ATTRIBUTION_ROUTES)))


def capped_session_markers(spark: SparkSession, root: str, window_s: int = ATTRIBUTION_WINDOW_S,
                           cap: int = MARKER_CAP) -> DataFrame:
    return attr.capped_session_markers(attr.search_cart_adds(hook_calls(spark, root, *ATTRIBUTION_ROUTES)), window_s, cap)


def order_event_feed(spark: SparkSession, root: str) -> DataFrame:
    return attr.order_event_feed(hook_calls(spark, root, *ATTRIBUTION_ROUTES))


def order_currency_check(spark: SparkSession, root: str) -> DataFrame:
    return attr.order_currency_check(read_table(spark, root, "shop_order"))


def _line_values(spark: SparkSession, root: str, window_s: int, cap: int) -> DataFrame:
    calls = materialize(attr.shopper_calls(hook_rows(spark, root, *ATTRIBUTION_ROUTES)))
    events = materialize(attr.order_events_of(calls))
    adds = materialize(attr.buyers_adds(attr.search_adds_of(calls), events))
    return attr.attributed_line_values(adds, events, read_table(spark, root, "order_product"), window_s, cap)


def attributed_lines(spark: SparkSession, root: str, window_s: int = ATTRIBUTION_WINDOW_S,
                     cap: int = MARKER_CAP) -> DataFrame:
    return attr.attributed_lines(_line_values(spark, root, window_s, cap))


def order_attribution(spark: SparkSession, root: str, window_s: int = ATTRIBUTION_WINDOW_S,
                      cap: int = MARKER_CAP) -> DataFrame:
    return attr.order_attribution(_line_values(spark, root, window_s, cap),
                                  read_table(spark, root, "shop_order"))


def report_value_cap(spark: SparkSession, root: str, value_cap: int = REPORT_VALUE_CAP) -> DataFrame:
    return attr.report_value_cap(order_attribution(spark, root), value_cap)
