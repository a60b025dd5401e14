"""Streaming queries over a folder of shop tables: ``fn(spark, root, **params)``."""

from cartwright.streaming.catalog_sync import stream_catalog_sync
from cartwright.streaming.conversions import stream_conversion_dedup
from cartwright.streaming.report_lifecycle import stream_report_lifecycle
from cartwright.streaming.session_attribution import stream_session_attribution
from cartwright.streaming.signed_delivery import stream_signed_delivery

__all__ = ["stream_catalog_sync", "stream_conversion_dedup", "stream_report_lifecycle", "stream_session_attribution",
           "stream_signed_delivery"]
