"""Structured Streaming versions of the alerting, tracking, access and feed jobs."""

from stockade.streaming.jobs import (
    STREAM_AUDIT_DEDUP_SQL, STREAM_LOW_STOCK_APPEND_SQL, STREAM_LOW_STOCK_SQL, STREAM_SECURITY_ACTIONS_SQL, STREAM_SEVERE_INCIDENTS_SQL,
    STREAM_SHIPMENT_STATUS_SQL, run_stream_access_log, run_stream_audit_dedup, run_stream_denial_bursts,
    run_stream_low_stock, run_stream_low_stock_append, run_stream_material_feed, run_stream_security_actions, run_stream_severe_incidents,
    run_stream_shipment_status, run_stream_stock_allocation,
)

__all__ = [name for name in dir() if name.startswith(("run_", "STREAM_"))]
