"""Declared schemas of the operational tables and of the tables jobs write.

Reads always use these schemas, so a job never depends on what a file infers.
"""

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DecimalType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, L, I, B, D, TS = StringType(), LongType(), IntegerType(), BooleanType(), DateType(), TimestampNTZType()

SECURITY_LEVELS = _schema(
    ("level_id", L), ("level_name", S), ("clearance_required", S), ("description", S),
    ("created_at", TS), ("updated_at", TS))

T_CONFIG = _schema(("config_key", S), ("config_value", S), ("description", S), ("updated_at", TS))

M_USER = _schema(
    ("id", L), ("name", S), ("status", S), ("last_login_at", TS), ("created_at", TS), ("deleted_at", TS),
    ("email", S), ("full_name", S), ("department", S), ("security_level", I))

LOGISTICS_MATERIALS = _schema(
    ("material_id", L), ("material_code", S), ("material_name", S), ("category", S), ("unit", S),
    ("current_stock", I), ("min_stock_level", I), ("max_stock_level", I), ("security_level_id", L),
    ("location_code", S), ("supplier_info", S), ("last_updated", TS), ("created_at", TS))

TRANSPORTATION_ORDERS = _schema(
    ("order_id", L), ("order_number", S), ("priority_level", I), ("origin_location", S),
    ("destination_location", S), ("material_id", L), ("quantity", I), ("required_date", D), ("status", S),
    ("assigned_vehicle", S), ("assigned_driver", S), ("security_clearance", S), ("created_by", L),
    ("created_at", TS), ("updated_at", TS))

ORDER_REQUESTS = _schema(
    ("seq", L), ("requested_at", TS), ("priority_level", I), ("origin_location", S),
    ("destination_location", S), ("material_code", S), ("quantity", I), ("required_date", D),
    ("assigned_vehicle", S), ("assigned_driver", S), ("created_by", L))

MATERIAL_CHANGES = _schema(
    ("seq", L), ("requested_at", TS), ("action", S), ("material_code", S), ("material_name", S),
    ("category", S), ("unit", S), ("current_stock", I), ("min_stock_level", I), ("max_stock_level", I),
    ("security_level_id", L), ("location_code", S), ("supplier_info", S), ("user_id", L))

SECURITY_AUDIT_LOGS = _schema(
    ("audit_id", L), ("user_id", L), ("action_type", S), ("table_name", S), ("record_id", L),
    ("old_values", S), ("new_values", S), ("ip_address", S), ("user_agent", S), ("session_id", S),
    ("security_level", S), ("timestamp", TS))

EMERGENCY_INCIDENTS = _schema(
    ("incident_id", L), ("incident_code", S), ("incident_type", S), ("severity_level", I), ("location", S),
    ("description", S), ("affected_materials", S), ("response_team", S), ("status", S), ("reported_by", L),
    ("reported_at", TS), ("resolved_at", TS), ("resolution_notes", S))

ACCESS_REQUESTS = _schema(
    ("request_id", L), ("user_id", L), ("action", S), ("required_level", I), ("requested_at", TS),
    ("client_ip", S))

SHIPMENT_EVENTS = _schema(
    ("event_id", L), ("order_id", L), ("status", S), ("location", S), ("notes", S), ("created_at", TS),
    ("created_by", L))

DEBUG_LOG = _schema(
    ("id", L), ("procedure_name", S), ("step_name", S), ("message", S), ("variable_name", S),
    ("variable_value", S), ("created_at", TS))

ALERT_REQUESTS = _schema(
    ("request_id", L), ("requested_at", TS), ("material_id", L), ("alert_type", S), ("message", S),
    ("priority", S), ("requested_by", L), ("spot", S))

# Tables that jobs append to.
ACCESS_LOG = _schema(
    ("request_id", L), ("user_id", L), ("action", S), ("required_level", I), ("user_level", I),
    ("access_granted", B), ("created_at", TS))

TRANSPORT_TRACKING = _schema(
    ("event_id", L), ("order_id", L), ("status", S), ("location", S), ("notes", S), ("created_at", TS),
    ("created_by", L))

INVENTORY_ALERTS = _schema(
    ("material_id", L), ("alert_type", S), ("message", S), ("priority", S), ("status", S),
    ("created_at", TS), ("resolved_at", TS), ("resolved_by", L))

EMERGENCY_ESCALATIONS = _schema(
    ("audit_id", L), ("incident_id", L), ("escalation_level", I), ("escalated_at", TS), ("escalated_by", L))

DAILY_REPORTS = _schema(
    ("report_date", D), ("total_users", L), ("total_materials", L), ("active_orders", L),
    ("active_incidents", L), ("low_stock_materials", L), ("security_alerts", L), ("created_at", TS))

REJECTS = _schema(("source", S), ("key", L), ("reason", S), ("payload", S))

ERROR_LOG = _schema(("source", S), ("key", L), ("pos", I), ("message", S), ("created_at", TS))

# Every operational table, by name.
TABLES = {
    "security_levels": SECURITY_LEVELS,
    "t_config": T_CONFIG,
    "m_user": M_USER,
    "logistics_materials": LOGISTICS_MATERIALS,
    "transportation_orders": TRANSPORTATION_ORDERS,
    "order_requests": ORDER_REQUESTS,
    "material_changes": MATERIAL_CHANGES,
    "security_audit_logs": SECURITY_AUDIT_LOGS,
    "emergency_incidents": EMERGENCY_INCIDENTS,
    "access_requests": ACCESS_REQUESTS,
    "shipment_events": SHIPMENT_EVENTS,
    "debug_log": DEBUG_LOG,
    "alert_requests": ALERT_REQUESTS,
}

__all__ = [name for name in dir() if name.isupper()] + [
    "ArrayType", "DecimalType", "StructType", "StructField"]
