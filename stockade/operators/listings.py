"""Ordered listings, look-ups and top-n screens.

Whole-table listings number their rows with the range-partitioned position
helper; top-n screens merge per-partition top-n lists.  Fixed-size lookup
tables (the four clearance levels) are broadcast; tables that grow with the
data are joined by the plan Spark chooses, so adaptive execution picks a
broadcast only when the runtime size allows it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockade import DEFAULT_AS_OF
from stockade.functions import add_position, top_n_with_position, ts_lit
from stockade.functions.topk import top_n_distinct
from stockade.operators.audit import recorded_report
from stockade.sources import Tables
from stockade.sources.commit import committed


# ---------------------------------------------------------------- stock master

def list_table(materials: DataFrame, category: str | None = None, location_code: str | None = None) -> DataFrame:
    """Typed listing of the stock master, by material_id, with optional exact filters."""
    picked = materials
    if category is not None:
        picked = picked.where(F.col("category") == F.lit(category))
    if location_code is not None:
        picked = picked.where(F.col("location_code") == F.lit(location_code))
    picked = picked.select("material_id", "material_code", "material_name", "category", "current_stock",
                           "location_code")
    return add_position(picked, [F.col("material_id").asc()]).select(
        "position", "material_id", "material_code", "material_name", "category", "current_stock", "location_code")


def run_list_table(spark: SparkSession, root: str, category: str | None = None,
                   location_code: str | None = None) -> DataFrame:
    return list_table(Tables(spark, root).logistics_materials, category, location_code)


LIST_TABLE_SQL = """
SELECT row_number() OVER (ORDER BY material_id) AS position, material_id, material_code, material_name,
       category, current_stock, location_code
FROM logistics_materials
"""


def with_level(materials: DataFrame, levels: DataFrame) -> DataFrame:
    """Materials joined to the name of their clearance level; unclassified ones drop out.

    The level table is fixed at a handful of rows, so it is broadcast.
    """
    names = levels.select(F.col("level_id").alias("security_level_id"), "level_name")
    return materials.join(F.broadcast(names), "security_level_id", "inner")


def inventory_status(materials: DataFrame, levels: DataFrame) -> DataFrame:
    """LOW when stock <= min, else OVER when stock >= max, else NORMAL; LOW first."""
    stock = F.col("current_stock")
    status = (F.when(stock <= F.col("min_stock_level"), F.lit("LOW"))
              .when(stock >= F.col("max_stock_level"), F.lit("OVER"))
              .otherwise(F.lit("NORMAL")))
    rank = F.when(F.col("stock_status") == "LOW", 1).when(F.col("stock_status") == "OVER", 2).otherwise(3)
    rows = with_level(materials, levels).select(
        "material_id", "material_code", "material_name", "current_stock", "min_stock_level",
        "max_stock_level", status.alias("stock_status"), "level_name")
    ranked = add_position(rows, [rank.asc(), F.col("material_name").asc_nulls_last(), F.col("material_id").asc()])
    return ranked.select("position", *rows.columns)


def run_inventory_status(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return inventory_status(t.logistics_materials, t.security_levels)


INVENTORY_STATUS_SQL = """
SELECT row_number() OVER (ORDER BY CASE stock_status WHEN 'LOW' THEN 1 WHEN 'OVER' THEN 2 ELSE 3 END,
                                   material_name ASC NULLS LAST, material_id) AS position, *
FROM (
  SELECT m.material_id, m.material_code, m.material_name, m.current_stock, m.min_stock_level, m.max_stock_level,
         CASE WHEN m.current_stock <= m.min_stock_level THEN 'LOW'
              WHEN m.current_stock >= m.max_stock_level THEN 'OVER' ELSE 'NORMAL' END AS stock_status,
         l.level_name
  FROM logistics_materials m JOIN security_levels l ON m.security_level_id = l.level_id
) t
"""


def low_stock(materials: DataFrame, threshold: int = 10) -> DataFrame:
    """Materials with stock at or below ``threshold``, each flagged LOW_STOCK."""
    return materials.where(F.col("current_stock") <= F.lit(threshold)).select(
        "material_id", "material_code", "material_name", "current_stock", "unit",
        F.lit("LOW_STOCK").alias("alert"))


def run_low_stock(spark: SparkSession, root: str, threshold: int = 10, as_of: datetime = DEFAULT_AS_OF,
                  target: str | None = None, run_id: str | None = None) -> DataFrame:
    t = Tables(spark, root, target)
    rows = low_stock(t.logistics_materials, threshold)
    return committed(recorded_report(rows, "MONITOR_INVENTORY", "logistics_materials", as_of), t, "low_stock",
                     target, run_id)


LOW_STOCK_SQL = """
SELECT material_id, material_code, material_name, current_stock, unit, 'LOW_STOCK' AS alert
FROM logistics_materials WHERE current_stock <= 10
"""


def materials_with_level(materials: DataFrame, levels: DataFrame) -> DataFrame:
    rows = with_level(materials, levels).select(
        "material_id", "material_code", "material_name", "current_stock", "level_name")
    ranked = add_position(rows, [F.col("material_code").asc_nulls_last(), F.col("material_id").asc()])
    return ranked.select("position", *rows.columns)


def run_materials_with_level(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return materials_with_level(t.logistics_materials, t.security_levels)


MATERIALS_WITH_LEVEL_SQL = """
SELECT row_number() OVER (ORDER BY m.material_code, m.material_id) AS position, m.material_id, m.material_code,
       m.material_name, m.current_stock, l.level_name
FROM logistics_materials m JOIN security_levels l ON m.security_level_id = l.level_id
"""


def orders_with_material(orders: DataFrame, materials: DataFrame) -> DataFrame:
    names = materials.select("material_id", "material_name")
    rows = orders.join(names, "material_id", "inner").select(
        "order_id", "order_number", "material_name", "quantity", "status", "created_at")
    ranked = add_position(rows, [F.col("created_at").desc_nulls_last(), F.col("order_id").desc()])
    return ranked.select("position", *rows.columns)


def run_orders_with_material(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders_with_material(t.transportation_orders, t.logistics_materials)


ORDERS_WITH_MATERIAL_SQL = """
SELECT row_number() OVER (ORDER BY o.created_at DESC NULLS LAST, o.order_id DESC) AS position, o.order_id,
       o.order_number, m.material_name, o.quantity, o.status, o.created_at
FROM transportation_orders o JOIN logistics_materials m ON o.material_id = m.material_id
"""


def active_alerts(alerts: DataFrame, all_alerts: bool = False) -> DataFrame:
    rows = alerts if all_alerts else alerts.where(F.col("status") == "ACTIVE")
    ranked = add_position(rows, [F.col("created_at").desc(), F.col("material_id").asc(), F.col("status").asc()])
    return ranked.select("material_id", "status", "created_at", "material_name", "position")


# ---------------------------------------------------------------- accounts

def lookup_users(ids: DataFrame, users: DataFrame) -> DataFrame:
    """Each requested id with its account's name, status and last login, or found = false."""
    wanted = ids.select(F.col("user_id")).where(F.col("user_id").isNotNull()).distinct()
    acct = users.select(F.col("id").alias("user_id"), "name", "status", "last_login_at",
                        F.lit(True).alias("_hit"))
    return wanted.join(acct, "user_id", "left").select(
        "user_id", F.coalesce("_hit", F.lit(False)).alias("found"), "name", "status", "last_login_at")


def run_lookup_users(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lookup_users(t.access_requests, t.m_user)


LOOKUP_USERS_SQL = """
SELECT r.user_id, u.id IS NOT NULL AS found, u.name, u.status, u.last_login_at
FROM (SELECT DISTINCT user_id FROM access_requests WHERE user_id IS NOT NULL) r
LEFT JOIN m_user u ON u.id = r.user_id
"""


def search_users(users: DataFrame, name: str | None = None, status: str | None = None,
                 page_limit: int = 10, page_offset: int = 0) -> DataFrame:
    """Live accounts whose name contains ``name`` ignoring case ('%' and '_' are
    wildcards) and whose status equals ``status``; one page by id."""
    live = users.where(F.col("deleted_at").isNull())
    if name is not None:
        live = live.where(F.col("name").ilike("%" + name.replace("\\", "\\\\") + "%"))
    if status is not None:
        live = live.where(F.col("status") == F.lit(status))
    rows = live.select("id", "name", "status", "last_login_at", "created_at")
    page = top_n_with_position(rows, [F.col("id").asc()], page_limit, page_offset)
    return page.select("position", *rows.columns)


def run_search_users(spark: SparkSession, root: str, name: str | None = None, status: str | None = None,
                     page_limit: int = 10, page_offset: int = 0) -> DataFrame:
    return search_users(Tables(spark, root).m_user, name, status, page_limit, page_offset)


SEARCH_USERS_SQL = """
SELECT row_number() OVER (ORDER BY id) AS position, id, name, status, last_login_at, created_at
FROM m_user WHERE deleted_at IS NULL ORDER BY id LIMIT 10
"""


def search_staff_page(users: DataFrame, keyword: str | None = None, department: str | None = None,
                      level: int | None = None, page: int = 1, page_size: int = 20) -> DataFrame:
    """Live staff matching a plain-text keyword on name, email or full name; one page by id."""
    live = users.where(F.col("deleted_at").isNull())
    if keyword is not None:
        kw = F.lower(F.lit(keyword))
        hit = F.lit(False)
        for c in ("name", "email", "full_name"):
            hit = hit | F.coalesce(F.lower(F.col(c)).contains(kw), F.lit(False))
        live = live.where(hit)
    if department is not None:
        live = live.where(F.col("department") == F.lit(department))
    if level is not None:
        live = live.where(F.col("security_level") == F.lit(level))
    rows = live.select("id", "name", "email", "full_name", "department", "security_level")
    out = top_n_with_position(rows, [F.col("id").asc()], page_size, (page - 1) * page_size)
    return out.select("position", *rows.columns)


def run_search_staff_page(spark: SparkSession, root: str, keyword: str | None = None,
                          department: str | None = None, level: int | None = None,
                          page: int = 1, page_size: int = 20) -> DataFrame:
    return search_staff_page(Tables(spark, root).m_user, keyword, department, level, page, page_size)


SEARCH_STAFF_PAGE_SQL = """
SELECT row_number() OVER (ORDER BY id) AS position, id, name, email, full_name, department, security_level
FROM m_user WHERE deleted_at IS NULL ORDER BY id LIMIT 20
"""


def last_audit_per_user(audit: DataFrame, users: DataFrame) -> DataFrame:
    """Newest audit row about each account (latest timestamp, then largest audit_id).

    ``max`` of a struct is idempotent, so redelivered copies need no dedupe,
    and it aggregates partially before the shuffle on the account id.
    """
    about = audit.where((F.col("table_name") == "m_user") & F.col("timestamp").isNotNull()
                        & F.col("record_id").isNotNull())
    newest = about.groupBy(F.col("record_id").alias("user_id")).agg(
        F.max(F.struct("timestamp", "audit_id", "action_type")).alias("w"))
    known = users.select(F.col("id").alias("user_id"))
    return newest.join(known, "user_id", "left_semi").select(
        "user_id", F.col("w.audit_id").alias("audit_id"), F.col("w.action_type").alias("action_type"),
        F.col("w.timestamp").alias("timestamp"))


def run_last_audit_per_user(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return last_audit_per_user(t.security_audit_logs, t.m_user)


LAST_AUDIT_PER_USER_SQL = """
SELECT user_id, audit_id, action_type, timestamp FROM (
  SELECT a.record_id AS user_id, a.audit_id, a.action_type, a.timestamp,
         row_number() OVER (PARTITION BY a.record_id ORDER BY a.timestamp DESC, a.audit_id DESC) AS rn
  FROM security_audit_logs a JOIN m_user u ON u.id = a.record_id
  WHERE a.table_name = 'm_user' AND a.timestamp IS NOT NULL
) t WHERE rn = 1
"""


def recent_audit(audit: DataFrame, users: DataFrame, n: int = 10) -> DataFrame:
    """The n newest audit rows (once per audit_id) with the acting user's name."""
    dated = audit.where(F.col("timestamp").isNotNull()).select("audit_id", "user_id", "action_type", "timestamp")
    top = top_n_distinct(dated, "audit_id", [F.col("timestamp").desc(), F.col("audit_id").desc()], n)
    names = users.select(F.col("id").alias("user_id"), F.col("name").alias("username"))
    return top.join(names, "user_id", "left").select(
        "position", "audit_id", "user_id", "username", "action_type", "timestamp")


def run_recent_audit(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    t = Tables(spark, root)
    return recent_audit(t.security_audit_logs, t.m_user, n)


RECENT_AUDIT_SQL = """
SELECT row_number() OVER (ORDER BY a.timestamp DESC, a.audit_id DESC) AS position, a.audit_id, a.user_id,
       u.name AS username, a.action_type, a.timestamp
FROM (SELECT DISTINCT audit_id, user_id, action_type, timestamp FROM security_audit_logs
      WHERE timestamp IS NOT NULL ORDER BY timestamp DESC, audit_id DESC LIMIT 10) a
LEFT JOIN m_user u ON u.id = a.user_id
"""


# ---------------------------------------------------------------- debug trace

def recent_errors(debug: DataFrame, n: int = 10) -> DataFrame:
    errors = debug.where(F.col("step_name") == "ERROR").select("id", "procedure_name", "message", "created_at")
    top = top_n_with_position(errors, [F.col("created_at").desc_nulls_last(), F.col("id").desc()], n)
    return top.select("position", *errors.columns)


def run_recent_errors(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return recent_errors(Tables(spark, root).debug_log, n)


RECENT_ERRORS_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS position, id, procedure_name, message,
       created_at
FROM debug_log WHERE step_name = 'ERROR' ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 10
"""


def recent_debug(debug: DataFrame, n: int = 50, procedure_name: str | None = None) -> DataFrame:
    rows = debug if procedure_name is None else debug.where(F.col("procedure_name") == F.lit(procedure_name))
    rows = rows.select("id", "procedure_name", "step_name", "message", "variable_name", "variable_value",
                       "created_at")
    top = top_n_with_position(rows, [F.col("created_at").desc_nulls_last(), F.col("id").desc()], n)
    return top.select("position", *rows.columns)


def run_recent_debug(spark: SparkSession, root: str, n: int = 50, procedure_name: str | None = None) -> DataFrame:
    return recent_debug(Tables(spark, root).debug_log, n, procedure_name)


RECENT_DEBUG_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS position, id, procedure_name, step_name,
       message, variable_name, variable_value, created_at
FROM debug_log ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 50
"""


# ---------------------------------------------------------------- tracking, access, incidents

def tracking_rows(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Accepted tracking events, once per event_id, with the order number."""
    once = events.where(F.col("status").isNotNull()).dropDuplicates(["event_id"])
    numbers = orders.select("order_id", "order_number")
    return once.join(numbers, "order_id", "inner")


def shipment_history(events: DataFrame, orders: DataFrame, order_id: int | None = None) -> DataFrame:
    rows = tracking_rows(events, orders)
    if order_id is not None:
        rows = rows.where(F.col("order_id") == F.lit(order_id))
    rows = rows.select("event_id", "order_id", "order_number", "status", "location", "created_at")
    ranked = add_position(rows, [F.col("created_at").desc_nulls_last(), F.col("event_id").desc()])
    return ranked.select("position", *rows.columns)


def run_shipment_history(spark: SparkSession, root: str, order_id: int | None = None) -> DataFrame:
    t = Tables(spark, root)
    return shipment_history(t.shipment_events, t.transportation_orders, order_id)


SHIPMENT_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY e.created_at DESC NULLS LAST, e.event_id DESC) AS position, e.event_id,
       e.order_id, o.order_number, e.status, e.location, e.created_at
FROM (SELECT DISTINCT * FROM shipment_events WHERE status IS NOT NULL) e
JOIN transportation_orders o ON o.order_id = e.order_id
"""


def access_decisions(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Logged access decisions: one per request_id, for live users with both levels known."""
    once = requests.dropDuplicates(["request_id"])
    live = users.where(F.col("deleted_at").isNull()).select(
        F.col("id").alias("user_id"), F.col("name").alias("username"), F.col("security_level").alias("user_level"))
    joined = once.join(live, "user_id", "inner").where(
        F.col("user_level").isNotNull() & F.col("required_level").isNotNull())
    return joined.withColumn("granted", F.col("user_level") >= F.col("required_level"))


def access_history(requests: DataFrame, users: DataFrame, user_id: int | None = None,
                   since: datetime | None = None, n: int | None = None) -> DataFrame:
    rows = access_decisions(requests, users)
    if user_id is not None:
        rows = rows.where(F.col("user_id") == F.lit(user_id))
    if since is not None:
        rows = rows.where(F.col("requested_at") >= ts_lit(since))
    rows = rows.select("request_id", "user_id", "username", "action", "required_level", "user_level", "granted",
                       "requested_at")
    ranked = top_n_with_position(rows, [F.col("requested_at").desc_nulls_last(), F.col("request_id").desc()], n)
    return ranked.select("position", *rows.columns)


def run_access_history(spark: SparkSession, root: str, user_id: int | None = None,
                       since: datetime | None = None, n: int | None = None) -> DataFrame:
    t = Tables(spark, root)
    return access_history(t.access_requests, t.m_user, user_id, since, n)


ACCESS_DECISIONS_SQL = """
SELECT r.request_id, r.user_id, u.name AS username, r.action, r.required_level, u.security_level AS user_level,
       u.security_level >= r.required_level AS granted, r.requested_at
FROM (SELECT DISTINCT * FROM access_requests) r
JOIN m_user u ON u.id = r.user_id AND u.deleted_at IS NULL
WHERE u.security_level IS NOT NULL AND r.required_level IS NOT NULL
"""

ACCESS_HISTORY_SQL = f"""
SELECT row_number() OVER (ORDER BY requested_at DESC NULLS LAST, request_id DESC) AS position, *
FROM ({ACCESS_DECISIONS_SQL}) d
"""


def active_incidents(incidents: DataFrame, mode: str = "active") -> DataFrame:
    """'active': status exactly 'active'; 'security': also type 'SECURITY_ALERT'; 'all': every incident."""
    rows = incidents
    if mode in ("active", "security"):
        rows = rows.where(F.col("status") == "active")
    if mode == "security":
        rows = rows.where(F.col("incident_type") == "SECURITY_ALERT")
    elif mode not in ("active", "all"):
        raise ValueError(f"unknown mode {mode!r}")
    rows = rows.select("incident_id", "incident_code", "incident_type", "severity_level", "location", "status",
                       "reported_at")
    ranked = add_position(rows, [F.col("reported_at").desc_nulls_last(), F.col("incident_id").desc()])
    return ranked.select("position", *rows.columns)


def run_active_incidents(spark: SparkSession, root: str, mode: str = "active") -> DataFrame:
    return active_incidents(Tables(spark, root).emergency_incidents, mode)


ACTIVE_INCIDENTS_SQL = """
SELECT row_number() OVER (ORDER BY reported_at DESC NULLS LAST, incident_id DESC) AS position, incident_id,
       incident_code, incident_type, severity_level, location, status, reported_at
FROM emergency_incidents WHERE status = 'active'
"""

_ROW_SOURCES = {
    "security_audit_logs": ("audit_id", "timestamp"),
    "transportation_orders": ("order_id", "created_at"),
    "emergency_incidents": ("incident_id", "reported_at"),
}


def recent_rows(tables: Tables, source: str = "security_audit_logs", n: int = 10) -> DataFrame:
    """The n newest rows of one table, as (position, row_id, row_time)."""
    id_col, time_col = _ROW_SOURCES[source]
    rows = tables[source].where(F.col(time_col).isNotNull()).select(
        F.col(id_col).alias("row_id"), F.col(time_col).alias("row_time"))
    order = [F.col("row_time").desc(), F.col("row_id").desc()]
    if source == "security_audit_logs":
        top = top_n_distinct(rows, "row_id", order, n)
    else:
        top = top_n_with_position(rows, order, n)
    return top.select("position", "row_id", "row_time")


def run_recent_rows(spark: SparkSession, root: str, source: str = "security_audit_logs", n: int = 10) -> DataFrame:
    return recent_rows(Tables(spark, root), source, n)


RECENT_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY row_time DESC, row_id DESC) AS position, row_id, row_time
FROM (SELECT DISTINCT audit_id AS row_id, timestamp AS row_time FROM security_audit_logs
      WHERE timestamp IS NOT NULL ORDER BY row_time DESC, row_id DESC LIMIT 10) t
"""
