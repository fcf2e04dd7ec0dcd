"""Health checks, readiness flags and security review counts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stockade import DEFAULT_AS_OF
from stockade.functions import current_settings, ts_lit
from stockade.functions.timefn import day_start
from stockade.operators.listings import access_decisions
from stockade.outcome import Outcome
from stockade.sources import Tables
from stockade.sources.commit import committed


def daily_security(requests: DataFrame, users: DataFrame, incidents: DataFrame,
                   as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Today's logged access attempts, denials and security-alert incidents."""
    lo, hi = ts_lit(day_start(as_of)), ts_lit(as_of)
    today = access_decisions(requests, users).where(
        (F.col("requested_at") >= lo) & (F.col("requested_at") <= hi)).agg(
        F.count(F.lit(1)).alias("access_attempts"), F.count_if(~F.col("granted")).alias("access_denials"))
    alerts = incidents.where((F.col("incident_type") == "SECURITY_ALERT") & (F.col("reported_at") >= lo)
                             & (F.col("reported_at") <= hi)).agg(F.count(F.lit(1)).alias("security_alerts"))
    wide = today.crossJoin(alerts)
    return wide.unpivot([], wide.columns, "metric", "value").select("metric", F.col("value").cast("long"))


def run_daily_security(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return daily_security(t.access_requests, t.m_user, t.emergency_incidents, as_of)


def access_review(users: DataFrame, requests: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Live accounts and those idle before D; denials and those since D (D = midnight - 30 days)."""
    d = ts_lit(day_start(as_of) - timedelta(days=30))
    accounts = users.where(F.col("deleted_at").isNull()).agg(
        F.lit("user_access_review").alias("audit_item"), F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("last_login_at") < d).alias("subset"))
    denials = access_decisions(requests, users).where(~F.col("granted")).agg(
        F.lit("access_denials").alias("audit_item"), F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("requested_at") >= d).alias("subset"))
    return accounts.unionByName(denials)


def run_access_review(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return access_review(t.m_user, t.access_requests, as_of)


def supply_health(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One finding per failing rule, or a single ALL_NORMAL row when none fails."""
    low = t.logistics_materials.agg(F.count_if(F.col("current_stock") <= F.col("min_stock_level")).alias("n")) \
        .select(F.lit("LOW_STOCK").alias("check_item"), F.lit("WARNING").alias("status"),
                F.lit("MEDIUM").alias("severity"), F.col("n").alias("affected"), (F.col("n") > 0).alias("hit"))
    overdue = t.transportation_orders.agg(F.count_if(
        (F.col("status") == "pending") & (F.col("required_date") < F.lit(as_of.date().isoformat()).cast("date"))
    ).alias("n")).select(F.lit("OVERDUE_ORDERS"), F.lit("URGENT"), F.lit("HIGH"), F.col("n"), F.col("n") > 0)
    severe = t.emergency_incidents.agg(F.count_if(
        (F.col("status") == "active") & (F.col("severity_level") >= 4)).alias("n")) \
        .select(F.lit("SEVERE_INCIDENTS"), F.lit("URGENT"), F.lit("HIGHEST"), F.col("n"), F.col("n") > 0)
    silent = t.security_audit_logs.where(F.col("timestamp") > ts_lit(as_of - timedelta(hours=1))).limit(1) \
        .agg(F.count(F.lit(1)).alias("n")) \
        .select(F.lit("NO_RECENT_AUDIT"), F.lit("WARNING"), F.lit("MEDIUM"), F.lit(0).cast("long"), F.col("n") == 0)
    findings = low.union(overdue).union(severe).union(silent)
    # Four rows at most: a bounded frame, so one window over it is fine.
    any_hit = F.max(F.col("hit").cast("int")).over(Window.partitionBy(F.lit(1)))
    marked = findings.withColumn("_any", any_hit)
    normal = marked.where(F.col("_any") == 0).limit(1).select(
        F.lit("ALL_NORMAL").alias("check_item"), F.lit("NORMAL").alias("status"), F.lit("LOW").alias("severity"),
        F.lit(0).cast("long").alias("affected"))
    return marked.where("hit").select("check_item", "status", "severity", F.col("affected").cast("long")) \
        .unionByName(normal)


def run_supply_health(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return supply_health(Tables(spark, root), as_of)


_COMPONENTS = [("users", "m_user"), ("materials", "logistics_materials"), ("orders", "transportation_orders"),
               ("incidents", "emergency_incidents")]

COMPONENT_HEALTH_SCHEMA = StructType([StructField("component", StringType()), StructField("status", StringType()),
                                      StructField("record_count", LongType())])


def component_health(t: Tables) -> DataFrame:
    """HEALTHY / WARNING (empty) / ERROR (unreadable) per core table, plus a database row.

    Each table is counted on its own so that one unreadable table yields an
    ERROR row instead of failing the check; Parquet answers a bare count from
    file footers.
    """
    rows = []
    for component, table in _COMPONENTS:
        try:
            n = t[table].count()
            rows.append((component, "HEALTHY" if n > 0 else "WARNING", n))
        except Exception:
            rows.append((component, "ERROR", None))
    rows.append(("database", "HEALTHY", None))
    return t.spark.createDataFrame(rows, COMPONENT_HEALTH_SCHEMA)


def run_component_health(spark: SparkSession, root: str) -> DataFrame:
    return component_health(Tables(spark, root))


def readiness_flags(t: Tables) -> DataFrame:
    """Six OK / WARNING flags; each probes for one row instead of counting the table."""
    def flag(df: DataFrame, name: str) -> DataFrame:
        return df.limit(1).agg(F.when(F.count(F.lit(1)) > 0, "OK").otherwise("WARNING").alias(name))
    parts = [flag(t.m_user.where(F.col("deleted_at").isNull()), "users_status"),
             flag(t.logistics_materials, "materials_status"), flag(t.transportation_orders, "orders_status"),
             flag(t.emergency_incidents, "incidents_status"), flag(t.security_audit_logs, "audit_status"),
             flag(t.debug_log, "debug_status")]
    wide = parts[0]
    for p in parts[1:]:
        wide = wide.crossJoin(p)
    return wide


def run_readiness_flags(spark: SparkSession, root: str) -> DataFrame:
    return readiness_flags(Tables(spark, root))


def health_document(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Status, 24-hour activity, table counts and a recommendation, as one row."""
    day = ts_lit(as_of - timedelta(hours=24))
    settings = current_settings(t.t_config)
    cfg = settings.agg(
        F.coalesce(F.max(F.when(F.col("config_key") == "system_maintenance_mode",
                                F.col("config_value") == "true")), F.lit(False)).alias("maintenance_mode"),
        F.count(F.lit(1)).alias("config_keys"))
    errors = t.debug_log.where(F.col("step_name") == "ERROR").agg(
        F.count_if(F.col("created_at") > day).alias("errors_24h"), F.count(F.lit(1)).alias("error_count"))
    audit = t.security_audit_logs.agg(
        F.count_distinct(F.when(F.col("timestamp") > day, F.col("audit_id"))).alias("audit_24h"),
        F.count_distinct("audit_id").alias("audit_count"))
    users = t.m_user.agg(F.count(F.lit(1)).alias("user_count"))
    wide = cfg.crossJoin(errors).crossJoin(audit).crossJoin(users)
    status = (F.when(F.col("maintenance_mode"), "maintenance").when(F.col("errors_24h") > 100, "warning")
              .otherwise("healthy"))
    advice = (F.when(F.col("errors_24h") > 100, "CHECK_ERRORS").when(F.col("maintenance_mode"), "MAINTENANCE")
              .otherwise("OK"))
    return wide.select(status.alias("status"), "maintenance_mode", "errors_24h", "audit_24h",
                       advice.alias("recommendation"), "user_count", "error_count", "audit_count", "config_keys")


def health_document_json(doc: DataFrame) -> DataFrame:
    """The health row as one JSON document nested as summary, activity_24h and table_stats."""
    return doc.select(F.to_json(F.struct(
        F.struct("status", "maintenance_mode", "recommendation").alias("summary"),
        F.struct("errors_24h", "audit_24h").alias("activity_24h"),
        F.struct("user_count", "error_count", "audit_count", "config_keys").alias("table_stats"),
    )).alias("document"))


def run_health_document(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, target: str | None = None,
        run_id: str | None = None) -> DataFrame:
    """The health row; its JSON document is added to the table ``health_documents``."""
    t = Tables(spark, root, target)
    row = health_document(t, as_of)
    document = health_document_json(row).withColumn("created_at", ts_lit(as_of))
    return committed(Outcome(result=row, appended={"health_documents": document}), t, "health_document", target, run_id)


# DuckDB statements of the checks above, used as test oracles (as_of 2026-12-31 23:59:59).
_DECISIONS = """
(SELECT r.request_id, r.requested_at, u.security_level >= r.required_level AS granted
 FROM (SELECT DISTINCT * FROM access_requests) r
 JOIN m_user u ON u.id = r.user_id AND u.deleted_at IS NULL
 WHERE u.security_level IS NOT NULL AND r.required_level IS NOT NULL)
"""

DAILY_SECURITY_SQL = f"""
SELECT 'access_attempts' AS metric, count(*) AS value FROM {_DECISIONS} d
  WHERE requested_at BETWEEN TIMESTAMP '2026-12-31' AND TIMESTAMP '2026-12-31 23:59:59'
UNION ALL SELECT 'access_denials', count(*) FROM {_DECISIONS} d
  WHERE NOT granted AND requested_at BETWEEN TIMESTAMP '2026-12-31' AND TIMESTAMP '2026-12-31 23:59:59'
UNION ALL SELECT 'security_alerts', count(*) FROM emergency_incidents
  WHERE incident_type = 'SECURITY_ALERT' AND reported_at BETWEEN TIMESTAMP '2026-12-31' AND TIMESTAMP '2026-12-31 23:59:59'
"""

ACCESS_REVIEW_SQL = f"""
SELECT 'user_access_review' AS audit_item, count(*) AS total,
       count(*) FILTER (WHERE last_login_at < TIMESTAMP '2026-12-01') AS subset
FROM m_user WHERE deleted_at IS NULL
UNION ALL
SELECT 'access_denials', count(*), count(*) FILTER (WHERE requested_at >= TIMESTAMP '2026-12-01')
FROM {_DECISIONS} d WHERE NOT granted
"""

SUPPLY_HEALTH_SQL = """
WITH f AS (
  SELECT 'LOW_STOCK' AS check_item, 'WARNING' AS status, 'MEDIUM' AS severity, count(*) AS affected,
         count(*) > 0 AS hit FROM logistics_materials WHERE current_stock <= min_stock_level
  UNION ALL SELECT 'OVERDUE_ORDERS', 'URGENT', 'HIGH', count(*), count(*) > 0 FROM transportation_orders
    WHERE status = 'pending' AND required_date < DATE '2026-12-31'
  UNION ALL SELECT 'SEVERE_INCIDENTS', 'URGENT', 'HIGHEST', count(*), count(*) > 0 FROM emergency_incidents
    WHERE status = 'active' AND severity_level >= 4
  UNION ALL SELECT 'NO_RECENT_AUDIT', 'WARNING', 'MEDIUM', 0, count(*) = 0 FROM security_audit_logs
    WHERE timestamp > TIMESTAMP '2026-12-31 22:59:59')
SELECT check_item, status, severity, affected FROM f WHERE hit
UNION ALL SELECT 'ALL_NORMAL', 'NORMAL', 'LOW', 0 WHERE NOT EXISTS (SELECT 1 FROM f WHERE hit)
"""

COMPONENT_HEALTH_SQL = """
SELECT 'users' AS component, CASE WHEN count(*) > 0 THEN 'HEALTHY' ELSE 'WARNING' END AS status,
       count(*) AS record_count FROM m_user
UNION ALL SELECT 'materials', CASE WHEN count(*) > 0 THEN 'HEALTHY' ELSE 'WARNING' END, count(*) FROM logistics_materials
UNION ALL SELECT 'orders', CASE WHEN count(*) > 0 THEN 'HEALTHY' ELSE 'WARNING' END, count(*) FROM transportation_orders
UNION ALL SELECT 'incidents', CASE WHEN count(*) > 0 THEN 'HEALTHY' ELSE 'WARNING' END, count(*) FROM emergency_incidents
UNION ALL SELECT 'database', 'HEALTHY', NULL
"""

READINESS_FLAGS_SQL = """
SELECT CASE WHEN (SELECT count(*) FROM m_user WHERE deleted_at IS NULL) > 0 THEN 'OK' ELSE 'WARNING' END AS users_status,
       CASE WHEN (SELECT count(*) FROM logistics_materials) > 0 THEN 'OK' ELSE 'WARNING' END AS materials_status,
       CASE WHEN (SELECT count(*) FROM transportation_orders) > 0 THEN 'OK' ELSE 'WARNING' END AS orders_status,
       CASE WHEN (SELECT count(*) FROM emergency_incidents) > 0 THEN 'OK' ELSE 'WARNING' END AS incidents_status,
       CASE WHEN (SELECT count(*) FROM security_audit_logs) > 0 THEN 'OK' ELSE 'WARNING' END AS audit_status,
       CASE WHEN (SELECT count(*) FROM debug_log) > 0 THEN 'OK' ELSE 'WARNING' END AS debug_status
"""

HEALTH_DOCUMENT_SQL = """
WITH cfg AS (SELECT config_key, arg_max(config_value, (updated_at, config_value)) AS v FROM t_config GROUP BY 1),
 x AS (SELECT coalesce((SELECT v = 'true' FROM cfg WHERE config_key = 'system_maintenance_mode'), false) AS mm,
              (SELECT count(*) FROM debug_log WHERE step_name = 'ERROR'
                 AND created_at > TIMESTAMP '2026-12-30 23:59:59') AS e24,
              (SELECT count(DISTINCT audit_id) FROM security_audit_logs
                 WHERE timestamp > TIMESTAMP '2026-12-30 23:59:59') AS a24)
SELECT CASE WHEN mm THEN 'maintenance' WHEN e24 > 100 THEN 'warning' ELSE 'healthy' END AS status,
       mm AS maintenance_mode, e24 AS errors_24h, a24 AS audit_24h,
       CASE WHEN e24 > 100 THEN 'CHECK_ERRORS' WHEN mm THEN 'MAINTENANCE' ELSE 'OK' END AS recommendation,
       (SELECT count(*) FROM m_user) AS user_count,
       (SELECT count(*) FROM debug_log WHERE step_name = 'ERROR') AS error_count,
       (SELECT count(DISTINCT audit_id) FROM security_audit_logs) AS audit_count,
       (SELECT count(*) FROM cfg) AS config_keys
FROM x
"""
