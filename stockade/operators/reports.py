"""Aggregate reports over accounts, the audit trail and the debug trace.

Each report is one pass per table with conditional counts (``count_if``)
instead of one scan per number.  Grouped reports aggregate partially before
the shuffle on the group key, so a hot key (the batch service account writes
about a tenth of the audit trail) is combined on the map side first.
Counts over the audit trail count each ``audit_id`` once, because some rows
are delivered twice as identical copies.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockade import DEFAULT_AS_OF
from stockade.functions import add_position, ratio_half_up, ts_lit
from stockade.functions.timefn import day_start
from stockade.operators.audit import recorded_report
from stockade.operators.routes import date_range
from stockade.sources import Tables
from stockade.sources.commit import committed


def _audit_between(audit: DataFrame, lo: datetime | None, hi: datetime | None, inclusive_hi: bool = False):
    rows = audit
    if lo is not None:
        rows = rows.where(F.col("timestamp") >= ts_lit(lo))
    if hi is not None:
        rows = rows.where(F.col("timestamp") <= ts_lit(hi) if inclusive_hi else F.col("timestamp") < ts_lit(hi))
    return rows


# ---------------------------------------------------------------- audit reports

def audit_summary(audit: DataFrame, users: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                  start: date | None = None, end: date | None = None, level: str | None = None) -> DataFrame:
    """Records and latest time per (user name, action, table, level) in a day range.

    The trail is first cut to the range and deduplicated, then aggregated per
    user id (small output), and only then joined to account names, so the
    join sees one row per (user, action, table, level) rather than per record.
    """
    lo, hi = date_range(as_of, start, end)
    rows = _audit_between(audit, lo, hi)
    if level is not None:
        rows = rows.where(F.col("security_level") == F.lit(level))
    once = rows.select("audit_id", "user_id", "action_type", "table_name", "security_level", "timestamp") \
        .dropDuplicates(["audit_id"])
    keys = ["action_type", "table_name", "security_level"]
    per_user = once.groupBy("user_id", *keys).agg(
        F.count(F.lit(1)).alias("n"), F.max("timestamp").alias("last_action"))
    names = users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"))
    named = per_user.join(names, "user_id", "left")
    report = named.groupBy("user_name", *keys).agg(
        F.sum("n").cast("long").alias("record_count"), F.max("last_action").alias("last_action"))
    order = [F.col("record_count").desc(), F.col("last_action").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in ["user_name", *keys]]
    return add_position(report, order).select("user_name", *keys, "record_count", "last_action", "position")


def run_audit_summary(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                      start: date | None = None, end: date | None = None, level: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return audit_summary(t.security_audit_logs, t.m_user, as_of, start, end, level)


AUDIT_SUMMARY_SQL = """
SELECT *, row_number() OVER (ORDER BY record_count DESC, last_action DESC NULLS LAST, user_name ASC NULLS FIRST,
          action_type ASC NULLS FIRST, table_name ASC NULLS FIRST, security_level ASC NULLS FIRST) AS position
FROM (
  SELECT u.name AS user_name, a.action_type, a.table_name, a.security_level, count(*) AS record_count,
         max(a.timestamp) AS last_action
  FROM (SELECT DISTINCT * FROM security_audit_logs
        WHERE CAST(timestamp AS DATE) BETWEEN DATE '2026-12-01' AND DATE '2026-12-31') a
  LEFT JOIN m_user u ON u.id = a.user_id
  GROUP BY ALL
) t
"""


def user_activity(audit: DataFrame, users: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                  start: date | None = None, end: date | None = None) -> DataFrame:
    """Actions and latest action per account in a day range; idle and deleted accounts included."""
    lo, hi = date_range(as_of, start, end)
    once = _audit_between(audit, lo, hi).select("audit_id", "user_id", "timestamp").dropDuplicates(["audit_id"])
    per_user = once.groupBy("user_id").agg(F.count(F.lit(1)).alias("action_count"),
                                           F.max("timestamp").alias("last_action"))
    rows = users.select(F.col("id").alias("user_id"), "name").join(per_user, "user_id", "left").select(
        "user_id", "name", F.coalesce("action_count", F.lit(0)).cast("long").alias("action_count"), "last_action")
    return add_position(rows, [F.col("action_count").desc(), F.col("user_id").asc()])


def run_user_activity(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                      start: date | None = None, end: date | None = None, target: str | None = None,
                      run_id: str | None = None) -> DataFrame:
    t = Tables(spark, root, target)
    rows = user_activity(t.security_audit_logs, t.m_user, as_of, start, end)
    return committed(recorded_report(rows, "GENERATE_SECURITY_REPORT", "security_audit_logs", as_of), t,
                     "user_activity", target, run_id)


USER_ACTIVITY_SQL = """
SELECT *, row_number() OVER (ORDER BY action_count DESC, user_id) AS position FROM (
  SELECT u.id AS user_id, u.name, count(a.audit_id) AS action_count, max(a.timestamp) AS last_action
  FROM m_user u LEFT JOIN (SELECT DISTINCT audit_id, user_id, timestamp FROM security_audit_logs
                           WHERE timestamp >= TIMESTAMP '2026-12-01' AND timestamp < TIMESTAMP '2027-01-01') a
    ON a.user_id = u.id
  GROUP BY u.id, u.name
) t
"""


def account_counts(users: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Total, active, inactive and recently logged-in accounts, soft-deleted ones included."""
    return users.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if(F.col("status") == "active").alias("active_users"),
        F.count_if(F.col("status") == "inactive").alias("inactive_users"),
        F.count_if(F.col("last_login_at") > ts_lit(as_of - timedelta(days=7))).alias("recent_logins"),
    )


def run_user_statistics(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return account_counts(Tables(spark, root).m_user, as_of)


USER_STATISTICS_SQL = """
SELECT count(*) AS total_users, count(*) FILTER (WHERE status = 'active') AS active_users,
       count(*) FILTER (WHERE status = 'inactive') AS inactive_users,
       count(*) FILTER (WHERE last_login_at > TIMESTAMP '2026-12-24 23:59:59') AS recent_logins
FROM m_user
"""


def user_report(users: DataFrame, audit: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One-row account report with the live status mix and the last day's audit actions."""
    live = F.col("deleted_at").isNull()
    age = F.timestamp_diff("DAY", F.col("created_at"), ts_lit(as_of))
    totals = users.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if(F.col("deleted_at").isNotNull()).alias("deleted_users"),
        F.count_if(F.col("created_at") > ts_lit(as_of - timedelta(days=7))).alias("recent_users"),
        F.count_if(live & (F.col("status") == "active")).alias("active_users"),
        F.count_if(live & (F.col("status") == "inactive")).alias("inactive_users"),
        F.sum(F.when(live, age)).alias("_age_sum"),
        F.count(F.when(live & age.isNotNull(), F.lit(1))).alias("_age_n"),
    ).select("total_users", "deleted_users", "recent_users", "active_users", "inactive_users",
             F.coalesce(ratio_half_up(F.col("_age_sum"), F.col("_age_n"), 1, 10),
                        F.lit(0).cast("decimal(10,1)")).alias("avg_age_days"))
    # One row per distinct status: a small table, folded into a map.
    mix = (users.where(live & F.col("status").isNotNull()).groupBy("status").agg(F.count(F.lit(1)).alias("n"))
           .agg(F.map_from_entries(F.collect_list(F.struct("status", "n"))).alias("status_counts")))
    day = audit.where(F.col("timestamp") > ts_lit(as_of - timedelta(hours=24))).select("audit_id", "action_type") \
        .dropDuplicates(["audit_id"])
    # One row per action type: bounded by the set of action names.
    acts = (day.groupBy("action_type").agg(F.count(F.lit(1)).alias("n"))
            .agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("k"), F.col("action_type").alias("a"),
                                                      F.col("n").alias("c")))).alias("s"))
            .select(F.transform("s", lambda x: F.struct(x["a"].alias("operation_type"), x["c"].alias("count")))
                    .alias("recent_activity")))
    return totals.crossJoin(mix).crossJoin(acts).select(
        "total_users", "deleted_users", "recent_users", "active_users", "inactive_users", "avg_age_days",
        F.coalesce("status_counts", F.create_map().cast("map<string,bigint>")).alias("status_counts"),
        F.coalesce("recent_activity", F.array().cast("array<struct<operation_type:string,count:bigint>>"))
        .alias("recent_activity"))


def run_user_report(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return user_report(t.m_user, t.security_audit_logs, as_of)


USER_REPORT_SQL = """
SELECT count(*) AS total_users, count(deleted_at) AS deleted_users,
       count(*) FILTER (WHERE created_at > TIMESTAMP '2026-12-24 23:59:59') AS recent_users,
       count(*) FILTER (WHERE deleted_at IS NULL AND status = 'active') AS active_users,
       count(*) FILTER (WHERE deleted_at IS NULL AND status = 'inactive') AS inactive_users,
       coalesce(CAST(round(avg(date_diff('day', created_at, TIMESTAMP '2026-12-31 23:59:59')
                               - CASE WHEN created_at + (date_diff('day', created_at, TIMESTAMP '2026-12-31 23:59:59')
                                      * INTERVAL 1 DAY) > TIMESTAMP '2026-12-31 23:59:59' THEN 1 ELSE 0 END)
                           FILTER (WHERE deleted_at IS NULL)::DECIMAL(38,10), 1) AS DECIMAL(10,1)), 0)
         AS avg_age_days
FROM m_user
"""


def activity_monitor(users: DataFrame, audit: DataFrame, debug: DataFrame,
                     as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Account counts, mean gap between audit rows in the last hour, recent slow errors, warnings.

    The mean gap of n sorted times is (latest - earliest) / (n - 1), so no
    window over the whole hour is needed.
    """
    hour = ts_lit(as_of - timedelta(hours=1))
    recent = audit.where(F.col("timestamp") > hour).agg(
        F.count_distinct("audit_id").alias("n"),
        F.timestamp_diff("MICROSECOND", F.min("timestamp"), F.max("timestamp")).alias("span"))
    gap = F.when(F.col("n") < 2, F.lit(0).cast("decimal(12,3)")).otherwise(
        ratio_half_up(F.col("span"), (F.col("n") - 1) * F.lit(1_000_000), 3, 12))
    msg = F.col("message")
    slow = debug.where((F.col("step_name") == "ERROR") & (F.col("created_at") > hour)).agg(
        F.count_if(msg.contains("timeout") | msg.contains("slow")).alias("slow_errors"))
    return (account_counts(users, as_of).crossJoin(recent.select(gap.alias("avg_gap_seconds"))).crossJoin(slow)
            .withColumn("slow_warning", F.col("slow_errors") > 10)
            .withColumn("gap_warning", F.col("avg_gap_seconds") > F.lit(1.0).cast("decimal(12,3)")))


def run_activity_monitor(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return activity_monitor(t.m_user, t.security_audit_logs, t.debug_log, as_of)


ACTIVITY_MONITOR_SQL = f"""
SELECT u.*, g.avg_gap_seconds, s.slow_errors, s.slow_errors > 10 AS slow_warning, g.avg_gap_seconds > 1.0 AS gap_warning
FROM ({USER_STATISTICS_SQL}) u,
 (SELECT CASE WHEN count(DISTINCT audit_id) < 2 THEN CAST(0 AS DECIMAL(12,3))
         ELSE CAST(round(CAST(epoch_us(max(timestamp)) - epoch_us(min(timestamp)) AS DECIMAL(38,10))
                         / 1000000 / (count(DISTINCT audit_id) - 1), 3) AS DECIMAL(12,3)) END AS avg_gap_seconds
  FROM security_audit_logs WHERE timestamp > TIMESTAMP '2026-12-31 22:59:59') g,
 (SELECT count(*) FILTER (WHERE message LIKE '%timeout%' OR message LIKE '%slow%') AS slow_errors
  FROM debug_log WHERE step_name = 'ERROR' AND created_at > TIMESTAMP '2026-12-31 22:59:59') s
"""


# ---------------------------------------------------------------- debug trace

def debug_statistics(debug: DataFrame) -> DataFrame:
    return debug.agg(
        F.count(F.lit(1)).alias("total_logs"),
        F.count_distinct("procedure_name").alias("procedures"),
        F.count_if(F.col("message").contains("ERROR")).alias("error_count"),
        F.count_if(F.col("step_name") == "ERROR").alias("error_steps"),
        F.max("created_at").alias("latest_log"))


def run_debug_statistics(spark: SparkSession, root: str) -> DataFrame:
    return debug_statistics(Tables(spark, root).debug_log)


DEBUG_STATISTICS_SQL = """
SELECT count(*) AS total_logs, count(DISTINCT procedure_name) AS procedures,
       count(*) FILTER (WHERE message LIKE '%ERROR%') AS error_count,
       count(*) FILTER (WHERE step_name = 'ERROR') AS error_steps, max(created_at) AS latest_log
FROM debug_log
"""


def debug_by_procedure(debug: DataFrame) -> DataFrame:
    per = debug.groupBy("procedure_name").agg(
        F.count(F.lit(1)).alias("log_count"),
        F.count_if(F.col("message").contains("ERROR")).alias("error_count"),
        F.min("created_at").alias("first_log"), F.max("created_at").alias("last_log"))
    return add_position(per, [F.col("log_count").desc(), F.col("procedure_name").asc_nulls_first()])


def run_debug_by_procedure(spark: SparkSession, root: str) -> DataFrame:
    return debug_by_procedure(Tables(spark, root).debug_log)


DEBUG_BY_PROCEDURE_SQL = """
SELECT *, row_number() OVER (ORDER BY log_count DESC, procedure_name ASC NULLS FIRST) AS position FROM (
  SELECT procedure_name, count(*) AS log_count, count(*) FILTER (WHERE message LIKE '%ERROR%') AS error_count,
         min(created_at) AS first_log, max(created_at) AS last_log
  FROM debug_log GROUP BY procedure_name) t
"""


def debug_by_step(debug: DataFrame) -> DataFrame:
    per = debug.where(F.col("step_name").isNotNull()).groupBy("step_name").agg(
        F.count(F.lit(1)).alias("step_count"))
    return add_position(per, [F.col("step_count").desc(), F.col("step_name").asc()])


def run_debug_by_step(spark: SparkSession, root: str) -> DataFrame:
    return debug_by_step(Tables(spark, root).debug_log)


DEBUG_BY_STEP_SQL = """
SELECT *, row_number() OVER (ORDER BY step_count DESC, step_name) AS position FROM (
  SELECT step_name, count(*) AS step_count FROM debug_log WHERE step_name IS NOT NULL GROUP BY step_name) t
"""


# ---------------------------------------------------------------- operations counts

def incident_counts(incidents: DataFrame) -> DataFrame:
    return incidents.agg(F.count(F.lit(1)).alias("total_incidents"),
                         F.count_if(F.col("status") == "active").alias("active_incidents"))


def run_incident_counts(spark: SparkSession, root: str) -> DataFrame:
    return incident_counts(Tables(spark, root).emergency_incidents)


INCIDENT_COUNTS_SQL = """
SELECT count(*) AS total_incidents, count(*) FILTER (WHERE status = 'active') AS active_incidents
FROM emergency_incidents
"""


def _one_count(df: DataFrame, name: str, condition=None) -> DataFrame:
    value = F.count(F.lit(1)) if condition is None else F.count_if(condition)
    return df.agg(value.alias("row_count")).select(F.lit(name).alias("label"), "row_count")


def system_metrics(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Four (name, value, unit, time) rows: live users, materials, open orders, active incidents."""
    parts = [
        _one_count(t.m_user, "active_users", F.col("deleted_at").isNull()),
        _one_count(t.logistics_materials, "total_materials"),
        _one_count(t.transportation_orders, "active_orders", F.col("status") == "pending"),
        _one_count(t.emergency_incidents, "active_incidents", F.col("status") == "active"),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.select(F.col("label").alias("metric_name"), F.col("row_count").cast("decimal(20,0)").alias("metric_value"),
                       F.lit("count").alias("metric_unit"), ts_lit(as_of).alias("recorded_at"))


def run_system_metrics(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return system_metrics(Tables(spark, root), as_of)


SYSTEM_METRICS_SQL = """
SELECT * , 'count' AS metric_unit, TIMESTAMP '2026-12-31 23:59:59' AS recorded_at FROM (
  SELECT 'active_users' AS metric_name, CAST(count(*) AS DECIMAL(20,0)) AS metric_value FROM m_user WHERE deleted_at IS NULL
  UNION ALL SELECT 'total_materials', count(*) FROM logistics_materials
  UNION ALL SELECT 'active_orders', count(*) FROM transportation_orders WHERE status = 'pending'
  UNION ALL SELECT 'active_incidents', count(*) FROM emergency_incidents WHERE status = 'active') t
"""


def table_counts(t: Tables) -> DataFrame:
    """Labelled row counts: one pass per table with conditional counts, then stacked."""
    users = t.m_user.agg(F.count(F.lit(1)).alias("users"),
                         F.count_if(F.col("deleted_at").isNull()).alias("live_users"))
    mats = t.logistics_materials.agg(F.count(F.lit(1)).alias("materials"),
                                     F.count_if(F.col("current_stock") <= 10).alias("low_stock_materials"))
    orders = t.transportation_orders.agg(F.count(F.lit(1)).alias("orders"),
                                         F.count_if(F.col("status") == "pending").alias("pending_orders"))
    incs = t.emergency_incidents.agg(F.count(F.lit(1)).alias("incidents"),
                                     F.count_if(F.col("status") == "active").alias("active_incidents"))
    audit = t.security_audit_logs.agg(F.count_distinct("audit_id").alias("audit_records"))
    debug = t.debug_log.agg(F.count(F.lit(1)).alias("debug_rows"))
    events = t.shipment_events.agg(F.count_distinct("event_id").alias("tracking_events"))
    reqs = t.access_requests.agg(F.count_distinct("request_id").alias("access_requests"))
    wide = users
    for part in (mats, orders, incs, audit, debug, events, reqs):
        wide = wide.crossJoin(part)
    labels = wide.columns
    return wide.unpivot([], labels, "label", "row_count").select("label", F.col("row_count").cast("long"))


def run_table_counts(spark: SparkSession, root: str) -> DataFrame:
    return table_counts(Tables(spark, root))


TABLE_COUNTS_SQL = """
SELECT 'users' AS label, count(*) AS row_count FROM m_user
UNION ALL SELECT 'live_users', count(*) FROM m_user WHERE deleted_at IS NULL
UNION ALL SELECT 'materials', count(*) FROM logistics_materials
UNION ALL SELECT 'low_stock_materials', count(*) FROM logistics_materials WHERE current_stock <= 10
UNION ALL SELECT 'orders', count(*) FROM transportation_orders
UNION ALL SELECT 'pending_orders', count(*) FROM transportation_orders WHERE status = 'pending'
UNION ALL SELECT 'incidents', count(*) FROM emergency_incidents
UNION ALL SELECT 'active_incidents', count(*) FROM emergency_incidents WHERE status = 'active'
UNION ALL SELECT 'audit_records', count(DISTINCT audit_id) FROM security_audit_logs
UNION ALL SELECT 'debug_rows', count(*) FROM debug_log
UNION ALL SELECT 'tracking_events', count(DISTINCT event_id) FROM shipment_events
UNION ALL SELECT 'access_requests', count(DISTINCT request_id) FROM access_requests
"""


def daily_report(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The one-row daily operations report for as_of's date."""
    day0 = day_start(as_of)
    day1 = day0 + timedelta(days=1)
    users = t.m_user.agg(F.count_if(F.col("deleted_at").isNull()).alias("total_users"))
    mats = t.logistics_materials.agg(F.count(F.lit(1)).alias("total_materials"),
                                     F.count_if(F.col("current_stock") <= 10).alias("low_stock_materials"))
    orders = t.transportation_orders.agg(F.count_if(F.col("status") == "pending").alias("active_orders"))
    incs = t.emergency_incidents.agg(F.count_if(F.col("status") == "active").alias("active_incidents"))
    sec = t.security_audit_logs.where(
        (F.col("timestamp") >= ts_lit(day0)) & (F.col("timestamp") < ts_lit(day1))
        & F.col("action_type").contains("SECURITY")).agg(F.count_distinct("audit_id").alias("security_alerts"))
    wide = users.crossJoin(mats).crossJoin(orders).crossJoin(incs).crossJoin(sec)
    return wide.select(F.lit(as_of.date().isoformat()).cast("date").alias("report_date"), "total_users",
                       "total_materials", "active_orders", "active_incidents", "low_stock_materials",
                       "security_alerts")


def run_daily_report(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, target: str | None = None,
                     run_id: str | None = None) -> DataFrame:
    """The report, added to the history table ``daily_reports`` on every run."""
    t = Tables(spark, root, target)
    report = daily_report(t, as_of)
    outcome = recorded_report(report, "GENERATE_DAILY_REPORT", "daily_reports", as_of)
    outcome.also_append("daily_reports", report.withColumn("created_at", ts_lit(as_of)))
    return committed(outcome, t, "daily_report", target, run_id)


DAILY_REPORT_SQL = """
SELECT DATE '2026-12-31' AS report_date,
  (SELECT count(*) FROM m_user WHERE deleted_at IS NULL) AS total_users,
  (SELECT count(*) FROM logistics_materials) AS total_materials,
  (SELECT count(*) FROM transportation_orders WHERE status = 'pending') AS active_orders,
  (SELECT count(*) FROM emergency_incidents WHERE status = 'active') AS active_incidents,
  (SELECT count(*) FROM logistics_materials WHERE current_stock <= 10) AS low_stock_materials,
  (SELECT count(DISTINCT audit_id) FROM security_audit_logs
    WHERE CAST(timestamp AS DATE) = DATE '2026-12-31' AND action_type LIKE '%SECURITY%') AS security_alerts
"""
