"""Access decisions by clearance level and the security alerts derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockade.outcome import Outcome
from stockade.sources import Tables
from stockade.sources.commit import committed

BURST_WINDOW = "10 minutes"
BURST_MIN_DENIALS = 5


def decide_access(requests: DataFrame, users: DataFrame) -> DataFrame:
    """One decision per request_id.

    The user is the live (not soft-deleted) account with that id.  Granted
    when its level >= the required level; an unknown user or a NULL level is
    denied and not logged.  Decisions are independent, so this is one join.
    """
    once = requests.dropDuplicates(["request_id"])
    live = users.where(F.col("deleted_at").isNull()).select(
        F.col("id").alias("user_id"), F.col("security_level").alias("user_level"), F.lit(True).alias("_live"))
    joined = once.join(live, "user_id", "left")
    logged = F.coalesce(F.col("_live"), F.lit(False)) & F.col("user_level").isNotNull() \
        & F.col("required_level").isNotNull()
    granted = F.coalesce(F.col("user_level") >= F.col("required_level"), F.lit(False))
    return joined.select("request_id", "user_id", "action", "required_level", "requested_at", "user_level",
                         granted.alias("granted"), logged.alias("logged"))


def check_access(requests: DataFrame, users: DataFrame) -> Outcome:
    decided = decide_access(requests, users)
    result = decided.select("request_id", "user_id", "user_level", "granted", "logged")
    log = decided.where("logged").select("request_id", "user_id", "action", "required_level", "user_level",
                                         F.col("granted").alias("access_granted"),
                                         F.col("requested_at").alias("created_at"))
    return Outcome(result=result, appended={"access_log": log})


def run_check_access(spark: SparkSession, root: str, target: str | None = None,
        run_id: str | None = None) -> DataFrame:
    t = Tables(spark, root, target)
    return committed(check_access(t.access_requests, t.m_user), t, "check_access", target, run_id)


CHECK_ACCESS_SQL = """
SELECT r.request_id, r.user_id, u.security_level AS user_level,
       coalesce(u.security_level >= r.required_level, false) AS granted,
       u.id IS NOT NULL AND u.security_level IS NOT NULL AND r.required_level IS NOT NULL AS logged
FROM (SELECT DISTINCT * FROM access_requests) r
LEFT JOIN m_user u ON u.id = r.user_id AND u.deleted_at IS NULL
"""


def denial_bursts(decided: DataFrame, window: str = BURST_WINDOW, min_denials: int = BURST_MIN_DENIALS) -> DataFrame:
    """Users with at least ``min_denials`` denied requests in one fixed window.

    Aggregates per (user, window); the busiest prober is split over windows
    and combined map-side before the shuffle.
    """
    denied = decided.where(~F.col("granted") & F.col("user_id").isNotNull())
    per = denied.groupBy("user_id", F.window("requested_at", window).alias("w")).agg(
        F.count(F.lit(1)).alias("denials"))
    return per.where(F.col("denials") >= min_denials).select(
        "user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "denials")


def build_security_alerts(requests: DataFrame, users: DataFrame, incidents: DataFrame) -> DataFrame:
    bursts = denial_bursts(decide_access(requests, users)).select(
        F.lit("DENIAL_BURST").alias("alert_type"), F.col("user_id").alias("ref_id"),
        F.col("window_end").alias("created_at"), F.lit("ACTIVE").alias("status"))
    reported = incidents.where(F.col("incident_type") == "SECURITY_ALERT").select(
        F.lit("INCIDENT").alias("alert_type"), F.col("incident_id").alias("ref_id"),
        F.col("reported_at").alias("created_at"),
        F.when(F.col("status") == "active", F.lit("ACTIVE")).otherwise(F.lit("RESOLVED")).alias("status"))
    return bursts.unionByName(reported)


def run_build_security_alerts(spark: SparkSession, root: str, target: str | None = None, run_id: str | None = None) -> DataFrame:
    """The alerts, which replace the table ``security_alerts``."""
    t = Tables(spark, root, target)
    alerts = build_security_alerts(t.access_requests, t.m_user, t.emergency_incidents)
    return committed(Outcome(result=alerts, replaced={"security_alerts": alerts}), t, "build_security_alerts", target, run_id)


DENIAL_BURSTS_SQL = """
WITH d AS (
  SELECT r.request_id, r.user_id, r.requested_at
  FROM (SELECT DISTINCT * FROM access_requests) r
  LEFT JOIN m_user u ON u.id = r.user_id AND u.deleted_at IS NULL
  WHERE r.user_id IS NOT NULL AND NOT coalesce(u.security_level >= r.required_level, false))
SELECT user_id, time_bucket(INTERVAL 10 MINUTE, requested_at) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, requested_at) + INTERVAL 10 MINUTE AS window_end, count(*) AS denials
FROM d GROUP BY 1, 2 HAVING count(*) >= 5
"""

BUILD_SECURITY_ALERTS_SQL = f"""
SELECT 'DENIAL_BURST' AS alert_type, user_id AS ref_id, window_end AS created_at, 'ACTIVE' AS status
FROM ({DENIAL_BURSTS_SQL}) b
UNION ALL
SELECT 'INCIDENT', incident_id, reported_at, CASE WHEN status = 'active' THEN 'ACTIVE' ELSE 'RESOLVED' END
FROM emergency_incidents WHERE incident_type = 'SECURITY_ALERT'
"""
