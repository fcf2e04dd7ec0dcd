"""Incident reports, severe-incident alerts, escalation and resolution."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockade import DEFAULT_AS_OF
from stockade.functions import add_position, first_reason, ts_lit
from stockade.functions.rules import is_empty
from stockade.operators.audit import audit_rows, json_object
from stockade.outcome import Outcome
from stockade.sources import Tables
from stockade.sources.commit import committed

CRITICAL, HIGH = 5, 4


def ingest_incidents(reports: DataFrame, users: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> Outcome:
    """Reports become ACTIVE incidents when type, location and severity are given and the reporter exists."""
    known = users.select(F.col("id").alias("reported_by"), F.lit(True).alias("_known"))
    rows = reports.join(known, "reported_by", "left")
    reason = first_reason(
        (is_empty(F.col("incident_type")) | is_empty(F.col("location")) | F.col("severity_level").isNull(),
         "MISSING_FIELD"),
        (F.col("reported_by").isNotNull() & F.col("_known").isNull(), "UNKNOWN_REPORTER"))
    decided = rows.withColumn("reason", reason)
    result = decided.select("incident_id", F.col("reason").isNull().alias("accepted"), "reason")
    good = decided.where(F.col("reason").isNull())
    incidents = good.select("incident_id", "incident_type", "location", "severity_level", "description",
                            "reported_by", F.lit("ACTIVE").alias("status"), ts_lit(as_of).alias("created_at"))
    audit = audit_rows(good, action_type="REPORT_EMERGENCY", table_name="emergency_incidents",
                       record_id=F.col("incident_id"), at=as_of, order=F.col("incident_id"),
                       user_id=F.col("reported_by"),
                       new_values=json_object(incident_type=F.col("incident_type"), location=F.col("location"),
                                              severity=F.col("severity_level")))
    return Outcome(result=result, appended={"incidents": incidents, "security_audit_logs": audit})


def run_ingest_incidents(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, target: str | None = None,
        run_id: str | None = None) -> DataFrame:
    t = Tables(spark, root, target)
    return committed(ingest_incidents(t.emergency_incidents, t.m_user, as_of), t, "ingest_incidents", target, run_id)


INGEST_INCIDENTS_SQL = """
SELECT incident_id, r IS NULL AS accepted, r AS reason FROM (
  SELECT i.incident_id, CASE
    WHEN coalesce(i.incident_type, '') = '' OR coalesce(i.location, '') = '' OR i.severity_level IS NULL THEN 'MISSING_FIELD'
    WHEN i.reported_by IS NOT NULL AND u.id IS NULL THEN 'UNKNOWN_REPORTER' END AS r
  FROM emergency_incidents i LEFT JOIN m_user u ON u.id = i.reported_by) t
"""


def top_level_name(levels: DataFrame) -> DataFrame:
    """One row: the name of the highest clearance level."""
    return levels.agg(F.max_by("level_name", "level_id").alias("_top_level"))


def ingest_graded_incidents(reports: DataFrame, levels: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> Outcome:
    """Graded reports (severity 1-5) get a unique code EI-<reported_at>-<new_id> and status 'active'.

    Accepted reports of severity 4 or more also get their EMERGENCY_ALERT audit row.
    """
    reason = first_reason(
        (F.col("severity_level").isNotNull() & ~F.col("severity_level").between(1, 5), "BAD_SEVERITY"),
        (F.col("incident_type").isNull() | F.col("location").isNull() | F.col("description").isNull(),
         "MISSING_FIELD"))
    decided = reports.withColumn("reason", reason)
    numbered = add_position(decided.where(F.col("reason").isNull()).select("incident_id"),
                            [F.col("incident_id").asc()], "new_id")
    code = F.concat(F.lit("EI-"), F.date_format("reported_at", "yyyyMMdd-HHmmss"), F.lit("-"),
                    F.col("new_id").cast("string"))
    joined = decided.join(numbered, "incident_id", "left").withColumn(
        "incident_code_new", F.when(F.col("new_id").isNotNull(), code))
    result = joined.select("incident_id", F.col("reason").isNull().alias("accepted"), "reason", "new_id",
                           F.col("incident_code_new").alias("incident_code"))
    good = joined.where(F.col("reason").isNull())
    incidents = good.select(F.col("new_id").alias("incident_id"), F.col("incident_code_new").alias("incident_code"),
                            "incident_type", "severity_level", "location", "description", "affected_materials",
                            "response_team", F.lit("active").alias("status"), "reported_by", "reported_at")
    secret = levels.where(F.col("level_id") == 3).agg(F.max("level_name").alias("_lvl"))
    audit = audit_rows(good.crossJoin(F.broadcast(secret)), action_type="REPORT_EMERGENCY",
                       table_name="emergency_incidents", record_id=F.col("new_id"), at=F.col("reported_at"),
                       order=F.col("new_id"), user_id=F.col("reported_by"), security_level=F.col("_lvl"),
                       new_values=json_object(incident_code=F.col("incident_code_new"),
                                              severity_level=F.col("severity_level")))
    outcome = Outcome(result=result, appended={"emergency_incidents": incidents, "security_audit_logs": audit})
    return outcome.also_append("security_audit_logs", severe_alert_audit(severe_incident_alerts(incidents, levels), as_of))


def run_ingest_graded_incidents(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, target: str | None = None,
        run_id: str | None = None) -> DataFrame:
    t = Tables(spark, root, target)
    return committed(ingest_graded_incidents(t.emergency_incidents, t.security_levels, as_of), t, "ingest_graded_incidents", target, run_id)


INGEST_GRADED_INCIDENTS_SQL = """
WITH d AS (SELECT incident_id, reported_at, CASE
    WHEN severity_level IS NOT NULL AND severity_level NOT BETWEEN 1 AND 5 THEN 'BAD_SEVERITY'
    WHEN incident_type IS NULL OR location IS NULL OR description IS NULL THEN 'MISSING_FIELD' END AS reason
  FROM emergency_incidents),
 n AS (SELECT incident_id, row_number() OVER (ORDER BY incident_id) AS new_id FROM d WHERE reason IS NULL)
SELECT d.incident_id, d.reason IS NULL AS accepted, d.reason, n.new_id,
       CASE WHEN n.new_id IS NOT NULL THEN 'EI-' || strftime(d.reported_at, '%Y%m%d-%H%M%S') || '-' || n.new_id END
         AS incident_code
FROM d LEFT JOIN n USING (incident_id)
"""


def severe_incident_alerts(incidents: DataFrame, levels: DataFrame) -> DataFrame:
    """An EMERGENCY_ALERT audit record at the top clearance for every incident of severity >= 4."""
    top = F.broadcast(top_level_name(levels))
    return incidents.where(F.col("severity_level") >= 4).crossJoin(top).select(
        "incident_id", F.lit("EMERGENCY_ALERT").alias("action_type"),
        F.lit("emergency_incidents").alias("table_name"), F.col("_top_level").alias("security_level"),
        "severity_level", "location")


def severe_alert_audit(alerts: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return audit_rows(alerts, action_type="EMERGENCY_ALERT", table_name="emergency_incidents",
                      record_id=F.col("incident_id"), at=as_of, order=F.col("incident_id"),
                      security_level=F.col("security_level"),
                      new_values=json_object(severity_level=F.col("severity_level"), location=F.col("location")))


def run_severe_incident_alerts(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, target: str | None = None,
        run_id: str | None = None) -> DataFrame:
    t = Tables(spark, root, target)
    alerts = severe_incident_alerts(t.emergency_incidents, t.security_levels)
    outcome = Outcome(result=alerts, appended={"security_audit_logs": severe_alert_audit(alerts, as_of)})
    return committed(outcome, t, "severe_incident_alerts", target, run_id)


SEVERE_INCIDENT_ALERTS_SQL = """
SELECT incident_id, 'EMERGENCY_ALERT' AS action_type, 'emergency_incidents' AS table_name,
       (SELECT level_name FROM security_levels ORDER BY level_id DESC LIMIT 1) AS security_level,
       severity_level, location
FROM emergency_incidents WHERE severity_level >= 4
"""


def escalation_requests(audit: DataFrame) -> DataFrame:
    return (audit.where(F.col("action_type") == "ESCALATE_EMERGENCY")
            .select("audit_id", F.col("record_id").alias("incident_id"), "user_id", "timestamp",
                    F.get_json_object("new_values", "$.escalation_level").try_cast("int").alias("level"))
            .dropDuplicates(["audit_id"]))


def escalate_incidents(audit: DataFrame, incidents: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> Outcome:
    """Level >= 2 sets severity 5 (critical), level 1 sets 4 (high), lower levels only record.

    The last request with level >= 1 decides: one ``max_by`` per incident.
    """
    reqs = escalation_requests(audit)
    known = incidents.select("incident_id")
    accepted = reqs.join(known, "incident_id", "left_semi")
    per = accepted.groupBy("incident_id").agg(
        F.count(F.lit(1)).alias("escalations"),
        F.max_by("level", F.when(F.col("level") >= 1, F.col("audit_id"))).alias("_lvl"))
    stored = incidents.select("incident_id", "severity_level")
    result = per.join(stored, "incident_id", "inner").select(
        "incident_id", "escalations",
        F.when(F.col("_lvl") >= 2, F.lit(CRITICAL)).when(F.col("_lvl") == 1, F.lit(HIGH))
        .otherwise(F.col("severity_level")).cast("int").alias("severity_level"))
    next_incidents = incidents.join(result.select("incident_id", F.col("severity_level").alias("_sev")),
                                    "incident_id", "left").withColumn(
        "severity_level", F.coalesce("_sev", "severity_level")).drop("_sev")
    escalations = accepted.select("audit_id", "incident_id", F.col("level").alias("escalation_level"),
                                  F.col("timestamp").alias("escalated_at"), F.col("user_id").alias("escalated_by"))
    audit_out = audit_rows(accepted, action_type="ESCALATE_EMERGENCY", table_name="emergency_incidents",
                           record_id=F.col("incident_id"), at=as_of, order=F.col("audit_id"),
                           user_id=F.col("user_id"), new_values=json_object(escalation_level=F.col("level")))
    return Outcome(result=result, replaced={"emergency_incidents": next_incidents},
                   appended={"emergency_escalations": escalations, "security_audit_logs": audit_out})


def run_escalate_incidents(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, target: str | None = None,
        run_id: str | None = None) -> DataFrame:
    t = Tables(spark, root, target)
    return committed(escalate_incidents(t.security_audit_logs, t.emergency_incidents, as_of), t, "escalate_incidents", target, run_id)


ESCALATE_INCIDENTS_SQL = """
WITH r AS (SELECT DISTINCT audit_id, record_id AS incident_id,
             TRY_CAST(CASE WHEN json_valid(new_values) THEN json_extract_string(new_values, '$.escalation_level') END
                      AS INTEGER) AS lvl
           FROM security_audit_logs WHERE action_type = 'ESCALATE_EMERGENCY'),
 a AS (SELECT r.* FROM r JOIN emergency_incidents i USING (incident_id)),
 g AS (SELECT incident_id, count(*) AS escalations, arg_max(lvl, audit_id) FILTER (WHERE lvl >= 1) AS last_lvl
       FROM a GROUP BY 1)
SELECT g.incident_id, g.escalations,
       CASE WHEN last_lvl >= 2 THEN 5 WHEN last_lvl = 1 THEN 4 ELSE i.severity_level END AS severity_level
FROM g JOIN emergency_incidents i USING (incident_id)
"""


def resolve_incidents(incidents: DataFrame, incident_type: str = "fuel leak",
                      notes: str = "resolved by operator", as_of: datetime = DEFAULT_AS_OF) -> Outcome:
    hit = F.col("incident_type") == F.lit(incident_type)
    next_incidents = (incidents
                      .withColumn("status", F.when(hit, F.lit("resolved")).otherwise(F.col("status")))
                      .withColumn("resolved_at", F.when(hit, ts_lit(as_of)).otherwise(F.col("resolved_at")))
                      .withColumn("resolution_notes", F.when(hit, F.lit(notes)).otherwise(F.col("resolution_notes"))))
    result = next_incidents.where(hit).select("incident_id", "status", "resolved_at", "resolution_notes")
    return Outcome(result=result, replaced={"emergency_incidents": next_incidents})


def run_resolve_incidents(spark: SparkSession, root: str, incident_type: str = "fuel leak",
                          notes: str = "resolved by operator", as_of: datetime = DEFAULT_AS_OF, target: str | None = None,
        run_id: str | None = None) -> DataFrame:
    t = Tables(spark, root, target)
    return committed(resolve_incidents(t.emergency_incidents, incident_type, notes, as_of), t, "resolve_incidents", target, run_id)


RESOLVE_INCIDENTS_SQL = """
SELECT incident_id, 'resolved' AS status, TIMESTAMP '2026-12-31 23:59:59' AS resolved_at,
       'resolved by operator' AS resolution_notes
FROM emergency_incidents WHERE incident_type = 'fuel leak'
"""
