"""An incident's path from report to archive as one run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockade import DEFAULT_AS_OF
from stockade.operators.incidents import escalate_incidents, resolve_incidents, severe_incident_alerts
from stockade.operators.retention import supply_retention_steps
from stockade.sources import Tables


def incident_lifecycle(tables: Tables, as_of: datetime = DEFAULT_AS_OF, resolve_type: str = "fuel leak",
                       notes: str = "resolved by operator") -> DataFrame:
    """Severe-incident alerts, escalation, resolution of one type, then archiving, chained.

    One row per incident: whether it raised an emergency alert, its
    escalations and severity after escalation, and its status after
    resolution and after the archiving rule.
    """
    incidents = tables.emergency_incidents
    alerts = severe_incident_alerts(incidents, tables.security_levels).select("incident_id",
                                                                              F.lit(True).alias("alerted"))
    escalated = escalate_incidents(tables.security_audit_logs, incidents, as_of)
    after_esc = escalated.replaced["emergency_incidents"]
    counts = escalated.result.select("incident_id", "escalations")
    resolved = resolve_incidents(after_esc, resolve_type, notes, as_of).replaced["emergency_incidents"]
    _, archived, _ = supply_retention_steps(tables.security_audit_logs, resolved, as_of)
    return (archived.select("incident_id", "severity_level", F.col("status").alias("final_status"))
            .join(resolved.select("incident_id", F.col("status").alias("status_after_resolution")), "incident_id")
            .join(alerts, "incident_id", "left").join(counts, "incident_id", "left")
            .select("incident_id", F.coalesce("alerted", F.lit(False)).alias("alerted"),
                    F.coalesce("escalations", F.lit(0)).cast("long").alias("escalations"),
                    "severity_level", "status_after_resolution", "final_status"))


def run_incident_lifecycle(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return incident_lifecycle(Tables(spark, root), as_of)
