"""Audit-trail rows written by changing jobs.

Rows are built without ``audit_id``; the commit numbers them after the
largest id already in the trail, in the order of their ``_order`` column.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockade.functions.timefn import ts_lit
from stockade.outcome import Outcome

AUDIT_COLUMNS = ["user_id", "action_type", "table_name", "record_id", "old_values", "new_values",
                 "ip_address", "user_agent", "session_id", "security_level", "timestamp"]

# Actor of rows written by batch jobs: the batch service account.
BATCH_USER_ID = 1
BATCH_USER_NAME = "svc_batch"


def json_object(**fields: Column) -> Column:
    """JSON text of an object with exactly these keys; NULL values become JSON null."""
    return F.to_json(F.struct(*[c.alias(k) for k, c in fields.items()]), {"ignoreNullFields": "false"})


def audit_rows(df: DataFrame, *, action_type: str | Column, table_name: str | Column | None,
               record_id: Column | None, at: datetime | Column, order: Column,
               new_values: Column | None = None, old_values: Column | None = None,
               user_id: Column | int | None = BATCH_USER_ID, security_level: Column | str | None = None) -> DataFrame:
    """One audit row per row of ``df``; ``order`` fixes the numbering at commit."""

    def as_col(value, dtype):
        if value is None:
            return F.lit(None).cast(dtype)
        if isinstance(value, Column):
            return value.cast(dtype)
        return F.lit(value).cast(dtype)

    stamp = at if isinstance(at, Column) else ts_lit(at)
    return df.select(
        as_col(user_id, "long").alias("user_id"),
        as_col(action_type, "string").alias("action_type"),
        as_col(table_name, "string").alias("table_name"),
        as_col(record_id, "long").alias("record_id"),
        as_col(old_values, "string").alias("old_values"),
        as_col(new_values, "string").alias("new_values"),
        F.lit(None).cast("string").alias("ip_address"),
        F.lit(None).cast("string").alias("user_agent"),
        F.lit(None).cast("string").alias("session_id"),
        as_col(security_level, "string").alias("security_level"),
        stamp.cast("timestamp_ntz").alias("timestamp"),
        order.alias("_order"),
    )


def distinct_audit(audit: DataFrame) -> DataFrame:
    """One row per audit_id: redelivered copies are identical, so any one is the row."""
    return audit.dropDuplicates(["audit_id"])


def recorded_report(result: DataFrame, action_type: str, table_name: str | None, at: datetime) -> Outcome:
    """A report and the one audit row that records its run and how many rows it had."""
    size = result.agg(F.count(F.lit(1)).alias("rows"))
    audit = audit_rows(size, action_type=action_type, table_name=table_name, record_id=None, at=at, order=F.lit(0),
                       new_values=json_object(rows=F.col("rows")))
    return Outcome(result=result, appended={"security_audit_logs": audit})
