"""The streaming jobs.

Each ``run_stream_*`` function starts its query over the folder's tables,
runs it until all available input is processed (``availableNow``) and
returns the job's current result.  Pass ``work`` to keep the checkpoint and
sink in a known folder; running again with the same ``work`` resumes from
the checkpoint instead of starting over.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockade import DEFAULT_AS_OF
from stockade.operators.access import BURST_MIN_DENIALS, BURST_WINDOW
from stockade.operators.allocation import allocate_stock
from stockade.operators.material_feed import apply_material_changes
from stockade.sources import Tables
from stockade.sources.commit import commit_outcome
from stockade.streaming.runner import append_once, latest_versions, run_available, stream_table, versioned_sink, work_dir, written
from stockade.streaming.windows import ClosingWindows

# How long after its end a window is kept open for rows that arrive out of order.
STOCK_LATENESS = "2 days"
AUDIT_LATENESS = "4 days"
ACCESS_LATENESS = "1 day"


# ---------------------------------------------------------------- low stock

LOW_STOCK_COLUMNS = "material_code string, window_start timestamp_ntz, first_low_at timestamp_ntz, min_stock int"


def low_stock_windows(threshold: int = 10, delay: str = "1 hour", lateness: str = STOCK_LATENESS) -> ClosingWindows:
    """Low readings per (code, window of length ``delay``): first low time and lowest stock.

    Readings above ``threshold`` are carried as rows without a low time, so that late ones are kept too.
    """
    low = F.col("current_stock") <= threshold

    def readings(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("action").isin("CREATE", "UPDATE") & F.col("material_code").isNotNull()
                          & F.col("current_stock").isNotNull()).select(
            "material_code", "window_start", "window_end", F.when(low, F.col("requested_at")).alias("first_low_at"),
            F.col("current_stock").alias("min_stock"), "_clock")

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("material_code", "window_start", "window_end").agg(
            F.min("first_low_at").alias("first_low_at"), F.min("min_stock").alias("min_stock"))

    return ClosingWindows("requested_at", delay, lateness, readings, merge,
                          lambda rows: rows.where(F.col("first_low_at").isNotNull()).drop("window_end"), arrival="seq")


def _low_stock(spark: SparkSession, root: str, windows: ClosingWindows, work: str | None, files_per_batch: int | None) -> str:
    base = work_dir(spark, "low_stock", work)
    changes = stream_table(spark, root, "material_changes", files_per_batch)
    run_available(changes.writeStream.foreachBatch(windows.sink(base)), f"{base}/checkpoint")
    return base


def run_stream_low_stock(spark: SparkSession, root: str, threshold: int = 10, delay: str = "1 hour",
                         work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """All low windows so far; ``<work>/alerts`` gets each of them once, after it closes."""
    windows = low_stock_windows(threshold, delay)
    return windows.so_far(spark, _low_stock(spark, root, windows, work, files_per_batch), LOW_STOCK_COLUMNS)


def run_stream_low_stock_append(spark: SparkSession, root: str, threshold: int = 10, delay: str = "1 hour",
                                lateness: str = STOCK_LATENESS, work: str | None = None,
                                files_per_batch: int | None = None) -> DataFrame:
    """The alerts of closed windows only; readings that came after the close are in ``<work>/late``."""
    windows = low_stock_windows(threshold, delay, lateness)
    return windows.alerts(spark, _low_stock(spark, root, windows, work, files_per_batch), LOW_STOCK_COLUMNS)


STREAM_LOW_STOCK_APPEND_SQL = """
WITH arrived AS (SELECT *, max(requested_at) OVER (ORDER BY seq) AS clock FROM material_changes)
SELECT material_code, time_bucket(INTERVAL 1 HOUR, requested_at) AS window_start, min(requested_at) AS first_low_at,
       min(current_stock) AS min_stock
FROM arrived
WHERE action IN ('CREATE', 'UPDATE') AND material_code IS NOT NULL AND current_stock <= 10
  AND clock < time_bucket(INTERVAL 1 HOUR, requested_at) + INTERVAL 49 HOUR
GROUP BY 1, 2
HAVING time_bucket(INTERVAL 1 HOUR, min(requested_at)) + INTERVAL 49 HOUR <= (SELECT max(requested_at) FROM material_changes)
"""


STREAM_LOW_STOCK_SQL = """
SELECT material_code, time_bucket(INTERVAL 1 HOUR, requested_at) AS window_start, min(requested_at) AS first_low_at,
       min(current_stock) AS min_stock
FROM material_changes
WHERE action IN ('CREATE', 'UPDATE') AND material_code IS NOT NULL AND current_stock <= 10
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- shipment status

def shipment_status_stream(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Current status per order: the kept event with the latest created_at (ties: larger event_id).

    An event counts however late it arrives, so no watermark ends the state: it
    holds one row per order and the ids of the events seen.  Events for unknown
    orders are dropped by a stream-static semi join.
    """
    kept = (events.where(F.col("status").isNotNull()).dropDuplicates(["event_id"])
            .join(orders.select("order_id"), "order_id", "left_semi"))
    return kept.groupBy("order_id").agg(F.max(F.struct("created_at", "event_id", "status")).alias("_l"),
                                        F.count(F.lit(1)).alias("events")).select(
        "order_id", F.col("_l.status").alias("status"), F.col("_l.created_at").alias("status_at"), "events")


def run_stream_shipment_status(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    base = work_dir(spark, "shipment_status", work)
    t = Tables(spark, root)
    agg = shipment_status_stream(stream_table(spark, root, "shipment_events"), t.transportation_orders)
    run_available(agg.writeStream.outputMode("update").foreachBatch(versioned_sink(f"{base}/sink")),
                  f"{base}/checkpoint")
    return latest_versions(spark, f"{base}/sink", ["order_id"],
                           "order_id bigint, status string, status_at timestamp_ntz, events bigint")


STREAM_SHIPMENT_STATUS_SQL = """
WITH e AS (SELECT DISTINCT e.* FROM shipment_events e JOIN transportation_orders o USING (order_id)
           WHERE e.status IS NOT NULL)
SELECT order_id, arg_max(status, (created_at, event_id)) AS status, max(created_at) AS status_at, count(*) AS events
FROM e GROUP BY order_id
"""


# ---------------------------------------------------------------- severe incidents

def severe_incidents_stream(incidents: DataFrame) -> DataFrame:
    return incidents.where(F.col("severity_level") >= 4).select(
        "incident_id", "severity_level", "location", "reported_at", F.lit("EMERGENCY_ALERT").alias("action_type"))


def run_stream_severe_incidents(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stateless filter appended to a Parquet sink; the file sink's log makes a restart exactly-once."""
    base = work_dir(spark, "severe_incidents", work)
    alerts = severe_incidents_stream(stream_table(spark, root, "emergency_incidents"))
    run_available(alerts.writeStream.outputMode("append").format("parquet").option("path", f"{base}/sink"),
                  f"{base}/checkpoint")
    return spark.read.schema(alerts.schema).parquet(f"{base}/sink")


STREAM_SEVERE_INCIDENTS_SQL = """
SELECT incident_id, severity_level, location, reported_at, 'EMERGENCY_ALERT' AS action_type
FROM emergency_incidents WHERE severity_level >= 4
"""


# ---------------------------------------------------------------- access

def access_decisions(requests: DataFrame, users: DataFrame) -> DataFrame:
    """The requests with their decision against the live accounts."""
    live = users.where(F.col("deleted_at").isNull()).select(
        F.col("id").alias("user_id"), F.col("security_level").alias("user_level"), F.lit(True).alias("_live"))
    logged = F.coalesce(F.col("_live"), F.lit(False)) & F.col("user_level").isNotNull() \
        & F.col("required_level").isNotNull()
    return requests.join(live, "user_id", "left").withColumn("logged", logged).withColumn(
        "granted", F.coalesce(F.col("user_level") >= F.col("required_level"), F.lit(False))).drop("_live")


def run_stream_access_log(spark: SparkSession, root: str, work: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """One decision per request_id; a copy adds none, however late it arrives."""
    base = work_dir(spark, "access_log", work)
    users = Tables(spark, root).m_user
    requests = stream_table(spark, root, "access_requests", files_per_batch)
    log = append_once(f"{base}/decisions", "request_id", "requested_at", "month", lambda rows: access_decisions(rows, users))
    run_available(requests.writeStream.foreachBatch(log), f"{base}/checkpoint")
    columns = "request_id bigint, user_id bigint, user_level int, granted boolean, logged boolean"
    return written(spark, f"{base}/decisions", columns).select("request_id", "user_id", "user_level", "granted", "logged")


def run_stream_denial_bursts(spark: SparkSession, root: str, window: str = BURST_WINDOW,
                             min_denials: int = BURST_MIN_DENIALS, work: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """All bursts so far; ``<work>/alerts`` gets each of them once, after its window closes."""
    base = work_dir(spark, "denial_bursts", work)
    users = Tables(spark, root).m_user

    def denied(rows: DataFrame) -> DataFrame:
        return access_decisions(rows.where(F.col("user_id").isNotNull()), users).where(~F.col("granted")).select(
            "request_id", "user_id", "window_start", "window_end", "_clock")

    def bursts(rows: DataFrame) -> DataFrame:
        return rows.groupBy("user_id", "window_start", "window_end").agg(F.count(F.lit(1)).alias("denials")).where(
            F.col("denials") >= min_denials)

    windows = ClosingWindows("requested_at", window, ACCESS_LATENESS, denied, lambda rows: rows.dropDuplicates(["request_id"]), bursts)
    requests = stream_table(spark, root, "access_requests", files_per_batch)
    run_available(requests.writeStream.foreachBatch(windows.sink(base)), f"{base}/checkpoint")
    return windows.so_far(spark, base, "user_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, denials bigint")


# ---------------------------------------------------------------- audit trail

def security_related():
    """Action types counted as security actions."""
    return F.col("action_type").contains("SECURITY") | (F.col("action_type") == "ACCESS_DENIED")


def run_stream_security_actions(spark: SparkSession, root: str, work: str | None = None,
                                files_per_batch: int | None = None) -> DataFrame:
    """Hourly counts of security-related audit actions, each audit_id once; ``<work>/alerts`` gets each hour once it closes."""
    base = work_dir(spark, "security_actions", work)

    def actions(rows: DataFrame) -> DataFrame:
        return rows.where(security_related()).select("audit_id", "action_type", "user_id", "window_start", "window_end", "_clock")

    def counts(rows: DataFrame) -> DataFrame:
        return rows.groupBy("window_start", "action_type").agg(
            F.count(F.lit(1)).alias("actions"), F.count_distinct("user_id").alias("users"))

    hours = ClosingWindows("timestamp", "1 hour", AUDIT_LATENESS, actions, lambda rows: rows.dropDuplicates(["audit_id"]), counts)
    audit = stream_table(spark, root, "security_audit_logs", files_per_batch)
    run_available(audit.writeStream.foreachBatch(hours.sink(base)), f"{base}/checkpoint")
    return hours.so_far(spark, base, "window_start timestamp_ntz, action_type string, actions bigint, users bigint")


STREAM_SECURITY_ACTIONS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, timestamp) AS window_start, action_type, count(*) AS actions,
       count(DISTINCT user_id) AS users
FROM (SELECT DISTINCT * FROM security_audit_logs) a
WHERE timestamp IS NOT NULL AND (action_type LIKE '%SECURITY%' OR action_type = 'ACCESS_DENIED')
GROUP BY 1, 2
"""


def run_stream_audit_dedup(spark: SparkSession, root: str, work: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """A clean audit table with one row per audit_id, partitioned by date; a copy adds none, however late it arrives."""
    base = work_dir(spark, "audit_dedup", work)
    audit = stream_table(spark, root, "security_audit_logs", files_per_batch)
    run_available(audit.writeStream.foreachBatch(append_once(f"{base}/clean", "audit_id", "timestamp")), f"{base}/checkpoint")
    return written(spark, f"{base}/clean", audit.schema).select(*audit.columns)


STREAM_AUDIT_DEDUP_SQL = "SELECT DISTINCT * FROM security_audit_logs"


# ---------------------------------------------------------------- feeds with carried state

def committed_before(spark: SparkSession, commits: str, name: str, batch_id: int) -> DataFrame:
    """The rows that all batches before ``batch_id`` committed as ``name``."""
    return (spark.read.option("basePath", commits).parquet(f"{commits}/batch_id=*/{name}")
            .where(F.col("batch_id") < batch_id).drop("batch_id"))


def tables_before(t: Tables, commits: str, batch_id: int) -> Tables:
    """The tables as the batches before ``batch_id`` left them: their stock master, and logs with their rows.

    A batch never reads what it wrote itself, so one that is replayed after a failure decides the same.
    """
    if batch_id == 0:
        return t
    stock = t.spark.read.schema(t.logistics_materials.schema).parquet(
        f"{commits}/batch_id={batch_id - 1}/logistics_materials")
    audit = committed_before(t.spark, commits, "security_audit_logs__appended", batch_id)
    return t.with_table("logistics_materials", stock).with_table(
        "security_audit_logs", t.security_audit_logs.unionByName(audit, allowMissingColumns=True))


def run_stream_stock_allocation(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                                files_per_batch: int | None = None, work: str | None = None) -> DataFrame:
    """Allocation per micro-batch, carrying each material's remaining stock to the next batch.

    Each batch is allocated with the batch rules against the stock the
    previous batch left, and committed with its orders, audit rows and rejects;
    order ids continue after the largest id so far.  Batches must arrive in seq
    order, as an ordered source (a log or numbered files) delivers them.
    """
    base = work_dir(spark, "stock_allocation", work)
    commits = f"{base}/commits"
    t = Tables(spark, root)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        now = tables_before(t, commits, batch_id)
        if batch_id > 0:
            now = now.with_table("transportation_orders", t.transportation_orders.unionByName(
                committed_before(spark, commits, "transportation_orders__appended", batch_id), allowMissingColumns=True))
        commit_outcome(allocate_stock(now, as_of, requests=batch), now, commits, f"batch_id={batch_id}")

    src = stream_table(spark, root, "order_requests", files_per_batch)
    run_available(src.writeStream.foreachBatch(per_batch), f"{base}/checkpoint")
    return spark.read.parquet(f"{commits}/batch_id=*/_result")


def run_stream_material_feed(spark: SparkSession, root: str, files_per_batch: int | None = None,
                             work: str | None = None) -> DataFrame:
    """The change feed per micro-batch against the stock master the previous batch left.

    New rows are numbered after the largest id ever given, also when that row was deleted since.
    """
    base = work_dir(spark, "material_feed", work)
    commits = f"{base}/commits"
    t = Tables(spark, root)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        now = tables_before(t, commits, batch_id)
        given = t.logistics_materials.select("material_id")
        if batch_id > 0:
            given = given.unionByName(committed_before(spark, commits, "_result", batch_id).select("material_id"))
        last_id = given.agg(F.coalesce(F.max("material_id"), F.lit(0))).first()[0]
        commit_outcome(apply_material_changes(now, changes=batch, last_id=last_id), now, commits, f"batch_id={batch_id}")

    src = stream_table(spark, root, "material_changes", files_per_batch)
    run_available(src.writeStream.foreachBatch(per_batch), f"{base}/checkpoint")
    return spark.read.parquet(f"{commits}/batch_id=*/_result")
