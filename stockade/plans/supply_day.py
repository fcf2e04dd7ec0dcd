"""A day's supply work in one run: allocation, tracking, stock alerts and the daily report.

Each step is a commit of its own in the log of ``target`` and reads the tables as the step before left them.  The log is
also the run's journal: a run that stopped is started again with the same ``run_id`` and goes on with its first unfinished step.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockade import DEFAULT_AS_OF
from stockade.operators.allocation import run_allocate_stock
from stockade.operators.orders import run_apply_shipment_events
from stockade.operators.reports import run_daily_report
from stockade.operators.stock import run_low_stock_alerts
from stockade.session import ensure_checkpoint_dir
from stockade.sources import Tables
from stockade.sources.log import TableLog

OPEN_STATUSES = ["pending", "PENDING", "IN_TRANSIT"]


def day_summary(before: DataFrame, after: DataFrame, requests: DataFrame, decisions: DataFrame, alerts: DataFrame,
                orders: DataFrame) -> DataFrame:
    """One row per material: stock before and after, what was allocated and refused, and its open orders."""
    asked = decisions.join(requests.select("seq", "quantity"), "seq").groupBy("material_id").agg(
        F.sum(F.when(F.col("accepted"), F.col("quantity"))).alias("allocated"),
        F.count_if(F.col("reason") == "INSUFFICIENT_STOCK").alias("refused"))
    still_open = orders.where(F.col("status").isin(OPEN_STATUSES)).groupBy("material_id").agg(F.count(F.lit(1)).alias("open_orders"))
    stock = F.col("current_stock")
    status = (F.when(stock <= F.col("min_stock_level"), "LOW").when(stock >= F.col("max_stock_level"), "OVER").otherwise("NORMAL"))
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    return (after.join(before.select("material_id", F.col("current_stock").alias("opening_stock")), "material_id")
            .join(asked, "material_id", "left").join(still_open, "material_id", "left")
            .join(alerts.select("material_id", F.lit(True).alias("_alert")), "material_id", "left")
            .select("material_id", "opening_stock", count("allocated"), count("refused"), stock.alias("closing_stock"),
                    status.alias("stock_status"), F.coalesce("_alert", F.lit(False)).alias("low_alert"), count("open_orders")))


def run_supply_day(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, target: str | None = None,
                   run_id: str = "day") -> DataFrame:
    """Run the day's unfinished steps and return its summary.  Without a target the day is committed to a fresh folder."""
    target = target or f"{ensure_checkpoint_dir(spark)}/commits/supply_day/{uuid.uuid4().hex}"
    allocation, tracking, alerts, report = (f"{run_id}-{step}" for step in ("allocation", "tracking", "alerts", "report"))
    steps = {
        allocation: lambda: run_allocate_stock(spark, root, as_of, target=target, run_id=allocation),
        tracking: lambda: run_apply_shipment_events(spark, root, target=target, run_id=tracking),
        alerts: lambda: run_low_stock_alerts(spark, root, as_of=as_of, target=target, run_id=alerts),
        report: lambda: run_daily_report(spark, root, as_of, target=target, run_id=report),
    }
    done = TableLog(spark, target)
    for step, run in steps.items():
        if not done.has(step):
            run()
    start, tracked = Tables(spark, root, target, before=allocation), Tables(spark, root, target, before=alerts)
    return day_summary(start.logistics_materials, tracked.logistics_materials, start.order_requests,
                       spark.read.parquet(f"{target}/{allocation}/_result"), spark.read.parquet(f"{target}/{alerts}/_result"),
                       tracked.transportation_orders)
