"""Route efficiency report over transport orders."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockade import DEFAULT_AS_OF
from stockade.functions import add_position, ratio_half_up, ts_lit
from stockade.sources import Tables


def date_range(as_of: datetime, start: date | None, end: date | None) -> tuple[datetime, datetime]:
    """Half-open timestamp bounds of the inclusive day range [start, end].

    Defaults: as_of's date minus 30 days to as_of's date.  A half-open range
    on the raw timestamp (instead of casting it to a date) keeps the filter
    pushable into the Parquet scan.
    """
    end = end or as_of.date()
    start = start or (as_of.date() - timedelta(days=30))
    return datetime.combine(start, time()), datetime.combine(end + timedelta(days=1), time())


def route_efficiency(orders: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                     start: date | None = None, end: date | None = None) -> DataFrame:
    """Per exact (origin, destination): orders, quantity, mean priority, completion rate.

    Orders count when created_at's date lies in [start, end].  avg_priority is
    the mean of non-NULL priorities and completion_rate is 100 * orders with
    status exactly 'completed' / orders, both rounded half up to 2 places.
    The aggregate is partial per partition before the shuffle on the route.
    """
    lo, hi = date_range(as_of, start, end)
    picked = orders.where((F.col("created_at") >= ts_lit(lo)) & (F.col("created_at") < ts_lit(hi)))
    per_route = picked.groupBy("origin_location", "destination_location").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum("priority_level").cast("long").alias("_psum"),
        F.count("priority_level").alias("_pcnt"),
        F.count_if(F.col("status") == F.lit("completed")).alias("_done"),
    )
    report = per_route.select(
        "origin_location", "destination_location", "total_orders", "total_quantity",
        ratio_half_up(F.col("_psum"), F.col("_pcnt"), 2, 10).alias("avg_priority"),
        ratio_half_up(F.col("_done") * 100, F.col("total_orders"), 2, 5).alias("completion_rate"),
    )
    order = [F.col("total_orders").desc(), F.col("origin_location").asc_nulls_first(),
             F.col("destination_location").asc_nulls_first()]
    return add_position(report, order)


def run_route_efficiency(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                         start: date | None = None, end: date | None = None) -> DataFrame:
    return route_efficiency(Tables(spark, root).transportation_orders, as_of, start, end)


# DuckDB statement of the report over the same tables, used as a test oracle.
ROUTE_EFFICIENCY_SQL = """
SELECT origin_location, destination_location, total_orders, total_quantity, avg_priority, completion_rate,
       row_number() OVER (ORDER BY total_orders DESC, origin_location ASC NULLS FIRST,
                                   destination_location ASC NULLS FIRST) AS position
FROM (
  SELECT origin_location, destination_location, count(*) AS total_orders,
         CAST(sum(quantity) AS BIGINT) AS total_quantity,
         CAST(round(CAST(avg(priority_level) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS avg_priority,
         CAST(round(CAST(100.0 * count(*) FILTER (WHERE status = 'completed') AS DECIMAL(38,10)) / count(*), 2)
              AS DECIMAL(5,2)) AS completion_rate
  FROM transportation_orders
  WHERE CAST(created_at AS DATE) BETWEEN DATE '2026-12-01' AND DATE '2026-12-31'
  GROUP BY origin_location, destination_location
) t
"""
