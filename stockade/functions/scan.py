"""Running values per key that stay parallel when one key holds most rows.

``Window.partitionBy(key)`` gives each key to one task, so a key holding a
third of the table is processed by one core.  These scans range-partition
the rows by (key, order) instead; Spark's sampled range bounds split a hot
key over many partitions.  Each partition computes its local running value,
and one small table with a row per partition (the key its last rows belong
to and their partial result) carries the value across partition borders.
Only that table, bounded by the number of partitions, is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockade.session import ensure_checkpoint_dir

PID = "_scan_pid"


def in_ranges(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The rows in ranges of (``key``, ``order``), with the number of their range as ``PID``.

    Any part of these rows can be scanned by ``running_sum`` and ``running_min`` without sorting the table again.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cols = [F.col(key).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in order]
    # Checkpointed so the partition of every row is fixed for the passes below.
    return df.orderBy(*cols).withColumn(PID, F.spark_partition_id()).checkpoint(eager=True)


def _borders(ranged: DataFrame, key: str, order: list[str], partial: Column) -> DataFrame:
    """Per partition: its first key, its last key and ``partial`` over the last key's rows."""
    per_key = ranged.groupBy(PID, F.col(key).alias("k")).agg(partial.alias("part"))
    ends = per_key.groupBy(PID).agg(F.min(F.struct("k")).alias("first"), F.max(F.struct("k", "part")).alias("last"))
    return ends.select(PID, F.col("first.k").alias("first_key"), F.col("last.k").alias("last_key"), "last.part")


def _carried(borders: DataFrame, combine: Column) -> DataFrame:
    """Per partition: its first key and, as ``_in``, ``combine`` over that key's parts in earlier partitions.

    Rows are sorted by key, so a key that reaches into a partition also ends the one before it.
    """
    along = Window.orderBy(PID)  # one row per partition
    so_far = borders.withColumn("_so_far", combine.over(Window.partitionBy("last_key").orderBy(PID)))
    reaches = F.lag("last_key").over(along).eqNullSafe(F.col("first_key"))
    return so_far.select(PID, "first_key", F.when(reaches, F.lag("_so_far").over(along)).alias("_in"))


def running_sum(ranged: DataFrame, key: str, order: list[str], value: str, name: str, inclusive: bool = True) -> DataFrame:
    """As ``running_sum_by_key``, over rows that ``in_ranges`` has put in order; they keep their ``PID``."""
    frame_end = Window.currentRow if inclusive else -1
    local_w = (Window.partitionBy(PID, key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
               .rowsBetween(Window.unboundedPreceding, frame_end))
    borders = _borders(ranged, key, order, F.sum(value))
    incoming = _carried(borders, F.sum("part"))
    out = ranged.join(F.broadcast(incoming), PID, "left")
    carried = F.when(F.col(key).eqNullSafe(F.col("first_key")), F.coalesce(F.col("_in"), F.lit(0))).otherwise(0)
    local = F.coalesce(F.sum(value).over(local_w), F.lit(0))
    return out.withColumn(name, local + carried).drop("first_key", "_in")


def running_min(ranged: DataFrame, key: str, order: list[str], value: str, name: str) -> DataFrame:
    """``name`` = the smallest ``value`` among the rows of the same key up to this one, over rows from ``in_ranges``."""
    local_w = (Window.partitionBy(PID, key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    incoming = _carried(_borders(ranged, key, order, F.min(value)), F.min("part"))
    carried = F.when(F.col(key).eqNullSafe(F.col("first_key")), F.col("_in"))
    return (ranged.join(F.broadcast(incoming), PID, "left")
            .withColumn(name, F.least(F.min(value).over(local_w), carried)).drop("first_key", "_in"))


def running_sum_by_key(df: DataFrame, key: str, order: list[str], value: str, name: str,
                       inclusive: bool = True) -> DataFrame:
    """``name`` = sum of ``value`` over the rows of the same key up to this row
    (``inclusive``) or strictly before it, in ``order``."""
    return running_sum(in_ranges(df, key, order), key, order, value, name, inclusive).drop(PID)


def previous_value_by_key(df: DataFrame, key: str, order: list[str], value: str, name: str) -> DataFrame:
    """``name`` = the last non-NULL ``value`` among earlier rows of the same key.

    Wrap a nullable value in a struct to get the plain previous row instead.
    """
    ranged = in_ranges(df, key, order)
    sort = [F.col(c).asc_nulls_first() for c in order]
    local_w = Window.partitionBy(PID, key).orderBy(*sort).rowsBetween(Window.unboundedPreceding, -1)
    ordkey = F.struct(*[F.col(c) for c in order])
    last_val = F.max_by(F.col(value), F.when(F.col(value).isNotNull(), ordkey))
    borders = _borders(ranged, key, order, last_val)
    cand = _carried(borders, F.last("part", ignorenulls=True))
    out = ranged.join(F.broadcast(cand), PID, "left")
    local = F.last(F.col(value), ignorenulls=True).over(local_w)
    carried = F.when(F.col(key).eqNullSafe(F.col("first_key")), F.col("_in"))
    return out.withColumn(name, F.coalesce(local, carried)).drop(PID, "first_key", "_in")


def running_max(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """``name`` = the largest ``value`` among the rows up to this one in ``order``, over the whole table."""
    whole = "_scan_whole"
    ranged = in_ranges(df.withColumn(whole, F.lit(0)), whole, [order])
    local_w = (Window.partitionBy(PID).orderBy(F.col(order).asc_nulls_first())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    incoming = _carried(_borders(ranged, whole, [order], F.max(value)), F.max("part"))
    return (ranged.join(F.broadcast(incoming), PID, "left")
            .withColumn(name, F.greatest(F.max(value).over(local_w), F.col("_in"))).drop(PID, whole, "first_key", "_in"))
