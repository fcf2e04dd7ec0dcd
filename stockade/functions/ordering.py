"""Positions (1..n ranks) over a total order, computed without one-partition windows.

``Window.orderBy`` without ``partitionBy`` moves every row into one task.  Here
the rows are range-partitioned by the sort key instead (Spark samples the key
to balance the ranges, which also splits a hot value across tasks), each
partition's size is counted, and a row's position is the sum of the sizes of
the partitions before it plus its place inside its own partition.  The only
data that crosses to a single task is one count per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockade.session import ensure_checkpoint_dir

_PID = "_range_pid"
_ROW = "_range_row"
_OFF = "_range_offset"


def add_position(df: DataFrame, order: list[Column], name: str = "position", start: int = 1) -> DataFrame:
    """Add ``name`` = start + rank of the row under ``order``.

    ``order`` must be a total order (end it with a unique key).  The sorted,
    range-partitioned rows are checkpointed so that the partition each row
    belongs to is fixed before the partition sizes are counted, and so that a
    lost executor recomputes from the checkpoint rather than from the source.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ranged = df.orderBy(*order).withColumn(_ROW, F.monotonically_increasing_id()).checkpoint(eager=True)
    # The generated id holds the partition above bit 33 and the row's place in it below.
    ranged = ranged.withColumn(_PID, F.shiftright(_ROW, 33))
    sizes = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, safe to window and broadcast.
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PID, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFF))
    inside = F.col(_ROW).bitwiseAND(F.lit((1 << 33) - 1))
    return (ranged.join(F.broadcast(offsets), _PID)
            .withColumn(name, (F.col(_OFF) + inside + F.lit(start)).cast("long"))
            .drop(_PID, _ROW, _OFF))


def top_n_with_position(df: DataFrame, order: list[Column], n: int | None, offset: int = 0,
                        name: str = "position") -> DataFrame:
    """The rows ranked offset+1 .. offset+n under ``order``, with their rank.

    Spark plans ``orderBy().offset().limit()`` as a top-k per partition plus
    a merge of (offset + n) rows, so only those rows ever meet in one task.
    ``n=None`` means no limit and falls back to :func:`add_position`.
    """
    if n is None:
        ranked = add_position(df, order, name=name)
        return ranked.where(F.col(name) > F.lit(offset)) if offset else ranked
    picked = df.orderBy(*order)
    if offset:
        picked = picked.offset(offset)
    picked = picked.limit(n)
    # At most n rows here, so one window over them is bounded.
    w = Window.orderBy(*order)
    return picked.withColumn(name, (F.row_number().over(w) + F.lit(offset)).cast("long"))
