"""Windows reported once, after they close, without losing late rows.

A stream's own watermark moves only between its batches, and it drops rows that arrive after their window has closed.
Here each micro-batch is added to the rows of the windows still open, and the result is written to folders named
by the batch id under ``base``:

* ``rows``: the rows of all windows that stayed open, and of those that closed with this batch;
* ``alerts``: the report of the windows that closed with this batch, so each window is in it once;
* ``late``: rows that arrived after their window had closed;
* ``clock``: the latest event time so far.

A batch reads only what the batch before it wrote, so one that is replayed after a failure writes the same again.  What
is carried from batch to batch is bounded by the rows of one window length plus the allowed lateness.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockade.functions.scan import running_max
from stockade.streaming.runner import written


@dataclass(frozen=True)
class ClosingWindows:
    """One kind of window over a stream.

    ``time`` is the event time column and ``length`` the length of the windows, which follow one another from 1970 on.
    A window closes once the latest event time is ``lateness`` past its end.  ``pick`` takes the batch's rows, with
    ``window_start`` and ``window_end`` added, and returns those to count; ``merge`` makes rows that belong together
    one (copies, or partial results) and may be applied repeatedly; ``report`` turns them into one row per window.
    With ``arrival``, a column that orders the stream's rows, the clock moves with each row, and how the stream is cut
    into batches changes nothing; without it, the rows of a batch arrive together.  Rows without a time are left out.
    """

    time: str
    length: str
    lateness: str
    pick: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    report: Callable[[DataFrame], DataFrame]
    arrival: str | None = None

    def sink(self, base: str) -> Callable[[DataFrame, int], None]:
        """The ``foreachBatch`` function that keeps the windows under ``base``."""
        def per_batch(batch: DataFrame, batch_id: int) -> None:
            self._add(batch, batch_id, base)
        return per_batch

    def _add(self, batch: DataFrame, batch_id: int, base: str) -> None:
        spark = batch.sparkSession
        closes = F.col("window_end") + F.expr(f"INTERVAL {self.lateness}")
        clock = None if batch_id == 0 else spark.read.parquet(f"{base}/clock/batch_id={batch_id - 1}").first()[0]
        before = F.lit(clock).cast("timestamp_ntz")
        if self.arrival:
            timed = running_max(batch, self.arrival, self.time, "_clock").withColumn("_clock", F.greatest("_clock", before))
        else:
            timed = batch.withColumn("_clock", before)
        windowed = timed.where(F.col(self.time).isNotNull()).withColumn("_w", F.window(self.time, self.length))
        picked = self.pick(windowed.withColumn("window_start", F.col("_w.start")).withColumn("window_end", F.col("_w.end")).drop("_w"))
        is_late = F.coalesce(closes <= F.col("_clock"), F.lit(False))
        picked.where(is_late).drop("_clock").write.mode("overwrite").parquet(f"{base}/late/batch_id={batch_id}")
        batch.agg(F.greatest(F.max(self.time), before).alias("clock")).write.mode("overwrite").parquet(f"{base}/clock/batch_id={batch_id}")
        now = spark.read.parquet(f"{base}/clock/batch_id={batch_id}").first()[0]
        rows = picked.where(~is_late).drop("_clock")
        if batch_id > 0:
            rows = rows.unionByName(spark.read.parquet(f"{base}/rows/batch_id={batch_id - 1}").where("NOT closed").drop("closed"))
        closed = F.coalesce(closes <= F.lit(now).cast("timestamp_ntz"), F.lit(False))
        self.merge(rows).withColumn("closed", closed).write.mode("overwrite").parquet(f"{base}/rows/batch_id={batch_id}")
        done = spark.read.parquet(f"{base}/rows/batch_id={batch_id}").where("closed").drop("closed")
        self.report(done).write.mode("overwrite").parquet(f"{base}/alerts/batch_id={batch_id}")

    def alerts(self, spark: SparkSession, base: str, schema: str) -> DataFrame:
        """The windows reported so far."""
        return written(spark, f"{base}/alerts", schema).select(*_names(spark, schema))

    def so_far(self, spark: SparkSession, base: str, schema: str) -> DataFrame:
        """Every window with all its rows: closed ones, late rows included, and those that are still open."""
        clocks = written(spark, f"{base}/clock", "clock timestamp_ntz, batch_id int")
        last = clocks.agg(F.max("batch_id")).first()[0]
        if last is None:
            return spark.createDataFrame([], schema)
        kept = spark.read.parquet(f"{base}/rows").where(F.col("closed") | (F.col("batch_id") == last)).drop("closed", "batch_id")
        late = spark.read.parquet(f"{base}/late").drop("batch_id")
        return self.report(self.merge(kept.unionByName(late.select(*kept.columns)))).select(*_names(spark, schema))


def _names(spark: SparkSession, schema: str) -> list[str]:
    return spark.createDataFrame([], schema).columns
