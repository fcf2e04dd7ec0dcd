"""Running a stream over a folder of tables until everything available is processed.

Sources are Parquet file streams read with the declared schema.  Every
stream keeps its progress in a checkpoint folder, so a restarted query
resumes where it stopped.  ``foreachBatch`` writes each micro-batch to a folder
named by the batch id, which is overwritten if the batch is replayed, so a retry
never doubles rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from stockade import schemas
from stockade.session import checkpoint_dir, ensure_checkpoint_dir
from stockade.sources.tables import table_path


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over one table.

    A table stored as a folder of part files is streamed from that folder; a
    table stored as a single local file is streamed from its parent folder
    with a file-name filter, since a stream source must be a folder.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(root, name)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def work_dir(spark: SparkSession, job: str, work: str | None = None) -> str:
    """Where a stream keeps its checkpoint and sink: ``work`` if given, else a fresh
    folder under the cluster's shared checkpoint folder."""
    if work:
        return work.rstrip("/")
    base = checkpoint_dir(spark) or ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/streams/{job}/{uuid.uuid4().hex}"


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def versioned_sink(path: str):
    """A ``foreachBatch`` function writing each batch to ``<path>/batch_id=<n>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The rows of a sink, or none in ``schema`` if no batch has written to it yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def latest_versions(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The newest written version of every key of a versioned sink."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    rows = written(spark, path, f"{schema}, batch_id int")
    return rows.withColumn("_v", F.row_number().over(w)).where("_v = 1").drop("_v", "batch_id")


def append_once(path: str, key: str, time: str, period: str = "day", change=lambda rows: rows):
    """A ``foreachBatch`` function that appends each ``key`` once, under ``<path>/batch_id=<n>/<period>=<its first date>``.

    Copies of a row carry the same time, so a batch is compared only with the days, months or years (``period``) that it
    holds rows of, however late they are.  ``change`` is applied to the new rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.dropDuplicates([key]).withColumn(period, F.to_date(F.date_trunc(period, time)))
        if batch_id > 0:
            dates = [r[0] for r in rows.select(period).distinct().collect()]  # at most one per calendar day
            earlier = spark.read.parquet(path).where(
                (F.col("batch_id") < batch_id) & (F.col(period).isin([d for d in dates if d]) | F.col(period).isNull()))
            rows = rows.join(earlier.select(key), key, "left_anti")
        # A range of dates per task: few files, and a date with most rows is still written by several tasks.
        change(rows).repartitionByRange(period, key).write.mode("overwrite").partitionBy(period).parquet(f"{path}/batch_id={batch_id}")
    return write
