"""Steps that several jobs of this package share."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockade.session import ensure_checkpoint_dir

BROADCAST_ROWS = 1_000_000
BATCH_ROWS = 1_000
BATCH_BYTES = 8 << 20


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write a result once to the shared checkpoint folder and read it back, so that lost executors cost no recomputation."""
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def short_batches(spark: SparkSession) -> None:
    """Let Python workers of this session get texts in batches of bounded size, so that long texts take little memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def tidy(each: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Let a function over batches return freed memory to the system at the end of its task; its worker goes on living."""
    @wraps(each)
    def run(batches: Iterator) -> Iterator:
        try:
            yield from each(batches)
        finally:
            pa.default_memory_pool().release_unused()
            if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
                trim(0)

    return run


def if_small(df: DataFrame, values: Column | None = None, most: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcast when it holds few enough short values; otherwise joins shuffle.

    `values` is the number of values in a row, where rows hold arrays.
    """
    held = df.agg(F.sum(F.lit(1) if values is None else values + 1)).first()[0] or 0
    return F.broadcast(df) if held <= most else df


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether a record falls into one of `folds` parts, by the CRC-32 of its key as text; a null key never does."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int) -> DataFrame:
    """(text, label) of at most `rows` labelled documents, the same ones on every run.

    Labels other than 0 and 1 are ignored, and so are documents with more than one label value. The sample takes the
    lowest hashes of `doc_id`, which is unrelated to the order of the table.
    """
    one = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
           .filter(usable & F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
           .groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("most"))
           .filter(F.col("label") == F.col("most")).select("doc_id", "label"))
    chosen = one.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .orderBy(F.xxhash64("doc_id"), F.xxhash64("text")).limit(rows).select("text", "label"))
