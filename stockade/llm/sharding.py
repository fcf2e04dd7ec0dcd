"""Rendezvous hashing: every record goes to the shard that draws the highest weighted hash for its key.

A record's shard depends on its key and the shards alone, so adding a shard moves only the records that the new shard
wins, and taking one away moves only the records it held.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockade.llm.jobs import read, stored

SHARDS = 40


def rendezvous(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard of a key; a shard's expected share of the keys is its part of the sum of the weights.

    A null key counts as one more key. Weights must be positive. Equal draws go to the lowest shard number.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("every shard needs a positive weight")

    def draw(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(int(shard))), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(int(shard)).alias("shard"))

    return F.array_min(F.array(*(draw(s, w) for s, w in sorted(weights.items()))))["shard"]


def numbered(placed: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    Rows keep the scan task that read them; counts per task and shard give each task its first number, so no task sees
    more of a shard than one scan task held.
    """
    part = "__part"
    rows = stored(placed.withColumn(part, F.spark_partition_id()))
    counts = rows.groupBy(part, shard).agg(F.count("*").alias("__n"))
    before = Window.partitionBy(shard).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select(part, shard, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__first"))
    inside = F.row_number().over(Window.partitionBy(part, shard).orderBy(*[c for c in placed.columns if c != shard]))
    return (rows.withColumn("__row", inside).join(first, [part, shard])
            .withColumn(slot, F.col("__first") + F.col("__row") - 1).select(*placed.columns, slot))


def shard_documents(documents: DataFrame, weights: Mapping[int, float], added: Mapping[int, float] | None = None) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard, slot and, with `added` shards, the shard after they join.

    `size` is the UTF-8 length of the text plus 16; a null text counts as empty. Rows that share a `doc_id`, and all
    rows without one, share a shard. An empty table gives no rows. Columns other than doc_id and text are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    grown = rendezvous(F.col("doc_id"), {**weights, **added}) if added else F.lit(None).cast("int")
    placed = documents.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"),
                              rendezvous(F.col("doc_id"), weights).alias("shard"), grown.alias("grown_shard"))
    return numbered(placed)


def run_sharding(spark: SparkSession, tables_dir: str, shards: int = SHARDS) -> DataFrame:
    """All documents dealt to equal shards, with the shard each would have if there were one more."""
    placed = shard_documents(read(spark, tables_dir, "documents"), dict.fromkeys(range(shards), 1.0), {shards: 1.0})
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
