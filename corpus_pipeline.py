"""From raw documents to packed training sequences: drop toxic documents, keep one of each group of near-duplicates, cut
repeated passages, drop documents with benchmark text, and pack the rest.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; all but the last return the columns of `docs`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockade.llm import decontamination, overlap_join, packing, repeated_spans, toxicity
from stockade.llm.jobs import if_small, read, short_batches, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from all labels of the folder, does not reject."""
    short_batches(spark)
    model = toxicity.learn(docs, read(spark, sf_dir, "labels"), F.lit(True))
    score = "_".join(["score", *docs.columns])  # no column of the documents has this name
    return toxicity.score_documents(docs, model, *docs.columns, name=score).filter(F.col(score) < toxicity.THRESHOLD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 0.8 of its five-word n-grams."""
    short_batches(spark)
    return overlap_join.one_of_each(docs)


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the strings of 200 bytes or more that occur more than once."""
    short_batches(spark)
    cut = repeated_spans.remove_repeated(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cut.select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no ten consecutive words of a benchmark item."""
    short_batches(spark)
    found = decontamination.contamination(docs, read(spark, sf_dir, "benchmark"))
    texts = stored(found.filter("n_hit > 0").select(F.xxhash64("text").alias("text_key")).distinct())
    return docs.join(if_small(texts), F.xxhash64(docs["text"]) == texts["text_key"], "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document piece in sequences of at most 2048 tokens."""
    short_batches(spark)
    return packing.pack(packing.pieces(docs, packing.read_vocabulary(os.environ["TOKENIZER_DIR"])))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_spans", cut_repeated_spans),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, writing each result before the next stage reads it."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
