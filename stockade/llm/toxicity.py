"""Toxicity of documents by logistic regression, learned with FTRL-proximal over hashed word n-grams and skip-grams.

Each coordinate has its own learning rate and an L1 threshold, so that few weights differ from 0. Those few are sent to
all executors and score whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from stockade.llm.jobs import in_fold, labelled_sample, read, tidy
from stockade.llm.text import Words, blocks, byte_class, lower_ascii, mix, utf8_buffer, words

THRESHOLD = 0.3
TRAINING_ROWS = 12_000
BITS = 22
#: Lengths in bytes of the word beginnings that are features too, for inflected words.
STEMS = (4, 5, 7)
#: Words are runs of letters and digits; bytes above ASCII count as letters.
WORD = byte_class([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])


def feature_hashes(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text index, feature) of single words, word pairs, pairs that skip one word, and word beginnings."""
    h, t = found.hash, found.text
    begin, stems = np.zeros(len(h), np.uint64), []
    for i in range(max(STEMS)):
        inside = found.start + i < found.end
        begin = begin << np.uint64(8) | np.where(inside, found.data[np.minimum(found.start + i, found.end - 1)], 0).astype(np.uint64)
        if i + 1 in STEMS:
            stems.append(mix(begin + np.uint64(i)))
    pair = mix(h[:-1] * np.uint64(3) + mix(h[1:])) if len(h) > 1 else h[:0]
    skip = mix(h[:-2] * np.uint64(5) + mix(h[2:])) if len(h) > 2 else h[:0]
    here, far = t[: len(pair)] == t[1:][: len(pair)], t[: len(skip)] == t[2:][: len(skip)]
    value = np.concatenate([h, pair[here], skip[far], *stems])
    return np.concatenate([t, t[: len(pair)][here], t[: len(skip)][far], *[t] * len(stems)]), (value >> np.uint64(64 - BITS)).astype(np.int64)


def text_features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, number of texts, text index, feature) of each block of whole texts."""
    data, offsets = utf8_buffer(texts)
    for low, high in blocks(offsets):
        yield low, high - low, *feature_hashes(words(data[: offsets[high]], offsets[low : high + 1], WORD, lower_ascii()))


@dataclass
class Model:
    """Non-zero weights by feature, in feature order."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability for each text; a feature counts once however often it occurs."""
        out = np.full(len(texts), self.bias)
        used = np.zeros(1 << BITS, bool)
        used[self.features] = True
        for low, n, text, feature in text_features(texts):
            hit = used[feature]
            once = np.unique(text[hit] << BITS | feature[hit])
            weight = self.weights[np.searchsorted(self.features, once & ((1 << BITS) - 1))]
            out[low : low + n] += np.bincount(once >> BITS, weight, n)
        return 1 / (1 + np.exp(-np.clip(out, -35, 35)))


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray, alpha: float = 0.5, beta: float = 1.0, l1: float = 10.0, l2: float = 1.0, epochs: int = 3) -> Model:
    """Learn from rows of distinct features in an order that a fixed seed sets."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias_z = bias_n = 0.0
    order = np.random.default_rng(7)
    bias = lambda: -bias_z / ((beta + bias_n**0.5) / alpha)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            x = rows[i]
            zx, root = z[x], np.sqrt(n[x])
            w = np.where(np.abs(zx) > l1, (np.sign(zx) * l1 - zx) / ((beta + root) / alpha + l2), 0)
            g = 1 / (1 + np.exp(-np.clip(w.sum() + bias(), -35, 35))) - labels[i]
            n[x] += g * g
            z[x] = zx + g - (np.sqrt(n[x]) - root) / alpha * w
            b, old = bias(), bias_n**0.5
            bias_n += g * g
            bias_z += g - (bias_n**0.5 - old) / alpha * b
    keep = np.flatnonzero(np.abs(z) > l1)
    weights = (np.sign(z[keep]) * l1 - z[keep]) / ((beta + np.sqrt(n[keep])) / alpha + l2)
    return Model(keep, weights, float(bias()))


def learn(documents: DataFrame, labels: DataFrame, usable: Column, rows: int = TRAINING_ROWS) -> Model:
    """Fit on at most `rows` labelled documents that `usable` (a condition on doc_id) admits, inside one task.

    Without any label the model gives 0.5 to every text.
    """
    @tidy
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, marks = [], []
        for batch in batches:
            for _, n, text, feature in text_features(batch["text"]):
                once = np.unique(text << BITS | feature)
                ends = np.searchsorted(once >> BITS, np.arange(n + 1))
                seen += [(once[a:b] & ((1 << BITS) - 1)).astype(np.int32) for a, b in zip(ends, ends[1:])]
            marks.append(batch["label"].to_numpy(zero_copy_only=False))
        model = fit_ftrl(seen, np.concatenate(marks)) if seen else Model(np.zeros(0, np.int64), np.zeros(0), 0.0)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(model.features, -1)), pa.array(np.append(model.weights, model.bias))], ["feature", "weight"])

    sample = labelled_sample(documents, labels, "toxic", usable, rows).coalesce(1)
    fitted = sample.mapInArrow(fit, "feature long, weight double").toPandas()
    if fitted.empty:
        return Model(np.zeros(0, np.int64), np.zeros(0), 0.0)
    return Model(fitted["feature"].to_numpy()[:-1], fitted["weight"].to_numpy()[:-1], float(fitted["weight"].iloc[-1]))


def score_documents(documents: DataFrame, model: Model, *keep: str | Column, name: str = "score") -> DataFrame:
    """The columns `keep` and, as `name`, a score from 0 to 1 for every document.

    A null text scores as an empty one, repeated rows score alike and an empty table gives no rows. `name` must differ
    from the kept columns.
    """
    rows = documents.select(*keep) if "text" in [c for c in keep if isinstance(c, str)] else documents.select(*keep, F.col("text").alias("__text"))
    text = "text" if "text" in rows.columns else "__text"
    left = [c for c in rows.columns if c != "__text"]
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @tidy
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in left], pa.array(shared.value.score(batch[text]))], [*left, name])

    return rows.mapInArrow(each, StructType([*rows.select(*left).schema.fields, StructField(name, DoubleType())]))


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; the fourth of the documents marked held_out taught the model nothing."""
    documents = read(spark, tables_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = learn(documents, read(spark, tables_dir, "labels"), ~held_out)
    return (score_documents(documents, model, "doc_id", held_out.alias("held_out"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
