"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its own surface features, those of its neighbours and the state of the line before decide;
forward-backward gives each line's probability of being good, and their mean, weighted by line length, becomes the
document's score. Only documents are labelled, so training starts with every line in its document's class and then
lets the model pick the good lines of bad documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockade.llm.jobs import in_fold, labelled_sample, read
from stockade.llm.text import NON_SPACE, blocks, byte_class, utf8_buffer, words

THRESHOLD = 0.3
TRAINING_ROWS = 8_000
#: Longest chain in training; longer documents are trained on in several chains, and scored in one.
CHAIN = 64
LINE = byte_class([(0x0A, 0x0A)])
#: Bytes whose share of a line is a feature: a-z and non-ASCII, A-Z, 0-9, blanks, full stops and commas, and groups of other signs.
SHARES = [byte_class([(0, 0x60), (0x7B, 0x7F)]), *(~byte_class(r) for r in (
    [(0x41, 0x5A)], [(0x30, 0x39)], [(0x20, 0x20), (0x09, 0x0D)], [(0x2C, 0x2C), (0x2E, 0x2E)], [(0x21, 0x21), (0x3F, 0x3F)],
    [(0x23, 0x26), (0x2A, 0x2B), (0x5E, 0x60), (0x7E, 0x7E)], [(0x3C, 0x3E), (0x5B, 0x5D), (0x7B, 0x7D)], [(0x27, 0x29), (0x2D, 0x2D), (0x2F, 0x2F), (0x3A, 0x3B), (0x40, 0x40), (0x22, 0x22)]))]


@dataclass
class Lines:
    """Lines in text order with their features; `first` has each text's first line and, at the end, their number."""

    features: np.ndarray
    length: np.ndarray
    first: np.ndarray


def read_lines(data: np.ndarray, offsets: np.ndarray) -> Lines:
    """Non-empty lines of whole texts."""
    lines, parts = words(data, offsets, LINE), words(data, offsets, NON_SPACE)
    n, count = len(lines.start), len(offsets) - 1
    first = np.searchsorted(lines.text, np.arange(count + 1))
    length = (lines.end - lines.start).astype(float)
    if not n:
        return Lines(np.zeros((0, 3 * (len(SHARES) + 5) + 1)), length, first)
    own = []
    for share in SHARES:
        total = np.concatenate([[0], np.cumsum(share[lines.data], dtype=np.int64)])
        own.append((total[lines.end] - total[lines.start]) / length)
    at = np.searchsorted(lines.start, parts.start, side="right") - 1
    size = np.bincount(at, minlength=n)
    again = np.zeros(len(at))
    again[1:] = (parts.hash[1:] == parts.hash[:-1]) & (at[1:] == at[:-1])
    short = (parts.end - parts.start) <= 3
    some = np.maximum(size, 1)
    own += [np.log1p(length) / 5, np.log1p(size) / 4, length / some / 10, np.bincount(at, again, n) / some, np.bincount(at, short, n) / some]
    x = np.stack(own, axis=1)
    before, after = np.zeros_like(x), np.zeros_like(x)
    same = lines.text[1:] == lines.text[:-1]
    before[1:][same], after[:-1][same] = x[:-1][same], x[1:][same]
    return Lines(np.concatenate([np.ones((n, 1)), x, before, after], axis=1), length, first)


def marginals(score: np.ndarray, first: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once: each line's probabilities (bad, good), and the expected moves between states.

    `score` is how much a line speaks for good, `first` the chains' bounds, `move` the 2 x 2 log weights of moves.
    """
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    start, size = first[:-1][order], size[order]
    emit = np.stack([np.exp(-np.maximum(score, 0)), np.exp(np.minimum(score, 0))], axis=1)
    weight = np.exp(move)
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    longest = int(size[0]) if len(size) else 0
    alive = np.searchsorted(-size, -np.arange(longest), side="left")  # chains with more than t lines
    for t in range(longest):
        at = start[: alive[t]] + t
        now = emit[at] * (ahead[at - 1] @ weight if t else 1.0)
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    moves = np.zeros((2, 2))
    for t in range(longest - 2, -1, -1):
        at = start[: alive[t + 1]] + t
        nxt = emit[at + 1] * back[at + 1]
        now = nxt @ weight.T
        both = ahead[at][:, :, None] * weight * nxt[:, None, :]
        moves += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        back[at] = now / now.sum(axis=1, keepdims=True)
    both = ahead * back
    return both / both.sum(axis=1, keepdims=True), moves


@dataclass
class Model:
    weights: np.ndarray
    move: np.ndarray
    slope: float
    level: float

    def goodness(self, lines: Lines) -> np.ndarray:
        """Mean probability of a text's lines to be good, weighted by length; a text without lines has 0."""
        good = marginals(lines.features @ self.weights, lines.first, self.move)[0][:, 1] if len(lines.length) else lines.length
        total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[lines.first])
        return total(good * lines.length) / np.maximum(total(lines.length), 1)

    def score(self, texts: pa.Array) -> np.ndarray:
        data, offsets = utf8_buffer(texts)
        found = [self.goodness(read_lines(data[: offsets[b]], offsets[a : b + 1])) for a, b in blocks(offsets)]
        return 1 / (1 + np.exp(-self.slope * (np.concatenate([*found, np.zeros(0)]) - self.level)))


def fit_field(lines: Lines, label: np.ndarray, steps: int = 120, rate: float = 0.1, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights that make the labelled lines most likely, by gradient ascent with Adam."""
    n = len(label)
    inside = np.arange(n) - np.repeat(lines.first[:-1], np.diff(lines.first))
    first = np.append(np.flatnonzero(inside % CHAIN == 0), n)
    linked = np.flatnonzero(inside % CHAIN != 0)
    seen = np.bincount(label[linked - 1] * 2 + label[linked], minlength=4).reshape(2, 2)
    theta = np.zeros(lines.features.shape[1] + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        good, moves = marginals(lines.features @ theta[:-4], first, theta[-4:].reshape(2, 2))
        slope = np.concatenate([lines.features.T @ (label - good[:, 1]), (seen - moves).ravel()]) / n - decay * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return theta[:-4], theta[-4:].reshape(2, 2)


def fit(texts: pa.Array, quality: np.ndarray) -> Model:
    """Learn line states twice, then the logistic curve from mean goodness to quality."""
    data, offsets = utf8_buffer(texts)
    lines = read_lines(data, offsets)
    owner = np.repeat(quality.astype(np.int64), np.diff(lines.first))
    if not len(owner) or quality.min() == quality.max():
        return Model(np.zeros(lines.features.shape[1]), np.zeros((2, 2)), 0.0, 0.0)
    weights, move = fit_field(lines, owner)
    good = marginals(lines.features @ weights, lines.first, move)[0][:, 1]
    weights, move = fit_field(lines, np.where(owner == 0, good > 0.9, 1).astype(np.int64))
    model = Model(weights, move, 1.0, 0.0)
    x, a, b = model.goodness(lines), 0.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-(a * x + b)))
        w = p * (1 - p)
        h = np.array([[(w * x * x).sum() + 1, (w * x).sum()], [(w * x).sum(), w.sum() + 1e-3]])
        da, db = np.linalg.solve(h, [((quality - p) * x).sum() - a, (quality - p).sum()])
        a, b = a + np.clip(da, -5, 5), b + np.clip(db, -5, 5)
    return Model(weights, move, float(a), float(-b / a) if a else 0.0)


def learn(documents: DataFrame, labels: DataFrame, usable: Column, rows: int = TRAINING_ROWS) -> Model:
    """Fit on at most `rows` labelled documents that `usable` (a condition on doc_id) admits, inside one task.

    With no labels, or only one class, every text scores 0.5.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if seen := list(batches):
            table = pa.Table.from_batches(seen).combine_chunks()
            model = fit(table["text"].combine_chunks(), table["label"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (model.weights, model.move.ravel(), [model.slope, model.level])], ["weights", "move", "curve"])

    sample = labelled_sample(documents, labels, "quality", usable, rows).coalesce(1)
    fitted = sample.mapInArrow(each, "weights array<double>, move array<double>, curve array<double>").collect()
    if not fitted:
        return Model(np.zeros(3 * (len(SHARES) + 5) + 1), np.zeros((2, 2)), 0.0, 0.0)
    return Model(np.array(fitted[0]["weights"]), np.array(fitted[0]["move"]).reshape(2, 2), *fitted[0]["curve"])


def score_documents(documents: DataFrame, model: Model, *keep: str | Column) -> DataFrame:
    """The columns `keep` and a score from 0 to 1 for every document; null and empty texts score as no good line."""
    rows = documents.select(*keep, F.col("text").alias("__text"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(shared.value.score(batch["__text"]))], [*batch.schema.names[:-1], "score"])

    return rows.mapInArrow(each, rows.drop("__text").schema.add("score", "double"))


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; the fifth of the documents marked held_out taught the model nothing."""
    documents = read(spark, tables_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = learn(documents, read(spark, tables_dir, "labels"), ~held_out)
    return (score_documents(documents, model, "doc_id", held_out.alias("held_out"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
