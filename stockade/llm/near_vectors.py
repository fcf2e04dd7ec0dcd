"""Near-duplicate embeddings with a forest of random-projection trees.

Every tree splits the space again and again at the median of a random direction; vectors close to a split go to both
sides. Two close vectors then share a leaf of some tree, where all pairs are compared. Large groups of near copies are
taken out first: the vectors within half the linking angle of a group's centre all link with each other, so a count
stands for their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockade.llm.components import components
from stockade.llm.jobs import read, stored

COSINE = 0.93
TREES = 8
LEAF_ROWS = 1_000
SAMPLE_ROWS = 16_384
CENTRE_SAMPLE_ROWS = 4_096
#: Fewest sampled vectors that make a group large.
GROUP_SAMPLE = 8
#: Width of the overlap on each side of a split, in standard deviations of a random direction.
OVERLAP = 0.2


def unit(vectors: pa.Array) -> np.ndarray:
    """Rows of equal length as double-precision unit vectors."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.sqrt((flat**2).sum(axis=1, keepdims=True))


def sample(vectors: DataFrame, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """(labels, unit vectors) of at most `rows` rows, the same on every run."""
    found = vectors.orderBy(F.xxhash64("row"), "row").limit(rows).select("label", "vector").toArrow().combine_chunks()
    if not found.num_rows:
        return np.zeros(0, np.int64), np.zeros((0, 1))
    return found["label"].to_numpy(), unit(found["vector"].combine_chunks())


def group_centres(labels: np.ndarray, vectors: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Centres of large groups of near copies, the densest first within each label."""
    half = math.cos(math.acos(cosine) / 2)
    found, owner = [], []
    for label in np.unique(labels):
        own = vectors[labels == label]
        while len(own) >= GROUP_SAMPLE:
            near = own @ own.T >= cosine
            centre = own[near[near.sum(axis=1).argmax()]].mean(axis=0)
            inside = own @ (centre / np.linalg.norm(centre)) >= half
            if inside.sum() < GROUP_SAMPLE:
                break
            found.append(centre / np.linalg.norm(centre))
            owner.append(label)
            own = own[~inside]
    return np.array(owner, np.int64), np.array(found).reshape(len(found), vectors.shape[1])


class Tree:
    """Random directions and split values; leaves are numbered by their path."""

    def __init__(self, vectors: np.ndarray, depth: int, seed: int):
        self.random, self.depth, self.splits = np.random.default_rng(seed), depth, {}
        self._grow(vectors, 1)

    def _grow(self, own: np.ndarray, node: int) -> None:
        if node.bit_length() > self.depth or len(own) < 2:
            return
        direction = self.random.standard_normal(own.shape[1])
        direction /= np.linalg.norm(direction)
        at = own @ direction
        self.splits[node] = direction, float(np.median(at))
        self._grow(own[at < self.splits[node][1]], node * 2)
        self._grow(own[at >= self.splits[node][1]], node * 2 + 1)

    def leaves(self, vectors: np.ndarray, rows: np.ndarray, node: int = 1) -> Iterator[tuple[int, np.ndarray]]:
        """(leaf, rows) for all leaves that the vectors reach."""
        if node not in self.splits:
            if len(rows):
                yield node, rows
            return
        direction, split = self.splits[node]
        margin = OVERLAP / math.sqrt(len(direction))
        at = vectors[rows] @ direction
        yield from self.leaves(vectors, rows[at < split + margin], node * 2)
        yield from self.leaves(vectors, rows[at >= split - margin], node * 2 + 1)


def leaf_pairs(cosine: float):
    """Compare all vectors of each leaf and label; the rows of a leaf are in one task."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (seen := list(batches)):
            return
        table = pa.Table.from_batches(seen).combine_chunks()
        group = np.stack([table["leaf"].to_numpy(), table["label"].to_numpy()])
        order = np.lexsort(group)
        row, vectors = table["row"].to_numpy()[order], unit(table["vector"].combine_chunks())[order]
        ends = np.flatnonzero((np.diff(group[:, order], axis=1) != 0).any(axis=0)) + 1
        for a, b in zip(np.append(0, ends), np.append(ends, len(order)), strict=True):
            one, other = np.nonzero(np.triu(vectors[a:b] @ vectors[a:b].T >= cosine, 1))
            if len(one):
                one, other = row[a + one], row[a + other]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(one, other)), pa.array(np.maximum(one, other))], ["a", "b"])
    return each


def similar_vectors(embeddings: DataFrame, cosine: float = COSINE, trees: int = TREES, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Two vectors of one label link when their cosine in double precision is at least `cosine`; the forest may miss a
    few pairs near that bound. A null label links with nothing, nor does a vector that is null, empty, zero or has a
    null or non-finite component, and vectors of different lengths never link. Rows that share a vec_id are vectors of
    their own. `component_id` is the smallest vec_id that links lead to, `kept` marks the row that bears it.
    """
    spark = embeddings.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(F.col("label").isNotNull() & (F.size("embedding") > 0) & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = stored(embeddings.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"),
                                    sound.alias("sound"), F.monotonically_increasing_id().alias("row")))
    links = spark.createDataFrame([], "a long, b long")
    members = spark.createDataFrame([], "row long, ball long")
    sizes = [r[0] for r in rows.filter("sound").select(F.size("vector")).distinct().collect()]
    for size in sizes:
        own = rows.filter(F.col("sound") & (F.size("vector") == size)).select("row", "label", "vector")
        found, inside = _one_length(own, cosine, trees, leaf_rows, size)
        links, members = links.union(found), members.union(inside)
    links, members = stored(links.distinct()), stored(members)

    centres = members.groupBy("ball").agg(F.count("*").alias("n"))
    counts = (links.select(F.col("a").alias("row")).union(links.select(F.col("b").alias("row"))).groupBy("row").agg(F.count("*").alias("n"))
              .union(members.join(F.broadcast(centres), "ball").select("row", F.col("n") - 1)).groupBy("row").agg(F.sum("n").alias("n_links")))
    names = components(links.union(members.select("row", "ball"))).withColumnRenamed("node", "row")
    named = rows.select("vec_id", "row").join(names, "row", "left").join(counts, "row", "left")
    smallest = named.filter("component is not null").groupBy("component").agg(F.min("vec_id").alias("smallest"))
    return (named.join(smallest, "component", "left").withColumn("component_id", F.coalesce("smallest", "vec_id"))
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
                    F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept")))


def _one_length(vectors: DataFrame, cosine: float, trees: int, leaf_rows: int, size: int) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) between vectors of one length, and (row, ball) of the members of large groups, which link among themselves."""
    context = vectors.sparkSession.sparkContext
    owner, centres = group_centres(*sample(vectors, CENTRE_SAMPLE_ROWS), cosine)
    known = context.broadcast((owner, centres))
    angle = math.acos(cosine)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, centres = known.value
        for batch in batches:
            ball, near = np.zeros(batch.num_rows, np.int64), [[] for _ in range(batch.num_rows)]
            if len(owner) and batch.num_rows:
                away = np.arccos(np.clip(unit(batch["vector"]) @ centres.T, -1, 1))
                away[batch["label"].to_numpy()[:, None] != owner] = np.inf
                best = away.argmin(axis=1)
                inside = away.min(axis=1) <= angle / 2 - 1e-9
                ball[inside] = -1 - best[inside] - size * CENTRE_SAMPLE_ROWS
                away[np.flatnonzero(inside), best[inside]] = np.inf
                for i, j in zip(*np.nonzero(away <= 1.5 * angle)):
                    near[i].append(-1 - int(j) - size * CENTRE_SAMPLE_ROWS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ball), pa.array(near, pa.list_(pa.int64()))], [*batch.schema.names, "ball", "near"])

    kind = vectors.schema["vector"].dataType.simpleString()
    placed = stored(vectors.mapInArrow(assign, f"row long, label long, vector {kind}, ball long, near array<long>"))
    members, free = placed.filter("ball < 0"), placed.filter("ball = 0")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                close = (unit(batch["vector"]) * unit(batch["member"])).sum(axis=1) >= cosine
                yield batch.select(["a", "b"]).filter(pa.array(close))

    edge = placed.select(F.col("row").alias("other"), "vector", F.explode("near").alias("ball"))
    around = (edge.join(members.select("ball", "row", F.col("vector").alias("member")), "ball")
              .select(F.least("row", "other").alias("a"), F.greatest("row", "other").alias("b"), "vector", "member").mapInArrow(confirm, "a long, b long"))

    fitted = sample(free, SAMPLE_ROWS)[1]
    depth = max(0, math.ceil(math.log2(max(1, free.count()) / leaf_rows)))
    forest = context.broadcast([Tree(fitted, depth, seed) for seed in range(trees if depth else 1)])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = unit(batch["vector"])
                for number, tree in enumerate(forest.value):
                    found = list(tree.leaves(own, np.arange(len(own))))
                    at = pa.array(np.concatenate([rows for _, rows in found]))
                    leaf = np.concatenate([np.full(len(rows), node * 64 + number) for node, rows in found])
                    yield pa.RecordBatch.from_arrays([pa.array(leaf), *(batch[c].take(at) for c in ("label", "row", "vector"))], ["leaf", "label", "row", "vector"])

    leaves = free.select("label", "row", "vector").mapInArrow(spread, f"leaf long, label long, row long, vector {kind}")
    pairs = leaves.repartition("leaf", "label").mapInArrow(leaf_pairs(cosine), "a long, b long")
    return pairs.union(around), members.select("row", "ball")


def run_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings of one label: cosine of 0.93 or more."""
    return similar_vectors(read(spark, tables_dir, "embeddings"))
