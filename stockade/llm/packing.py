"""Pack tokenised documents into sequences of bounded length with a grouping genetic algorithm.

A candidate solution is a grouping of documents into sequences. Crossover puts whole well-filled sequences of one
parent into the other, dissolves the sequences that now hold a document twice, and puts the displaced documents back
where they leave the least room. Islands of documents evolve side by side; between epochs each passes the length
patterns of its best-filled sequences on to the next island, which rebuilds those that its own documents allow.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockade.llm.jobs import read, stored, tidy
from stockade.llm.tokens import WordTokenizer

CAPACITY = 2048
END = b"\x00\x00\x00\x00"
ISLAND_PIECES = 8192
EPOCHS = 2
GENERATIONS = 12
POPULATION = 4
MIGRANTS = 64


def cut(ids: bytes, capacity: int) -> list[tuple[int, int, int, int]]:
    """(piece, start, length, CRC-32) of each piece of at most `capacity` ids."""
    size = capacity * 4
    return [(i, i * capacity, len(part) // 4, zlib.crc32(part)) for i, part in enumerate(ids[at : at + size] for at in range(0, len(ids), size))]


def pieces(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document, each document followed by an end token with id 0; a null text is only that token."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    @tidy
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordTokenizer(shared.value).encode
        for batch in batches:
            found = [cut(encode(text.as_py() or "") + END, capacity) for text in batch["text"]]
            at = np.repeat(np.arange(len(found)), [len(x) for x in found])
            columns = np.array([row for x in found for row in x], np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(at)), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(each, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


class Island:
    """Groupings of one island's pieces; a grouping is an array with each piece's group number."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: int):
        self.lengths, self.capacity, self.random = lengths, capacity, np.random.default_rng(seed)

    def rooms(self, group: np.ndarray) -> np.ndarray:
        return self.capacity - np.bincount(group, self.lengths).astype(np.int64)

    def fitness(self, group: np.ndarray) -> tuple[int, float]:
        """Fewer groups first, then more uneven filling, which leaves room where it is of use."""
        fill = self.capacity - self.rooms(group)
        return -len(fill), float((fill.astype(float) ** 2).sum())

    def best_fit(self, group: np.ndarray, jitter: float = 0.0) -> np.ndarray:
        """Place the pieces without a group (-1), longest first, where they leave the least room, and number groups anew."""
        placed = group >= 0
        _, group[placed] = np.unique(group[placed], return_inverse=True)
        free = (self.capacity - np.bincount(group[placed], self.lengths[placed])).astype(np.int64)
        slots: dict[int, list[int]] = {}
        for g, room in enumerate(free.tolist()):
            slots.setdefault(room, []).append(g)
        rooms, groups = sum(1 << room for room in slots), len(free)
        items = np.flatnonzero(~placed)
        order = np.argsort(-self.lengths[items] * (1 + jitter * self.random.random(len(items))), kind="stable")
        for i in items[order].tolist():
            length = int(self.lengths[i])
            if fitting := rooms >> length:
                room = length + (fitting & -fitting).bit_length() - 1
                g = slots[room].pop()
                if not slots[room]:
                    rooms ^= 1 << room
            else:
                g, room, groups = groups, self.capacity, groups + 1
            group[i] = g
            room -= length
            if not slots.get(room):
                slots[room] = []
                rooms |= 1 << room
            slots[room].append(g)
        return group

    def cross(self, into: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Put a random half of the other parent's fullest groups into a copy of the first one."""
        room = self.rooms(other)
        chosen = (room <= np.median(room)) & (self.random.random(len(room)) < 0.5)
        moved = chosen[other]
        child = into.copy()
        child[np.isin(into, into[moved])] = -1
        child[moved] = other[moved] + len(into)
        return self.best_fit(child)

    def rebuilt(self, patterns: list[tuple[int, ...]]) -> np.ndarray:
        """A grouping that starts from length patterns of another island, as far as there are pieces of those lengths."""
        group = np.full(len(self.lengths), -1)
        stock: dict[int, list[int]] = {}
        for i, length in enumerate(self.lengths.tolist()):
            stock.setdefault(length, []).append(i)
        for g, pattern in enumerate(patterns):
            if all(len(stock.get(x, ())) >= pattern.count(x) for x in pattern):
                for x in pattern:
                    group[stock[x].pop()] = g
        return self.best_fit(group)

    def evolve(self, started: list[np.ndarray], generations: int, population: int) -> np.ndarray:
        """The best grouping after some generations; each child takes the place of the worst member if it is better."""
        empty = np.full(len(self.lengths), -1)
        members = [*started, self.best_fit(empty.copy())]
        members += [self.best_fit(empty.copy(), 0.1) for _ in range(population - len(members))]
        least = -(-int(self.lengths.sum()) // self.capacity)
        for _ in range(generations):
            members.sort(key=self.fitness, reverse=True)
            if -self.fitness(members[0])[0] == least:
                break
            a, b = self.random.choice(len(members), 2, replace=False)
            child = self.cross(members[min(a, b)], members[max(a, b)])
            if self.fitness(child) > self.fitness(members[-1]):
                members[-1] = child
        return max(members, key=self.fitness)


def pack(cuts: DataFrame, capacity: int = CAPACITY, island_pieces: int = ISLAND_PIECES, epochs: int = EPOCHS,
         generations: int = GENERATIONS, population: int = POPULATION) -> DataFrame:
    """Give each piece (doc_id, piece, length and any other columns) a sequence_id and an offset in it.

    No sequence is longer than `capacity` and its pieces follow each other from 0 without gaps. Pieces of full length
    stand alone. The work of an island is bounded by `island_pieces`; the number of islands grows with the table.
    """
    keep = cuts.columns
    rows = stored(cuts.withColumn("__draw", F.monotonically_increasing_id()))
    full = rows.filter(F.col("length") == capacity).select(*keep, (-1 - F.col("__draw")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    open_rows = rows.filter(F.col("length") < capacity)
    islands = max(1, -(-open_rows.count() // island_pieces))
    state = open_rows.withColumn("__island", F.pmod(F.xxhash64("__draw"), F.lit(islands)).cast("int")).withColumn("__group", F.lit(-1).cast("long"))
    migrants = None
    for epoch in range(epochs):
        last = epoch == epochs - 1

        def evolve(own: pd.DataFrame, arrived: pd.DataFrame | None = None, epoch: int = epoch) -> pd.DataFrame:
            if own.empty:
                return own
            own = own.sort_values("__draw", ignore_index=True)
            lengths = own["length"].to_numpy()
            island = Island(lengths, capacity, int(own["__island"].iloc[0]) * 31 + epoch)
            started = [] if epoch == 0 else [own["__group"].to_numpy().copy()]
            if arrived is not None and len(arrived):
                started.append(island.rebuilt([tuple(x) for x in arrived["lengths"]]))
            return own.assign(__group=island.evolve(started, generations, population))

        groups = state.groupBy("__island")
        state = stored(groups.applyInPandas(lambda own: evolve(own), state.schema) if migrants is None
                       else groups.cogroup(migrants.groupBy("__island")).applyInPandas(lambda own, arrived: evolve(own, arrived), state.schema))
        if not last and islands > 1:
            filled = state.groupBy("__island", "__group").agg(F.sort_array(F.collect_list("length")).alias("lengths"), F.sum("length").alias("fill"), F.count("*").alias("n"))
            exact = filled.filter((F.col("n") > 1) & (F.col("fill") == capacity) & (F.pmod(F.xxhash64("__group"), F.lit(max(1, island_pieces // 4 // MIGRANTS))) == 0))
            migrants = exact.select(F.pmod(F.col("__island") + 1, F.lit(islands)).cast("int").alias("__island"), "lengths")
    before = "sum(length) over (partition by __island, __group order by __draw rows between unbounded preceding and 1 preceding)"
    packed = state.select(*keep, (F.col("__island").cast("long") * (1 << 32) + F.col("__group")).alias("sequence_id"), F.expr(f"coalesce({before}, 0L)").alias("offset"))
    return packed.unionByName(full)


def read_vocabulary(folder: str) -> str:
    """The tokenizer file of a folder on the driver; its content goes to the executors."""
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def run_packing(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    vocabulary = read_vocabulary(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return pack(pieces(read(spark, tables_dir, "documents"), vocabulary))
