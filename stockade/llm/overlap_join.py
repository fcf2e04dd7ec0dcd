"""Near-duplicate texts: an exact similarity join on sets of word n-grams, as a blocked product of the sparse matrix
document by n-gram with itself.

Only the rarest n-grams of a document are multiplied: two sets that are similar enough share one of them. A column of
the matrix gives the pairs worth counting: each document with the column's first document and its neighbours, which
links groups of copies without listing all their pairs. Bounds from set sizes, places in the order and set parities
discard pairs before their overlap is counted on whole texts. What is still apart afterwards, though it shares a column, is compared
in a second product, so no link between different groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockade.llm.components import components
from stockade.llm.jobs import if_small, read, stored, tidy
from stockade.llm.text import NON_SPACE, blocks, lower_ascii, utf8_buffer, words

WORDS = 4
PERCENT = 85
ORDERING_TEXTS = 8_000
#: N-grams that a task holds while it counts them, and the most whose counts every task gets.
HELD_GRAMS = 1 << 21
COMMON_GRAMS = 1 << 20


def gram_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    data, offsets = utf8_buffer(texts)
    for low, high in blocks(offsets):
        text, value = words(data[: offsets[high]], offsets[low : high + 1], NON_SPACE, lower_ascii()).grams(size, short=True)
        if len(text) and (text[1:] < text[:-1]).any():
            order = np.argsort(text, kind="stable")
            text, value = text[order], value[order]
        ends = np.searchsorted(text, np.arange(high - low + 1))
        for a, b in zip(ends[:-1], ends[1:]):
            own = np.sort(value[a:b])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own


def parity(own: np.ndarray) -> bytes:
    """A bit for each of about as many places as the set has n-grams: whether an odd number of them falls there."""
    places = 1 << max(6, len(own).bit_length())
    return np.packbits(np.bincount((own % np.uint64(places)).astype(np.int64), minlength=places) % 2 == 1).tobytes()


def least_difference(one: bytes, other: bytes) -> int:
    """A lower bound, from their parities, for the number of n-grams that only one of two sets holds.

    An n-gram of both sets flips the same bit twice, so each differing bit needs an n-gram of its own. The longer parity
    is folded to the length of the shorter.
    """
    short, long = sorted((np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)), key=len)
    return int(np.bitwise_count(np.bitwise_xor.reduce(long.reshape(-1, len(short))) ^ short).sum())


def common_grams(texts: DataFrame, size: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams that several texts share, and about how many do; the most frequent ones, if there are many.

    All texts are counted, in parts of at most `rows`, and an n-gram counts where a part holds it twice. So one that a
    given number of texts share is found in a large table too. The counts only set the order in which n-grams are
    multiplied, frequent ones last; results do not depend on them.
    """
    def repeated(held: list[np.ndarray]) -> pa.RecordBatch:
        grams, n = np.unique(np.concatenate([*held, np.zeros(0, np.uint64)]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(grams[n > 1].view(np.int64)), pa.array(n[n > 1])], ["gram", "n"])

    @tidy
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for batch in batches:
            for own in gram_sets(batch["text"], size):
                held.append(own)
                total += len(own)
                if len(held) >= rows or total >= HELD_GRAMS:
                    yield repeated(held)
                    held, total = [], 0
        yield repeated(held)

    counts = stored(texts.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).filter("n >= 3"))
    least, known = 3, 0
    for power, grams in counts.groupBy(F.floor(F.log2("n")).alias("power")).agg(F.count("*")).orderBy(F.desc("power")).collect():
        if (known := known + grams) > COMMON_GRAMS:
            least = 2 ** (power + 1)
            break
    found = counts.filter(F.col("n") >= least).toPandas()
    grams = found["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(grams)
    return grams[order], found["n"].to_numpy(np.int64)[order]


def signatures(documents: DataFrame, size: int, percent: int, rows: int) -> DataFrame:
    """(doc_id, text_key, key, n, parity, rare): hashes of the text and of its n-gram set, the set's size and parity, and its rarest n-grams."""
    shared = documents.sparkSession.sparkContext.broadcast(common_grams(documents.select("text"), size, rows))

    @tidy
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, often = shared.value
        for batch in batches:
            keys, counts, parities, rare = [], [], [], []
            for own in gram_sets(batch["text"], size):
                n = len(own)
                keys.append(xxhash.xxh3_64_intdigest(own.tobytes()) - (1 << 63))
                counts.append(n)
                parities.append(parity(own))
                if n and len(common):
                    at = np.minimum(np.searchsorted(common, own), len(common) - 1)
                    own = own[np.argsort(np.where(common[at] == own, often[at], 0), kind="stable")]
                rare.append(own[: n - -(-percent * n // 100) + 1 if n else 0].view(np.int64))
            ends = np.concatenate([[0], np.cumsum([len(x) for x in rare])]).astype(np.int32)
            values = np.concatenate([*rare, np.zeros(0, np.int64)]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(keys, pa.int64()), pa.array(counts, pa.int64()), pa.array(parities, pa.binary()),
                                              pa.ListArray.from_arrays(pa.array(ends), pa.array(values))], ["doc_id", "text_key", "key", "n", "parity", "rare"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        each, f"doc_id {kind}, text_key long, key long, n long, parity binary, rare array<long>")


def may_link(one: str, other: str, percent: int) -> Column:
    """Whether the overlap can suffice when two sets share no n-gram before the places given.

    A place is the position in the order times 2^32 plus the set's size.
    """
    size = lambda place: F.col(place).bitwiseAND(F.lit((1 << 32) - 1))
    left = lambda place: size(place) - F.shiftright(F.col(place), 32)
    most = F.least(left(one), left(other))
    return 100 * most >= percent * (size(one) + size(other) - most)


def close_enough(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of keys without those whose parities differ too much for a link; none that links is left out."""
    @tidy
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = [least_difference(a.as_py(), b.as_py()) for a, b in zip(batch["parity_a"], batch["parity_b"], strict=True)]
            sizes = batch["n_a"].to_numpy() + batch["n_b"].to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array((100 + percent) * np.array(apart, np.int64) <= (100 - percent) * sizes))

    sets = rows.select("key", "n", "parity").dropDuplicates(["key"])
    first, second = (sets.toDF(side, f"n_{side}", f"parity_{side}") for side in "ab")
    return pairs.select("a", "b").join(first, "a").join(second, "b").mapInArrow(each, "a long, b long")


def overlapping(pairs: DataFrame, documents: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Those pairs (a, b) of keys whose texts' n-gram sets overlap enough; one text stands for each key."""
    pairs = stored(close_enough(pairs, rows, percent))
    needed = pairs.select(F.col("a").alias("key")).union(pairs.select(F.col("b").alias("key"))).distinct()
    chosen = stored(rows.select("key", "text_key").join(needed, "key", "left_semi").groupBy("key").agg(F.min("text_key").alias("text_key")))
    texts = stored(documents.select("text", F.xxhash64("text").alias("text_key")).join(if_small(chosen), "text_key").dropDuplicates(["key"]).select("key", "text"))

    @tidy
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for one, other in zip(gram_sets(batch["text_a"], size), gram_sets(batch["text_b"], size), strict=True):
                both = len(np.intersect1d(one, other, assume_unique=True))
                kept.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    first = texts.select(F.col("key").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("key").alias("b"), F.col("text").alias("text_b"))
    return pairs.select("a", "b").join(first, "a").join(second, "b").mapInArrow(each, "a long, b long")


def grouped(documents: DataFrame, size: int, percent: int, ordering_texts: int) -> DataFrame:
    """(doc_id, text_key, key, n, component) of each document; linked documents have one component."""
    rows = stored(signatures(documents, size, percent, ordering_texts))
    column = Window.partitionBy("gram").orderBy("place", "key")
    whole = column.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spot = F.struct("key", "place")
    product = (rows.select(F.posexplode("rare").alias("at", "gram"), "rare", "key", "n")
               .select("gram", F.get("rare", F.col("at") - 1).alias("before"), "key", (F.col("at").cast("long") * (1 << 32) + F.col("n")).alias("place"))
               .withColumn("few", F.min("key").over(whole) == F.max("key").over(whole))
               .withColumn("near", F.array(F.first(spot).over(whole), F.lag(spot, 1).over(column), F.lag(spot, 2).over(column))))
    shared = stored(product.filter(~F.col("few")).drop("few"))
    near = (shared.select("key", "place", F.explode("near").alias("other")).select("key", "place", F.col("other.key").alias("other"), F.col("other.place").alias("spot"))
            .filter((F.col("key") != F.col("other")) & may_link("place", "spot", percent)))
    tried = stored(near.select(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b")).distinct())
    links = stored(overlapping(tried, documents, rows, size, percent))
    names = components(links)

    placed = stored(shared.select("gram", "before", "key", "place").distinct().join(names.withColumnRenamed("node", "key"), "key", "left")
                    .withColumn("component", F.coalesce("component", "key")))
    apart = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("gram")
    left = placed.join(apart, "gram")
    right = left.select("gram", F.col("before").alias("prior"), F.col("key").alias("other"), F.col("place").alias("spot"), F.col("component").alias("beyond"))
    first = F.coalesce(F.col("before") != F.col("prior"), F.lit(True))  # a pair that also shares the n-gram before has been found there
    rest = stored(left.join(right, (left["gram"] == right["gram"]) & (F.col("component") < F.col("beyond")) & first & may_link("place", "spot", percent))
            .select(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b")).distinct().join(tried, ["a", "b"], "left_anti"))
    more = stored(overlapping(rest, documents, rows, size, percent))
    if not more.isEmpty():
        names = components(links.union(more))

    return (rows.select("doc_id", "text_key", "key", "n").join(names.withColumnRenamed("node", "key"), "key", "left")
            .withColumn("component", F.coalesce("component", "key")))


def similar_documents(documents: DataFrame, size: int = WORDS, percent: int = PERCENT, ordering_texts: int = ORDERING_TEXTS) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, class_id.

    Two documents link when their sets of `size`-word n-grams have a Jaccard similarity of at least `percent` / 100;
    a text of fewer words is one n-gram. `component_id` is the smallest doc_id that links lead to, `class_id` is equal
    for equal sets. Null, empty and blank texts have no set, no links and a null class_id. Rows that share a doc_id are
    judged one by one; a null doc_id is never the smallest. An empty table gives no rows.
    """
    named = grouped(documents, size, percent, ordering_texts)
    smallest = named.filter("n > 0").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return (named.join(smallest, "component", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"),
                    F.when(F.col("n") > 0, F.col("key")).alias("class_id")))


def one_of_each(documents: DataFrame, size: int = 5, percent: int = 80, ordering_texts: int = ORDERING_TEXTS) -> DataFrame:
    """The documents with one of each group of near-duplicates: the one with the smallest doc_id.

    Links are those of `similar_documents`. Documents without words are in no group and stay. Of rows that are equal in
    doc_id and text, one stays.
    """
    named = stored(grouped(documents, size, percent, ordering_texts).select("doc_id", "text_key", "n", "component"))
    first = named.filter("n > 0").groupBy("component").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_key")).alias("first"))
    chosen = stored(first.select(F.col("first.doc_id").alias("__id"), F.col("first.text_key").alias("__key")))
    again = stored(named.filter("n > 0").groupBy(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key")).agg(F.count("*").alias("rows")).filter("rows > 1").drop("rows"))
    same = lambda keys: documents["doc_id"].eqNullSafe(keys["__id"]) & (F.xxhash64(documents["text"]) == keys["__key"])
    kept = documents.join(if_small(chosen), same(chosen), "left_semi")
    if not again.isEmpty():
        kept = kept.join(again, same(again), "left_anti").union(kept.join(again, same(again), "left_semi").dropDuplicates(["doc_id", "text"]))
    return kept.union(documents.filter(~F.coalesce(F.col("text").rlike("[^ \\t-\\r]"), F.lit(False))))


def run_overlap_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: four-word n-grams, similarity of 0.85 or more."""
    return similar_documents(read(spark, tables_dir, "documents")).drop("class_id")
