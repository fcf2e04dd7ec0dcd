"""Phrases whose words stand together more often than chance, mined from the counts of padded longest windows.

Every word starts one window of as many words as the longest phrase; where a piece of text ends earlier, the window is
padded with nulls. Only those windows are counted. A phrase is a prefix of the windows that start where it occurs, so
ROLLUP over the window's columns sums the counts of all shorter phrases, and its totals are the numbers of words.

Most windows hold rare pairs of words and could never matter. First passes add up hashed counts of words and pairs, and
then of triples of such pairs, in tables of fixed size; a window ends before a run whose bucket stays below the least
count. Runs that share a bucket can only keep each other, so no frequent phrase is lost, and what is broadcast never grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockade.llm.jobs import read, stored, tidy
from stockade.llm.text import Words, blocks, byte_class, lower_ascii, mix, utf8_buffer, words

LONGEST = 5
LEAST = 100
KEPT = 2000
NO_LANGUAGE = "und"
#: Buckets of the hashed counts are 2^27 bits; they are added up in parts of 2^16.
BUCKET_BITS = 27
PART_BITS = 16
TEXT_BYTES = 1 << 21
#: Sentence marks and line breaks end a piece; words are what spaces and tabs leave of it.
PIECE_END = ~byte_class([(ord(c), ord(c)) for c in ".,;:!?"] + [(0x0A, 0x0D)])
WORD = byte_class([(0x20, 0x20), (0x09, 0x0D)] + [(ord(c), ord(c)) for c in ".,;:!?"])


def shifted(values: np.ndarray, by: int, fill: int | bool) -> np.ndarray:
    """The value `by` places further on, for every place."""
    return np.append(values[by:], np.full(min(by, len(values)), fill, values.dtype))


def read_words(batch: pa.RecordBatch) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
    """Blocks of whole texts: the words, the language number of each, and whether the next word belongs to the same piece.

    Word hashes depend on the language too.
    """
    languages = batch["lang"].dictionary_encode()
    seeds = np.array([xxhash.xxh3_64_intdigest(x) for x in languages.dictionary.to_pylist()], np.uint64)
    number = languages.indices.to_numpy()
    data, offsets = utf8_buffer(batch["text"])
    for low, high in blocks(offsets, TEXT_BYTES):
        found = words(data[: offsets[high]], offsets[low : high + 1], WORD, lower_ascii())
        piece = np.cumsum(PIECE_END[found.data])[found.start] if len(found.start) else found.start
        language = number[low:high][found.text]
        found.hash = mix(found.hash ^ seeds[language])
        yield found, language, (shifted(piece, 1, -1) == piece) & (shifted(found.text, 1, -1) == found.text)


def open_runs(found: Words, goes_on: np.ndarray, tables: list[np.ndarray], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size up to `longest`: whether the run from each word may be frequent, as far as tables tell, and its bucket."""
    value, before = found.hash, np.ones(len(found.hash), bool)
    for size in range(1, longest + 1):
        if size > 1:
            value = mix(value * np.uint64(3) + shifted(found.hash, size - 1, 0))
            before = before & shifted(before, 1, False) & goes_on
        bucket = (value >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        if (known := max(0, size - 2)) < len(tables):
            before = before & (tables[known][bucket >> 3] >> (7 - (bucket & 7)).astype(np.uint8) & 1).astype(bool)
        yield before, bucket


def unpacked(parts: dict[int, bytes]) -> np.ndarray:
    """One bit for each bucket."""
    bits = np.zeros(1 << (BUCKET_BITS - 3), np.uint8)
    for part, own in parts.items():
        bits[part << (PART_BITS - 3) : (part + 1) << (PART_BITS - 3)] = np.frombuffer(own, np.uint8)
    return bits


def frequent_buckets(texts: DataFrame, least: int, known: list[dict[int, bytes]]) -> dict[int, bytes]:
    """For each part of a table of hashed counts, a bit for each bucket: whether its runs reach `least` together.

    The first table is for words and pairs, the next for the triples that it leaves. A block of texts adds at most 255
    to a bucket, so a higher `least` is lowered to that, which only keeps more.
    """
    shared = texts.sparkSession.sparkContext.broadcast(known)

    @tidy
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [unpacked(parts) for parts in shared.value]
        for batch in batches:
            for found, _, goes_on in read_words(batch):
                runs = list(open_runs(found, goes_on, tables, len(tables) + 2))[-2 if not tables else -1 :]
                bucket, n = np.unique(np.concatenate([bucket[may] for may, bucket in runs]), return_counts=True)
                parts, first = np.unique(bucket >> PART_BITS, return_index=True)
                ends = np.append(first, len(bucket))
                places, counts = (bucket & ((1 << PART_BITS) - 1)).astype("<u2"), np.minimum(n, 255).astype(np.uint8)
                cut = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), cut(places), cut(counts)], ["part", "places", "counts"])

    @tidy
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, places, counts in zip(*(batch[c].to_pylist() for c in ("part", "places", "counts")), strict=True):
                own = total.setdefault(part, np.zeros(1 << PART_BITS, np.uint8))
                at = np.frombuffer(places, "<u2")
                own[at] = np.minimum(own[at].astype(np.uint16) + np.frombuffer(counts, np.uint8), 255)
        bits = [np.packbits(x >= min(least, 255)).tobytes() for x in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(bits, pa.binary())], ["part", "bits"])

    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (texts.mapInArrow(count, "part int, places binary, counts binary").repartition(partitions, "part")
             .mapInArrow(add, "part int, bits binary").collect())
    return {r["part"]: bytes(r["bits"]) for r in found}


def longest_windows(texts: DataFrame, longest: int, least: int) -> DataFrame:
    """(lang, w1, w2, ..., n): how often each padded window starts, counted within blocks of texts.

    A window ends early where the next run cannot be frequent, and a word that cannot be frequent leaves it empty.
    """
    names = [f"w{i + 1}" for i in range(longest)]
    known: list[dict[int, bytes]] = []
    for _ in range(2):
        known.append(frequent_buckets(texts, least, known))
    shared = texts.sparkSession.sparkContext.broadcast(known)

    @tidy
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [unpacked(parts) for parts in shared.value]
        for batch in batches:
            languages = batch["lang"].dictionary_encode().dictionary
            for found, language, goes_on in read_words(batch):
                ends = np.append(0, np.cumsum(found.end - found.start)).astype(np.int64)
                text = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(found.data[WORD[found.data]])])
                coded = text.dictionary_encode()
                number = coded.indices.to_numpy().astype(np.int64)
                columns = [np.where(may, shifted(number, i, -1), -1) for i, (may, _) in enumerate(open_runs(found, goes_on, tables, longest))]
                counted = pa.table([language, *columns], ["lang", *names]).group_by(["lang", *names], use_threads=False).aggregate([([], "count_all")])
                taken = [coded.dictionary.cast(pa.large_string()).take(pa.array(x, mask=x < 0)) for x in (counted[c].to_numpy() for c in names)]
                yield pa.RecordBatch.from_arrays([languages.take(counted["lang"].combine_chunks()), *[x.cast(pa.string()) for x in taken], counted["count_all"].combine_chunks()], ["lang", *names, "n"])

    return texts.mapInArrow(each, f"lang string, {', '.join(f'{c} string' for c in names)}, n long")


def phrase_counts(texts: DataFrame, longest: int, least: int) -> DataFrame:
    """(lang, size, phrase, words, f) of each phrase that occurs `least` times or more; size 0 has the number of all words."""
    names = [f"w{i + 1}" for i in range(longest)]
    windows = longest_windows(texts, longest, least).groupBy("lang", *names).agg(F.sum("n").alias("n"))
    summed = texts.sparkSession.sql(
        f"""SELECT lang, {', '.join(names)}, {longest} - CAST(log2(grouping_id() + 1) AS INT) AS size, SUM(n) AS f
            FROM {{windows}} GROUP BY lang, ROLLUP({', '.join(names)})""", windows=windows)
    last = F.element_at(F.array(*names), F.greatest("size", F.lit(1)))
    return (summed.filter((F.col("size") == 0) | (last.isNotNull() & (F.col("f") >= least)))
            .select("lang", "size", F.concat_ws(" ", *names).alias("phrase"), F.slice(F.array(*names), 1, F.greatest("size", F.lit(1))).alias("words"), "f"))


def joined(start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice("words", start, size), " ")


def collocations(documents: DataFrame, longest: int = LONGEST, least: int = LEAST, kept: int = KEPT, covered: int = 100) -> DataFrame:
    """The `kept` best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase has 2 to `longest` words inside one piece of text and occurs `least` times or more (`a`). Cut in two parts
    that occur `l` and `r` times among `n` words, it scores floor(1000 * a * n / (l * r)); the cut with the lowest score
    counts, the earliest one of equals. A phrase goes if a longer one that contains it has at least `covered` percent
    of its occurrences. Equal scores are ordered by `a`, then by the phrase's bytes. Null texts have no words, a null
    language is `und`, repeated rows count each time, other columns are ignored and an empty table gives no rows.
    """
    texts = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    counts = stored(phrase_counts(texts, longest, least))
    phrases = counts.filter("size > 0").select("lang", "phrase", "f")
    long = counts.filter("size > 1")
    cuts = long.select("lang", "phrase", "words", "size", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", joined(1, F.col("cut")).alias("first"), joined(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("rest"))
    parts = (cuts.join(phrases.toDF("lang", "first", "l"), ["lang", "first"]).join(phrases.toDF("lang", "rest", "r"), ["lang", "rest"])
             .join(counts.filter("size = 0").select("lang", F.col("f").alias("n")), "lang"))
    score = F.expr("CAST(1000 * CAST(a AS DECIMAL(17,0)) * CAST(n AS DECIMAL(17,0)) AS DECIMAL(38,0)) DIV (CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(19,0)))")
    scored = (parts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")))
    inner = (long.filter("size > 2").select("lang", "words", "size", "f", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("k"))
             .select("lang", "words", "f", "k", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("k") + 1)).alias("i"))
             .groupBy("lang", joined(F.col("i"), F.col("k")).alias("phrase")).agg(F.max("f").alias("longer")))
    alone = scored.join(inner, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    found = alone.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    order = F.col("score").desc(), F.col("a").desc(), F.col("phrase")
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))  # most phrases of a language are left out before its best ones meet
    near = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).filter(F.col("rank") <= kept)
    return (near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= kept)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def run_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best phrases of each language over all documents."""
    return collocations(read(spark, tables_dir, "documents"))
