"""Remove long byte strings that occur more than once in a corpus, with a distributed sparse suffix array.

A suffix is sorted for some places of a text only: for every string of the minimum length, the inner substring with the
lowest hash marks one place, the same in each of its occurrences. The strings that share a mark form a run. Splitters
taken from a sample range-partition the suffixes by their leading token, a hash of the bytes at the mark; each bucket
sorts its own by that token and then by the rest of the run, and compares neighbours:

* a leading token that occurs once belongs to no repeated string;
* equal runs are repeated as a whole;
* different runs with one leading token may share some of their strings. Those runs are compared string by string,
  and so are runs whose token is too frequent for one bucket and lies across several.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockade.llm.jobs import if_small, read, stored, tidy
from stockade.llm.text import blocks, prefix_hashes, range_hash, utf8_buffer

LENGTH = 200
SAMPLE_TEXTS = 2_000
#: Most different runs with one leading token that one task compares; more are compared by joins with lists of strings.
TOGETHER = 32
SLICE = 4096
#: Buckets for each shuffle partition, so that partitions get even shares.
FINER = 16
REPEATED, NEAR, WIDE = 0, 1, 2


def runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text, first start, number of starts, leading token, whole run) of each run of strings with one mark."""
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    inner = length // 2
    total = prefix_hashes(data)
    token = range_hash(total, slice(0, len(data) - inner + 1), slice(inner, len(data) + 1))
    lowest = token >> np.uint64(32) << np.uint64(32) | np.arange(len(token), dtype=np.uint64)
    span, wide = 1, length - inner + 1
    while span < wide:
        step = min(span, wide - span)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        span += step
    outside = np.zeros(len(data) + 1, np.int32)
    np.add.at(outside, np.maximum(offsets[:-1], offsets[1:] - length + 1), 1)
    np.add.at(outside, offsets[1:], -1)
    start = np.flatnonzero(np.cumsum(outside[: len(lowest)]) == 0)
    mark = (lowest[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (mark[1:] != mark[:-1]) | (start[1:] != start[:-1] + 1)])) if len(start) else none
    count = np.diff(np.append(first, len(start)))
    begin = start[first]
    text = np.searchsorted(offsets, begin, side="right") - 1
    whole = range_hash(total, begin, begin + count + length - 1)
    return text, begin - offsets[text], count, token[mark[first]], whole


def sampled_tokens(texts: DataFrame, length: int, rows: int) -> np.ndarray:
    """Sorted leading tokens of about `rows` texts."""
    share = rows / max(rows, texts.count())

    @tidy
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_buffer(batch["text"])
            for low, high in blocks(offsets):
                yield pa.RecordBatch.from_arrays([pa.array(runs(data, offsets[low : high + 1], length)[3].view(np.int64))], ["token"])

    found = texts.filter(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1_000_003)) < share * 1_000_003).mapInArrow(each, "token long").toPandas()
    return np.sort(found["token"].to_numpy(np.int64).view(np.uint64))


def suffixes(texts: DataFrame, length: int, buckets: int, tokens: np.ndarray) -> DataFrame:
    """(bucket, across, token, whole, key, place) of all runs; a place is the first start times 1024 plus the number of starts."""
    splitters = tokens[np.arange(1, buckets) * len(tokens) // buckets] if len(tokens) else tokens
    value, often = np.unique(tokens, return_counts=True)
    shared = texts.sparkSession.sparkContext.broadcast((splitters, value[(often > 3) & (often * buckets > len(tokens) * FINER // 4)]))

    @tidy
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitters, frequent = shared.value
        for batch in batches:
            data, offsets = utf8_buffer(batch["text"])
            keys = batch["key"].to_numpy()
            for low, high in blocks(offsets):
                text, start, count, token, whole = runs(data, offsets[low : high + 1], length)
                across = np.isin(token, frequent)
                bucket = np.where(across, (keys[low + text] ^ start) % buckets, np.searchsorted(splitters, token))
                columns = bucket, across, token.view(np.int64), whole.view(np.int64), keys[low + text], start * 1024 + count
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["bucket", "across", "token", "whole", "key", "place"])

    return texts.mapInArrow(each, "bucket long, across boolean, token long, whole long, key long, place long")


@tidy
def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort whole buckets and tell runs that are repeated from runs that others may share strings with."""
    if not (seen := list(batches)):
        return
    table = pa.Table.from_batches(seen)
    token, whole, across, key, place = (table[c].to_numpy() for c in ("token", "whole", "across", "key", "place"))
    order = np.argsort(token)
    tied = np.zeros(len(order) + 1, bool)
    tied[1:-1] = token[order][1:] == token[order][:-1]
    again = np.flatnonzero(tied[1:] | tied[:-1])
    order[again] = order[again][np.lexsort((whole[order[again]], token[order[again]]))]  # only ties need the rest
    keep = tied[1:] | tied[:-1] | across[order]
    order = order[keep]
    token, whole, across, key, place = token[order], whole[order], across[order], key[order], place[order]
    first = np.ones(len(order), bool)
    first[1:] = token[1:] != token[:-1]
    new = first.copy()
    new[1:] |= whole[1:] != whole[:-1]
    group, run = np.cumsum(first) - 1, np.cumsum(new) - 1
    kinds = np.bincount(group, new, len(order) or 1)[group] if len(order) else np.zeros(0)
    repeated = np.bincount(run)[run] > 1 if len(order) else np.zeros(0, bool)
    compare = new & ((kinds > 1) | across)
    kind = np.where(across | (kinds > TOGETHER), WIDE, NEAR)
    both = np.concatenate([np.flatnonzero(repeated), np.flatnonzero(compare)])
    kind = np.concatenate([np.full(repeated.sum(), REPEATED), kind[compare]]).astype(np.int32)
    yield pa.RecordBatch.from_arrays([pa.array(key[both]), pa.array(place[both]), pa.array(token[both]), pa.array(kind)], ["key", "place", "token", "kind"])


def run_strings(texts: DataFrame, length: int) -> DataFrame:
    """(key, place, token, kind, strings) with the hashes of all strings of the listed runs."""
    @tidy
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, listed in zip(batch["key"].to_pylist(), batch["text"], batch["listed"].to_pylist(), strict=True):
                total = prefix_hashes(np.frombuffer(text.as_py().encode(), np.uint8))
                rows = []
                for r in listed:
                    at = r["place"] // 1024 + np.arange(r["place"] % 1024)
                    rows.append({**r, "key": key, "strings": range_hash(total, at, at + length).view(np.int64)})
                yield pa.RecordBatch.from_pylist(rows, STRINGS)

    return texts.mapInArrow(each, "key long, place long, token long, kind int, strings array<long>")


STRINGS = pa.schema([("key", pa.int64()), ("place", pa.int64()), ("token", pa.int64()), ("kind", pa.int32()), ("strings", pa.list_(pa.int64()))])


@tidy
def shared_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The starts whose string occurs in another run of the same task, as places."""
    if not (seen := list(batches)):
        return
    table = pa.Table.from_batches(seen).combine_chunks()
    strings = table["strings"].combine_chunks().flatten().to_numpy()
    place = table["place"].to_numpy()
    size = place % 1024
    row = np.repeat(np.arange(len(place)), size)
    inside = np.arange(len(strings)) - np.repeat(np.cumsum(size) - size, size)
    order = np.argsort(strings)
    same = strings[order][1:] == strings[order][:-1]
    hit = np.zeros(len(strings), bool)
    hit[order[1:][same]] = hit[order[:-1][same]] = True
    at = np.flatnonzero(hit)
    joined = np.flatnonzero(np.concatenate([[True], (np.diff(at) > 1) | (np.diff(row[at]) > 0)])) if len(at) else at
    count = np.diff(np.append(joined, len(at)))
    first = at[joined]
    yield pa.RecordBatch.from_arrays([pa.array(table["key"].to_numpy()[row[first]]), pa.array((place[row[first]] // 1024 + inside[first]) * 1024 + count)], ["key", "place"])


@tidy
def listed_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The starts of each run whose string is in the list `shared`, as places."""
    for batch in batches:
        keys, places = [], []
        for key, place, strings, shared in zip(batch["key"].to_pylist(), batch["place"].to_pylist(), batch["strings"], batch["shared"], strict=True):
            at = np.flatnonzero(np.isin(strings.values.to_numpy(), shared.values.to_numpy()))
            for part in np.split(at, np.flatnonzero(np.diff(at) > 1) + 1) if len(at) else ():
                keys.append(key)
                places.append((place // 1024 + int(part[0])) * 1024 + len(part))
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(places, pa.int64())], ["key", "place"])


def repeated_parts(documents: DataFrame, length: int, sample_texts: int) -> DataFrame:
    """(key, parts): for the hash of a text, its maximal repeated parts as alternating starts and ends in bytes."""
    spark = documents.sparkSession
    texts = documents.filter(F.octet_length("text") >= length).select(F.xxhash64("text").alias("key"), "text")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_runs = (suffixes(texts, length, partitions * FINER, sampled_tokens(texts, length, sample_texts)).repartition(partitions, "bucket")
                   .mapInArrow(compare_neighbours, "key long, place long, token long, kind int"))
    found = stored(sorted_runs)
    listed = stored(found.filter(F.col("kind") != REPEATED).groupBy("key").agg(F.collect_set(F.struct("place", "token", "kind")).alias("listed")))
    strings = stored(run_strings(texts.join(listed, "key").dropDuplicates(["key"]), length))
    near = strings.filter(F.col("kind") == NEAR).repartition(partitions, "token").mapInArrow(shared_strings, "key long, place long")
    across = strings.filter(F.col("kind") == WIDE)
    twice = stored(across.select("token", F.explode("strings").alias("string")).groupBy("token", "string").agg(F.count("*").alias("n")).filter("n > 1"))
    slices = twice.groupBy("token").agg(F.ceil(F.count("*") / SLICE).alias("slices"))
    lists = twice.join(slices, "token").groupBy("token", F.pmod("string", "slices").alias("slice")).agg(F.collect_list("string").alias("shared"))
    wide = across.join(lists, "token").mapInArrow(listed_strings, "key long, place long")

    @tidy
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for places in batch["places"]:
                place = np.sort(places.values.to_numpy())
                start, end = place // 1024, np.maximum.accumulate(place // 1024 + place % 1024 + length - 1)
                cut = np.flatnonzero(start[1:] > end[:-1]) + 1
                parts.append(np.stack([start[np.append(0, cut)], end[np.append(cut, len(end)) - 1]], axis=1).ravel())
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(parts, pa.list_(pa.int64()))], ["key", "parts"])

    places = found.filter(F.col("kind") == REPEATED).select("key", "place").union(near).union(wide)
    return stored(places.groupBy("key").agg(F.collect_set("place").alias("places")).mapInArrow(merge, "key long, parts array<long>"))


def remove_repeated(documents: DataFrame, length: int = LENGTH, sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """All columns of each document, its text without repeated parts, and n_bytes, n_removed, n_spans, kept_sha256.

    A byte goes if a string of `length` bytes that covers it starts anywhere else too, in this or another document;
    all occurrences go. `n_spans` counts maximal removed runs and `kept_sha256` is the hash of the bytes that stay; in
    `text`, a character that lost some of its bytes is left out. A null text has no bytes and stays null; shorter texts
    stay as they are. Repeated rows are copies of each other like any two documents. New columns replace columns of
    the same name.
    """
    parts = repeated_parts(documents, length, sample_texts)
    keep = [c for c in documents.columns if c not in ("n_bytes", "n_removed", "n_spans", "kept_sha256")]
    rows = documents.select(*keep, F.xxhash64("text").alias("__key")).join(if_small(parts.toDF("__key", "__parts"), F.size("__parts")), "__key", "left").drop("__key")

    @tidy
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, cuts in zip(batch["text"], batch["__parts"], strict=True):
                text = text.as_py()
                raw, cuts = (text or "").encode("utf-8", "surrogatepass"), cuts.as_py() or []
                rest = b"".join(raw[a:b] for a, b in zip([0, *cuts[1::2]], [*cuts[::2], len(raw)], strict=True)) if cuts else raw
                kept.append(text if not cuts else rest.decode("utf-8", "ignore"))
                counts.append((len(raw), len(raw) - len(rest), len(cuts) // 2, hashlib.sha256(rest).hexdigest()))
            columns = {c: batch[c] for c in keep} | {"text": pa.array(kept, pa.string())}
            new = [pa.array([c[i] for c in counts], pa.int64() if i < 3 else pa.string()) for i in range(4)]
            yield pa.RecordBatch.from_arrays([*columns.values(), *new], [*columns, "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    schema = rows.drop("__parts").schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept_sha256", "string")
    return rows.mapInArrow(each, schema)


def run_repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur more than once."""
    return remove_repeated(read(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
