"""Find benchmark passages in documents with one Aho-Corasick automaton over normalised words.

Words are runs of digits, letters a-z (after lower-casing A-Z) and all bytes above ASCII. Each benchmark item gives its
windows of consecutive words; one scan of a document's normalised words finds every window of every item, and word
numbers lead back to byte offsets in the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockade.llm.jobs import read, stored, tidy

WINDOW = 10
AUTOMATON_BYTES = 32 << 20
WORD_BYTES = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
NORMAL = bytes(b if b in WORD_BYTES else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
ORIGINAL_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

SPAN = "struct<start:int,end:int>"
#: first and last word of an occurrence, and the item it belongs to
HIT = "struct<first:int,last:int,item:string>"


def normal_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(NORMAL).split() if text else []


def windows(words: list[bytes], size: int) -> list[bytes]:
    """All runs of `size` words, each between spaces; fewer words are one window, none give none."""
    return [b" %s " % b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []


def build_automaton(items: list[tuple[str, str]], size: int) -> ahocorasick.Automaton:
    """An automaton whose matches give (number of words, item ids)."""
    owners: dict[bytes, set[str]] = defaultdict(set)
    for item, text in items:
        for window in windows(normal_words(text), size):
            owners[window].add(item)
    automaton = ahocorasick.Automaton()
    for window, ids in owners.items():
        automaton.add_word(window.decode("latin-1"), (window.count(b" ") - 1, sorted(ids)))
    automaton.make_automaton()
    return automaton


def find_hits(automaton: ahocorasick.Automaton, words: list[bytes]) -> list[tuple[int, int, str]]:
    """Every occurrence of a window as (first word, last word, item)."""
    if not len(automaton) or not words:
        return []
    line = b" %s " % b" ".join(words)
    found = list(automaton.iter(line.decode("latin-1")))
    if not found:
        return []
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    last = np.searchsorted(spaces, [end for end, _ in found]) - 1
    return [(int(k) - n + 1, int(k), item) for k, (_, (n, ids)) in zip(last, found, strict=True) for item in ids]


def merged(hits: list[tuple[int, int, str]]) -> list[list[int]]:
    """Maximal runs of hit words as [first, last]."""
    runs: list[list[int]] = []
    for first, last, _ in sorted(hits):
        if runs and first <= runs[-1][1] + 1:
            runs[-1][1] = max(runs[-1][1], last)
        else:
            runs.append([first, last])
    return runs


def scan(documents: DataFrame, items: list[tuple[str, str]], size: int) -> DataFrame:
    """Add the occurrences of the items' windows to the column `hits`."""
    shared = documents.sparkSession.sparkContext.broadcast(items)

    @tidy
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton(shared.value, size)
        for batch in batches:
            hits = [[*(old or ()), *({"first": a, "last": b, "item": i} for a, b, i in find_hits(automaton, normal_words(text.as_py())))]
                    for text, old in zip(batch["text"], batch["hits"].to_pylist(), strict=True)]
            yield batch.set_column(batch.schema.get_field_index("hits"), "hits", pa.array(hits, batch.schema.field("hits").type))

    return documents.mapInArrow(each, documents.schema)


def contamination(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW, automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """One row per document: doc_id, text, n_words, n_hit, item_ids, spans.

    `n_hit` counts the words inside any occurrence of an item's window of `size` words, `item_ids` lists those items
    as sorted strings, and `spans` are the maximal hit runs as byte offsets into the UTF-8 text. A null or empty text
    has no words, an item without words or without id has no windows, and an empty benchmark hits nothing. Repeated
    rows are judged alike. The benchmark is sent to all executors when its text has at most `automaton_bytes`; a
    larger one is scanned for in parts of that size, one after the other.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").dropna().distinct()
    parts = 1 + int(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // automaton_bytes
    found = documents.select("doc_id", "text", F.array().cast(f"array<{HIT}>").alias("hits"))
    for part in range(parts):
        own = items if parts == 1 else items.filter(F.pmod(F.xxhash64("item"), F.lit(parts)) == part)
        found = scan(found, [(r["item"], r["text"]) for r in own.toLocalIterator()], size)
        found = found if parts == 1 else stored(found)

    @tidy
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, hits in zip(batch["text"], batch["hits"].to_pylist(), strict=True):
                text = text.as_py()
                runs = merged([(h["first"], h["last"], h["item"]) for h in hits])
                at = [m.span() for m in ORIGINAL_WORD.finditer(text.encode("utf-8", "surrogatepass"))] if runs else []
                rows.append({"n_words": len(normal_words(text)), "n_hit": sum(b - a + 1 for a, b in runs), "item_ids": sorted({h["item"] for h in hits}),
                             "spans": [{"start": at[a][0], "end": at[b][1]} for a, b in runs]})
            columns = pa.Table.from_pylist(rows, HELD).to_batches() if rows else []
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text"], *(columns[0].columns if columns else [pa.array([], f.type) for f in HELD])],
                                             names=["doc_id", "text", *HELD.names])

    return found.mapInArrow(each, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, text string, n_words long, n_hit long, item_ids array<string>, spans array<{SPAN}>")


HELD = pa.schema([("n_words", pa.int64()), ("n_hit", pa.int64()), ("item_ids", pa.list_(pa.string())),
                  ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])


def run_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document's text comes from the benchmark, and from which of its items."""
    found = contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
