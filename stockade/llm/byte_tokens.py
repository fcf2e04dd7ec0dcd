"""Byte-level BPE by dynamic programming over byte prefixes.

The encoding of a byte prefix ends in exactly one token, and that token and the one before it also encode to
themselves when they stand alone. So the last token of every prefix follows from those of shorter prefixes, without
replaying the merges. The stored last tokens make appends exact and free of repeated work, and after an edit only the
bytes near it are encoded again.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from stockade.llm.jobs import read

#: How the published rank files split a text before merging; letters and digits are those of the installed Unicode tables.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
START = -1
NEVER = 1 << 62
KNOWN_PAIRS = 400_000
KNOWN_CHARACTERS = 4_000_000
BLOCK_CHARACTERS = 2_000_000


class Vocabulary:
    """Tokens with their ranks, and which tokens may follow each other."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks), default=0)
        #: Every byte string that ends some token, with the rank if it is a token itself.
        self.endings = dict.fromkeys((token[i:] for token in self.ranks for i in range(1, len(token))), START) | self.ranks
        self.pairs: dict[tuple[int, int], bool] = {}

    def merged(self, data: bytes) -> list[bytes]:
        """Merge the neighbours of the lowest rank, leftmost first, until none can be merged."""
        get, parts = self.ranks.get, [data[i : i + 1] for i in range(len(data))]
        ranks = [get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) != NEVER:
            at = ranks.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = get(parts[at - 1] + parts[at], NEVER)
            if at < len(ranks):
                ranks[at] = get(parts[at] + parts[at + 1], NEVER)
        return parts

    def follows(self, before: int, token: int) -> bool:
        """Whether the two tokens are what their joined bytes encode to; START stands for the beginning of a piece."""
        found = self.pairs.get((before, token))
        if found is None:
            if len(self.pairs) >= KNOWN_PAIRS:
                self.pairs.clear()
            alone = [self.tokens[token]] if before == START else [self.tokens[before], self.tokens[token]]
            found = self.pairs[before, token] = self.merged(b"".join(alone)) == alone
        return found

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join([self.tokens[i] for i in ids.tolist()])


@lru_cache(maxsize=1)
def vocabulary_of(rank_file: bytes) -> Vocabulary:
    """A worker's vocabulary, which later tasks use again."""
    return Vocabulary(rank_file)


class PrefixTokens:
    """One piece of text with the last token of each of its byte prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [START]
        self.append(data)

    def _extend(self, end: int) -> None:
        """Find the last tokens of the prefixes up to `end` bytes."""
        data, last, endings, pairs = self.data, self.last, self.vocabulary.endings, self.vocabulary.pairs
        for stop in range(len(last), end + 1):
            fits = []
            for start in range(stop - 1, -1, -1):
                rank = endings.get(data[start:stop])
                if rank is None:
                    break
                if rank != START:
                    fits.append((last[start], rank))
            if not fits:
                raise ValueError(f"the vocabulary has no token for the byte {data[stop - 1]}")
            pair = fits.pop()
            while fits and not (pairs[pair] if pair in pairs else self.vocabulary.follows(*pair)):
                pair = fits.pop()  # exactly one fits, so the one that is left needs no test
            last.append(pair[1])

    def append(self, more: bytes) -> None:
        """Add bytes at the end; what is stored for earlier prefixes stays."""
        self.data += more
        self._extend(len(self.data))

    def cut(self, end: int) -> None:
        """Keep the first `end` bytes only."""
        self.data = self.data[:end]
        del self.last[end + 1 :]

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put `new` in place of the bytes from `start` to `end`, and return how many prefixes were encoded again.

        Behind the edit, encoding stops once as many prefixes in a row as the longest token has bytes end as before:
        no later prefix looks further back.
        """
        old, equal = self.last[end:], 0
        self.data = self.data[:start] + new + self.data[end:]
        del self.last[start + 1 :]
        while len(self.last) <= len(self.data):
            behind = len(self.last) - start - len(new)
            if equal > self.vocabulary.longest:
                done = len(self.last)
                self.last += old[behind:]
                return done - start - 1
            self._extend(len(self.last))
            equal = equal + 1 if behind > 0 and self.last[-1] == old[behind] else 0
        return len(self.last) - start - 1

    def ids(self) -> list[int]:
        """The token ids; a piece that is a token as a whole is always that token."""
        whole = self.vocabulary.ranks.get(self.data)
        if whole is not None:
            return [whole]
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end])
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


class Encoder:
    """Encodes texts piece by piece and remembers pieces of a bounded total length."""

    def __init__(self, vocabulary: Vocabulary, split: str = SPLIT):
        self.pieces, self.known = regex.compile(split).findall, {}
        self.size = 0
        self.current = PrefixTokens(vocabulary)

    def learn(self, pieces: set[str]) -> dict[str, bytes]:
        """The ids of each piece. In sorted order, a piece goes on from the prefix that it shares with the one before."""
        found = {}
        for piece in sorted(pieces):
            data, before = piece.encode(), self.current.data
            shared, most = 0, min(len(data), len(before))
            while shared < most and data[shared] == before[shared]:
                shared += 1
            self.current.cut(shared)
            self.current.append(data[shared:])
            found[piece] = array("I", self.current.ids()).tobytes()
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit numbers."""
        split = [self.pieces(text) for text in texts]
        new = set().union(*split) - self.known.keys()
        self.known |= self.learn(new)
        self.size += sum(map(len, new))
        known = self.known
        if self.size > KNOWN_CHARACTERS:
            self.known, self.size = {}, 0
        return [b"".join([known[piece] for piece in pieces]) for pieces in split]


def encode_documents(documents: DataFrame, rank_file: bytes, *keep: str | Column, split: str = SPLIT) -> DataFrame:
    """The columns `keep` and `token_ids` (array<int>) of every text, without special tokens.

    A null or empty text has no ids. Rows are encoded one by one, so repeated rows repeat and an empty table gives none.
    A column named token_ids cannot be kept under that name.
    """
    shared = documents.sparkSession.sparkContext.broadcast(rank_file)
    rows = documents.select(*keep, F.col("text").alias("__text"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary_of(shared.value), split)
        for batch in batches:
            texts, first = batch.column(batch.num_columns - 1), 0
            ends = pc.cumulative_sum(pc.fill_null(pc.utf8_length(texts), 0).cast("int64")).to_numpy()
            while first < batch.num_rows:
                last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + BLOCK_CHARACTERS)))
                found = encoder.encode([text or "" for text in texts.slice(first, last - first).to_pylist()])
                places = np.cumsum([0, *map(len, found)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(places.astype(np.int32)), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.RecordBatch.from_arrays([*batch.slice(first, last - first).columns[:-1], ids], [*batch.schema.names[:-1], "token_ids"])
                first = last

    return rows.mapInArrow(each, StructType([*rows.schema.fields[:-1], StructField("token_ids", ArrayType(IntegerType()))]))


def decode_documents(encoded: DataFrame, rank_file: bytes, ids: str = "token_ids", name: str = "decoded") -> DataFrame:
    """Add the bytes (binary column `name`) that the token ids of each row stand for; null ids give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(rank_file)
    rows = encoded.withColumn("__ids", F.col(ids))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(shared.value)
        for batch in batches:
            texts = [None if row.values is None else vocabulary.decode(row.values.to_numpy()) for row in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.binary())], [*batch.schema.names[:-1], name])

    return rows.mapInArrow(each, StructType([*encoded.schema.fields, StructField(name, BinaryType())]))


def read_ranks(folder: str) -> bytes:
    """The rank file of a folder on the driver; its content goes to the executors."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def run_byte_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all documents; digests stand for the ids and for the decoded bytes."""
    ranks = read_ranks(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    encoded = encode_documents(read(spark, tables_dir, "documents"), ranks, "doc_id")
    joined = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return (decode_documents(encoded.withColumns({"n_tokens": F.size("token_ids").cast("long"), "ids_sha256": F.sha2(joined, 256)}), ranks)
            .select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")))
