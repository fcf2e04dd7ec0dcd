"""Language identification by rank-order profiles of character n-grams.

A language's profile ranks the most frequent n-grams of its labelled texts. A document's own ranking is compared with
each profile by how far every n-gram is out of place; the language with the smallest total wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockade.llm.jobs import in_fold, read

PROFILE_SIZE = 300
TRAINING_TEXTS = 2_000
UNKNOWN = "und"
_UNSEEN = np.uint32(0xFFFFFFFF)
_lower = np.full(0x110000, _UNSEEN, np.uint32)


def letters(text: str) -> np.ndarray:
    """Lower-cased letters as code points, with one 0 at each end and between words."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    out = _lower[codes]
    if (new := codes[out == _UNSEEN]).size:
        for code in np.unique(new):
            _lower[code] = ord(chr(code).lower()[0]) if chr(code).isalpha() else 0
        out = _lower[codes]
    out = np.concatenate([[0], out, [0]]).astype(np.uint64)
    return out[np.concatenate([[True], (out[1:] != 0) | (out[:-1] != 0)])]


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three letters, packed into 63 bits, and their counts; word ends count as a letter."""
    one = letters(text)
    if len(one) < 3:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    two = one[:-1] << np.uint64(21) | one[1:]
    grams = np.concatenate([one[one > 0], two, two[:-1] << np.uint64(21) | one[2:]])
    grams.sort()
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    return grams[first], np.diff(np.append(first, len(grams)))


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The `size` most frequent n-grams, ties by code."""
    if len(counts) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        keep = counts >= least
        grams, counts = grams[keep], counts[keep]
    return grams[np.argsort(-counts, kind="stable")][:size]


def learn_profiles(texts: DataFrame, size: int = PROFILE_SIZE, per_language: int = TRAINING_TEXTS) -> dict[str, np.ndarray]:
    """Profiles from a table (text, lang); null or empty texts and null languages teach nothing.

    About `per_language` texts of each language are used, chosen by a hash of the text.
    """
    texts = texts.select("text", "lang").dropna()
    counts = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    chosen = texts.filter(drawn < share[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"].to_pylist(), strict=True):
                total.setdefault(lang, []).append(ngrams(text.as_py()))
        for lang, found in total.items():
            grams, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
            sums = np.bincount(at, np.concatenate([c for _, c in found]), len(grams)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(sums)], ["lang", "gram", "n"])

    sums = chosen.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for r in sums.withColumn("rank", rank).filter(F.col("rank") <= size).orderBy("lang", "rank").collect():
        profiles.setdefault(r["lang"], []).append(r["gram"])
    return {lang: np.array(grams, np.uint64) for lang, grams in profiles.items()}


class Ranks:
    """All profiles as one table of ranks by n-gram; an n-gram that a profile lacks has the rank `size`."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int):
        self.languages, self.size = sorted(profiles), size
        self.grams = np.unique(np.concatenate([profiles[x] for x in self.languages])) if profiles else np.zeros(0, np.uint64)
        self.rank = np.full((len(self.languages), len(self.grams) + 1), size, np.int64)
        for i, lang in enumerate(self.languages):
            self.rank[i, np.searchsorted(self.grams, profiles[lang])] = np.arange(len(profiles[lang]))

    def judge(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how sure it is: 0 at the largest possible distance, 1 at none."""
        top = most_frequent(*ngrams(text or ""), self.size)
        if not len(top) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        at[self.grams[at] != top] = len(self.grams)
        ranks = self.rank[:, at]
        out_of_place = np.where(ranks == self.size, self.size, np.abs(ranks - np.arange(len(top)))).sum(axis=1)
        best = int(out_of_place.argmin())
        return self.languages[best], float(1 - out_of_place[best] / (self.size * len(top)))


def identify(documents: DataFrame, profiles: dict[str, np.ndarray], *keep: str | Column, size: int = PROFILE_SIZE) -> DataFrame:
    """The columns `keep`, with lang_pred and score, of every document; `und` with score 0 where there is no letter."""
    rows = documents.select(*keep, F.col("text").alias("__text"))
    shared = documents.sparkSession.sparkContext.broadcast(profiles)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = Ranks(shared.value, size)
        for batch in batches:
            found = [ranks.judge(text.as_py()) for text in batch["__text"]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                                             [*batch.schema.names[:-1], "lang_pred", "score"])

    schema = rows.drop("__text").schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(each, schema)


def run_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; the fourth of the documents marked held_out taught the profiles nothing."""
    documents = read(spark, tables_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    profiles = learn_profiles(documents.filter(~held_out))
    return identify(documents, profiles, "doc_id", held_out.alias("held_out"))
